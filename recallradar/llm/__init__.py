"""Preparing text and embeddings for language-model training, as Spark jobs.

Every operator takes and returns DataFrames; ``queries`` applies each to the stored tables.
"""
