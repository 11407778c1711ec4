"""Small file-system checks through Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fsys, p = _fs_path(spark, path)
    return bool(fsys.exists(p))


def child_files(spark: SparkSession, path: str) -> list[str]:
    fsys, p = _fs_path(spark, path)
    if not fsys.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fsys.listStatus(p) if st.isFile())


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text``; False, and no change, where the file exists already."""
    fsys, p = _fs_path(spark, path)
    try:
        out = fsys.create(p, False)
    except Py4JJavaError as error:
        if fsys.exists(p):
            return False
        raise error
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fsys, p = _fs_path(spark, path)
    if not fsys.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fsys.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
