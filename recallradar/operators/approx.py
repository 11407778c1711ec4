"""Approximate answers for stores too large to group exactly, each with a stated error bound.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``
  with lgConfigK 14): a mergeable aggregate that Spark combines in every task
  before the shuffle, so a hot vehicle ships one small sketch per task. Its
  relative standard error is 1.04 / sqrt(2^14), about 0.8%, so the 5% bound is
  six standard errors; small groups stay in the sketch's coupon-list form and
  come out exact. (``approx_count_distinct``'s HyperLogLog++ is off by one or
  more on groups of a dozen ids, which breaks a relative bound; a
  k-minimum-values window does not get Spark's pre-shuffle limit for k above
  ``spark.sql.optimizer.windowGroupLimitThreshold``.) A vehicle without
  campaigns is 0 by construction.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``) in one
  pass. With 10,000 items tracked, a count is off by less than a thousandth of
  the rows.
* Quantiles use ``percentile_approx`` with accuracy 10,000: the rank error is
  at most n/10,000 and the answer is always a population value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.operators import risk
from recallradar.schemas import VEHICLE_KEY

KEY = list(VEHICLE_KEY)
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def sketch_distinct(df: DataFrame, key: list[str], id_col: str, lg_k: int = 14, name: str = "est") -> DataFrame:
    """Estimated distinct ``id_col`` per ``key`` group from a DataSketches HLL sketch."""
    return (df.where(F.col(id_col).isNotNull()).groupBy(*key)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(id_col, lg_k)).cast("double").alias(name)))


def vehicle_risk_summary_approx(complaints: DataFrame, recalls: DataFrame, lg_k: int = 14) -> DataFrame:
    c = sketch_distinct(scopes.SCORING.apply(complaints), KEY, "cmplid", lg_k, "complaints_est")
    r = sketch_distinct(recalls, KEY, "campno", lg_k, "recalls_est")
    return c.join(r, KEY, "left").select(*KEY, "complaints_est",
                                         F.coalesce("recalls_est", F.lit(0.0)).alias("recalls_est"))


def component_heavy_hitters_approx(complaints: DataFrame, scope: scopes.Scope = scopes.COMPONENTS,
                                   support: float = 0.01, k: int = 50, tracked: int = 10_000) -> DataFrame:
    """At most ``k`` components holding more than ``support`` of the rows, with their estimated counts.

    None that holds less than half of ``support`` is returned.
    """
    most = int(2 / support)
    found = scope.apply(complaints).agg(F.count(F.lit(1)).alias("n"),
                                        F.expr(f"approx_top_k(compdesc, {most}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top"))
            .where(F.col("count") >= 0.75 * support * F.col("n"))
            .select(F.col("item").alias("compdesc"), F.col("count").alias("est_complaints"))
            .orderBy(F.col("est_complaints").desc(), F.col("compdesc").asc_nulls_last()).limit(k))


def complaints_per_vehicle_quantiles_approx(complaints: DataFrame, recalls: DataFrame,
                                            probabilities=QUANTILES, accuracy: int = 10000) -> DataFrame:
    summary = risk.vehicle_risk_summary(complaints, recalls)
    q = summary.agg(F.percentile_approx("total_complaints", list(probabilities), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"))
