"""Row scopes: which complaints or recalls a report looks at.

Every report restricts its input by model year (compared as text), by make
(an allow list or a deny list) and sometimes by model. The presets below are
the scopes the weekly and initial-build reports use; they differ per report
on purpose and must not be merged. A NULL value fails any test applied to it,
while a column with no test applied may be NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    years: tuple[str, str] | None = None
    exclude_makes: tuple[str, ...] = ()
    only_makes: tuple[str, ...] | None = None
    exclude_models: tuple[str, ...] = ()
    exclude_model_containing: str | None = None

    def tests(self) -> Column:
        """The conjunction of the tests; NULL where a tested value is NULL."""
        tests: list[Column] = []
        if self.years is not None:
            tests.append(F.col("yeartxt").between(F.lit(self.years[0]), F.lit(self.years[1])))
        if self.exclude_makes:
            tests.append(~F.col("maketxt").isin(*self.exclude_makes))
        if self.only_makes is not None:
            tests.append(F.col("maketxt").isin(*self.only_makes))
        if self.exclude_models:
            tests.append(~F.col("modeltxt").isin(*self.exclude_models))
        if self.exclude_model_containing is not None:
            tests.append(~F.col("modeltxt").contains(self.exclude_model_containing))
        cond = F.lit(True)
        for t in tests:
            cond = cond & t
        return cond

    def condition(self) -> Column:
        """Whether a row is in scope, as a boolean value (a NULL tested value gives false)."""
        return F.coalesce(self.tests(), F.lit(False))

    def apply(self, df: DataFrame) -> DataFrame:
        # A filter drops rows whose condition is NULL, so the bare tests keep NULL failing and
        # stay simple comparisons that reach the Parquet scan as pushed filters.
        return df.where(self.tests())


# Make deny lists used by the reports (tire and unknown makes are not vehicles).
NON_VEHICLE_MAKES = ("UNKNOWN", "FIRESTONE", "GOODYEAR", "MICHELIN")
NON_VEHICLE_MAKES_SHORT = ("UNKNOWN", "FIRESTONE", "GOODYEAR")
COST_REPORT_EXCLUDED_MAKES = ("UNKNOWN", "FIRESTONE")
# The five makes of the quarterly trend report.
TREND_MAKES = ("FORD", "CHEVROLET", "SUBARU", "HONDA", "TOYOTA")

# Complaints that feed the per-vehicle summary and so both score policies.
SCORING = Scope(years=("2010", "2025"), exclude_makes=NON_VEHICLE_MAKES,
                exclude_model_containing="CHILD SEAT")
# Model years of the weekly scores (applied after the summary).
WEEKLY_SCORE_YEARS = ("2020", "2024")
# Weekly component summary and component cost impact.
COMPONENTS = Scope(years=("2020", "2024"), exclude_makes=NON_VEHICLE_MAKES_SHORT)
# Initial-build component summary.
COMPONENTS_BOOTSTRAP = Scope(years=("2015", "2024"), exclude_makes=NON_VEHICLE_MAKES_SHORT)
# Standalone cost report, which keeps GOODYEAR.
COST_REPORT = Scope(years=("2020", "2024"), exclude_makes=COST_REPORT_EXCLUDED_MAKES)
# Yearly trends, top recalled vehicles and yearly rankings: all makes.
RECENT_YEARS = Scope(years=("2020", "2024"))
# Quarterly complaint trends.
TRENDS = Scope(years=("2015", "2024"), only_makes=TREND_MAKES)
# Vehicles polled for recalls.
RECALL_WATCH = Scope(years=("2015", "2024"), exclude_makes=NON_VEHICLE_MAKES_SHORT,
                     exclude_models=("UNKNOWN",))
