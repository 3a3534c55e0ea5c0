"""Report measures as aggregate Columns over the unit detail.

Each measure is re-evaluated under whatever grouping and filter it is used
with, so `df.groupBy(...).agg(first_pass_yield(), ...)` gives the measure per
group. Ratios are unrounded fractions 0..1 and null on an empty denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_tests() -> Column:
    return F.count(F.lit(1))


def passed_units() -> Column:
    return F.coalesce(F.sum("pass_count"), F.lit(0)).cast("bigint")


def failed_units() -> Column:
    return F.coalesce(F.sum("fail_count"), F.lit(0)).cast("bigint")


def first_pass_yield() -> Column:
    return F.try_divide(F.sum("pass_count").cast("double"), F.count(F.lit(1)).cast("double"))


def defect_rate() -> Column:
    return F.try_divide(F.sum("fail_count").cast("double"), F.count(F.lit(1)).cast("double"))


def average_cycle_time() -> Column:
    """Exact decimal sum over the count of non-null cycle times, as double."""
    total = F.sum("cycle_time_seconds").cast("double")
    return F.try_divide(total, F.count("cycle_time_seconds").cast("double"))


def cycle_target_attainment() -> Column:
    """Rows with cycle time at most the product target over all rows; null when none attains."""
    attained = F.sum(F.when(F.col("cycle_time_seconds") <= F.col("target_cycle_seconds"), 1))
    return F.try_divide(attained.cast("double"), F.count(F.lit(1)).cast("double"))


# Measure name -> constructor, for evaluate_measures().
MEASURES = {
    "total_tests": total_tests,
    "passed_units": passed_units,
    "failed_units": failed_units,
    "first_pass_yield": first_pass_yield,
    "defect_rate": defect_rate,
    "average_cycle_time": average_cycle_time,
    "cycle_target_attainment": cycle_target_attainment,
}
