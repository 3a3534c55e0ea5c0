"""Process control over the unit detail: capability, control limits, lots, operators, causes of change.

Every report aggregates the detail first, with partial sums in each task, and
does the rest on the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabyield.functions.rounding import mean_decimal, ratio, round_half_up, round_pct


def _units() -> tuple[Column, Column]:
    """The tested and the failed units of a group."""
    return F.count(F.lit(1)).alias("tested_units"), F.sum("fail_count").cast("long").alias("failed_units")


def process_capability(detail: DataFrame) -> DataFrame:
    """Cp and Cpk of the measured value per station, product and pair of limits; null where it does not vary."""
    keys = ["station_code", "product_code", "lower_spec_limit", "upper_spec_limit"]
    value, low, high = (F.col(c).cast("double") for c in ("measurement_value", "lower_spec_limit", "upper_spec_limit"))
    measured = detail.dropna(subset=["measurement_value", "lower_spec_limit", "upper_spec_limit"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("measured_units"), F.sum("measurement_value").cast("double").alias("total"),
        F.stddev_samp(value).alias("stddev_value"), (F.min(value) == F.max(value)).alias("constant"))
    mean = F.col("total") / F.col("measured_units")
    spread = F.when(F.col("constant"), F.when(F.col("measured_units") > 1, 0.0)).otherwise(F.col("stddev_value"))
    measured = measured.withColumns({"mean_value": mean, "stddev_value": spread})
    nearer = F.least(high - F.col("mean_value"), F.col("mean_value") - low)
    return measured.select(*keys, "measured_units", "mean_value", "stddev_value",
                           F.try_divide(high - low, 6 * F.col("stddev_value")).alias("cp"),
                           F.try_divide(nearer, 3 * F.col("stddev_value")).alias("cpk"))


def yield_control_chart(detail: DataFrame, sigmas: int = 3) -> DataFrame:
    """Each station's daily defect rate against limits that widen on days with few units.

    Whether a rate lies beyond a limit is decided on whole numbers, so a rate
    exactly on a limit gives no signal.
    """
    daily = detail.groupBy("station_code", "test_date").agg(*_units())
    station = Window.partitionBy("station_code")
    daily = daily.withColumn("all_tested", F.sum("tested_units").over(station)).withColumn(
        "all_failed", F.sum("failed_units").over(station))
    n, f, total, fails = (F.col(c).cast("decimal(38,0)") for c in ("tested_units", "failed_units", "all_tested", "all_failed"))
    centre = F.col("all_failed") / F.col("all_tested")
    width = sigmas * F.sqrt(centre * (1 - centre) / F.col("tested_units"))
    off = f * total - fails * n  # the distance from the centre, times n * total
    beyond = off * off > F.lit(sigmas * sigmas).cast("decimal(4,0)") * fails * (total - fails) * n
    return daily.select(
        "station_code", "test_date", "tested_units", "failed_units",
        ratio("failed_units", "tested_units").alias("defect_rate"), centre.alias("centre_rate"),
        F.greatest(F.lit(0.0), centre - width).alias("lower_limit"), F.least(F.lit(1.0), centre + width).alias("upper_limit"),
        F.when(beyond & (off > 0), "high").when(beyond, "low").otherwise("none").alias("signal"))


def lot_quality(detail: DataFrame, lots: DataFrame) -> DataFrame:
    """Every lot with its units so far, their yield and most frequent failure; lots without units are kept."""
    by_mode = detail.groupBy("lot_code", F.when(F.col("fail_count") == 1, F.col("failure_code")).alias("mode")).agg(
        *_units(), F.min("test_date").alias("first"), F.max("test_date").alias("last"))
    first_mode = F.min(F.when(F.col("mode").isNotNull(), F.struct(-F.col("failed_units"), F.col("mode"))))
    units = by_mode.groupBy("lot_code").agg(
        F.sum("tested_units").alias("tested"), F.sum("failed_units").alias("failed"), F.min("first").alias("first_test_date"),
        F.max("last").alias("last_test_date"), first_mode["mode"].alias("top_failure_code"))
    return lots.join(units, "lot_code", "left").select(
        "lot_code", "line_code", "product_code", "planned_start_date", F.coalesce("tested", F.lit(0)).alias("tested_units"),
        F.coalesce("failed", F.lit(0)).alias("failed_units"), round_pct(F.col("tested") - F.col("failed"), "tested").alias("yield_pct"),
        "first_test_date", "last_test_date", "top_failure_code")


def yield_by_operator(detail: DataFrame) -> DataFrame:
    """First-pass yield of every operator, with one row for each of their failure modes."""
    by_mode = detail.groupBy("operator_code", F.when(F.col("fail_count") == 1, F.col("failure_code")).alias("failure_code")).agg(
        *_units())
    operator = Window.partitionBy("operator_code")
    totals = by_mode.select("operator_code", "failure_code", F.col("failed_units").alias("failure_count"),
                            F.sum("tested_units").over(operator).alias("tested_units"),
                            F.sum("failed_units").over(operator).alias("failed_units"))
    shown = totals.where((F.col("failure_count") > 0) | (F.col("failed_units") == 0))
    return shown.select("operator_code", "tested_units", "failed_units",
                        round_pct(F.col("tested_units") - F.col("failed_units"), "tested_units").alias("first_pass_yield_pct"),
                        "failure_code", "failure_count", round_pct("failure_count", "failed_units").alias("failure_pct"))


GROUPINGS = {"line": "line_code", "station": "station_code", "product": "product_code", "shift": "shift_name"}


def explain_yield_change(detail: DataFrame) -> DataFrame:
    """Each week's change in yield, split by group into its own better or worse yield and its changed share of units.

    A week is compared with the latest earlier one that has units. A group's
    yield effect counts at its share of this week, its mix effect against the
    yield of all units in the earlier week, so the effects of a grouping add up.
    """
    week = F.trunc("test_date", "week").alias("week_start")
    cells = detail.groupBy(week, *GROUPINGS.values()).agg(*_units(), F.sum("pass_count").alias("passed"))
    every = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(c).alias("group_value")) for g, c in GROUPINGS.items()])
    groups = cells.select("week_start", "tested_units", "passed", F.inline(every)).groupBy("week_start", "grouping", "group_value").agg(
        F.sum("tested_units").alias("n"), F.sum("passed").alias("p"))
    weeks = cells.groupBy("week_start").agg(F.sum("tested_units").alias("all_n"), F.sum("passed").alias("all_p"))
    in_order = Window.orderBy("week_start")  # one row a week
    weeks = weeks.select("*", F.lead("week_start").over(in_order).alias("next_week"), F.lag("all_n").over(in_order).alias("all_n0"),
                         F.lag("all_p").over(in_order).alias("all_p0"))
    nothing = F.lit(0).cast("long")
    now = groups.select("week_start", "grouping", "group_value", "n", "p", nothing.alias("n0"), nothing.alias("p0"))
    before = groups.join(weeks.select("week_start", "next_week"), "week_start").where("next_week is not null").select(
        F.col("next_week").alias("week_start"), "grouping", "group_value", nothing.alias("n"), nothing.alias("p"),
        F.col("n").alias("n0"), F.col("p").alias("p0"))
    both = now.union(before).groupBy("week_start", "grouping", "group_value").agg(*[F.sum(c).alias(c) for c in ("n", "p", "n0", "p0")])
    both = both.join(weeks.where("all_n0 is not null"), "week_start")
    share, share0 = ratio("n", "all_n"), ratio("n0", "all_n0")
    total, total0 = ratio("all_p", "all_n"), ratio("all_p0", "all_n0")
    earlier = F.coalesce(ratio("p0", "n0"), total0)
    own = F.coalesce(share * (ratio("p", "n") - earlier), F.lit(0.0))
    return both.select("week_start", "grouping", "group_value", F.col("n").alias("tested_units"),
                       *[round_half_up(100 * x, 4, snap=11).alias(c) for x, c in (
                           (own, "yield_effect_pp"), ((share - share0) * (earlier - total0), "mix_effect_pp"),
                           (total - total0, "total_change_pp"))])


def slow_cycle_failures(detail: DataFrame, parts: int = 10) -> DataFrame:
    """Each station's defect rate from its fastest to its slowest tenth of units, compared within a product.

    Units are ranked by distinct cycle time, of which a station and product have
    few, so no task sorts the units themselves.
    """
    same = ["station_code", "product_code"]
    times = detail.groupBy(*same, "cycle_time_seconds").agg(*_units(), F.sum("cycle_variance_seconds").alias("variance"))
    faster = Window.partitionBy(*same).orderBy("cycle_time_seconds").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tested_units").over(faster), F.lit(0))
    slowness = F.expr(f"cast(1 + {parts} * before div every as int)")
    times = times.withColumns({"before": before, "every": F.sum("tested_units").over(Window.partitionBy(*same))})
    groups = times.groupBy("station_code", slowness.alias("slowness")).agg(
        F.sum("tested_units").alias("tested_units"), F.sum("failed_units").alias("failed_units"), F.sum("variance").alias("variance"))
    return groups.select("station_code", "slowness", "tested_units", "failed_units",
                         ratio("failed_units", "tested_units").alias("defect_rate"),
                         mean_decimal("variance", "tested_units").alias("avg_cycle_variance_seconds"))
