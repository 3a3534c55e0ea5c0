"""Yield, Pareto, cycle-time and trend analyses over the unit detail.

Every analysis aggregates the detail first (partial aggregation map-side, so
a hot line or station costs one row per task) and only then applies windows,
which therefore run over small per-group or per-day tables, never the fact.
Percentages are 0..100 and, where rounded, rounded half away from zero from
the exact value (see functions.rounding).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabyield.functions.rounding import (
    mean_decimal,
    pct,
    round_half_up,
    round_pct,
    round_pct_change,
)


def _tested() -> Column:
    return F.count(F.lit(1)).alias("tested_units")


def _passed() -> Column:
    return F.coalesce(F.sum("pass_count"), F.lit(0)).cast("bigint").alias("passed_units")


def _failed() -> Column:
    return F.coalesce(F.sum("fail_count"), F.lit(0)).cast("bigint").alias("failed_units")


def _cycle_sum() -> Column:
    return F.sum("cycle_time_seconds").alias("_cycle_sum")


def _cycle_n() -> Column:
    return F.count("cycle_time_seconds").alias("_cycle_n")


def yield_daily(detail: DataFrame) -> DataFrame:
    """Per test_date, plant, line and product: units, passes, failures, yield % and mean cycle time."""
    keys = ["test_date", "plant_code", "line_code", "product_code"]
    g = detail.groupBy(*keys).agg(_tested(), _passed(), _failed(), _cycle_sum(), _cycle_n())
    return g.select(
        *keys,
        "tested_units",
        "passed_units",
        "failed_units",
        round_pct("passed_units", "tested_units").alias("first_pass_yield_pct"),
        mean_decimal("_cycle_sum", "_cycle_n").alias("avg_cycle_seconds"),
    )


def station_performance(detail: DataFrame, p: float = 0.95) -> DataFrame:
    """Per station: units, failures, yield %, mean and exact interpolated percentile of cycle time.

    `percentile` keeps one counter per distinct cycle time per station, and
    two-decimal cycle times have few distinct values, so the aggregation
    buffer stays small and merges map-side.
    """
    keys = ["station_code", "station_name", "test_type"]
    g = detail.groupBy(*keys).agg(
        _tested(),
        _passed(),
        _failed(),
        _cycle_sum(),
        _cycle_n(),
        F.percentile(F.col("cycle_time_seconds").cast("double"), F.lit(p)).alias("_p"),
    )
    return g.select(
        *keys,
        "tested_units",
        "failed_units",
        round_pct("passed_units", "tested_units").alias("yield_pct"),
        mean_decimal("_cycle_sum", "_cycle_n").alias("avg_cycle_seconds"),
        round_half_up("_p", 2).alias("p95_cycle_seconds"),
    )


def _failures(detail: DataFrame) -> DataFrame:
    return detail.where(F.col("outcome") == "FAIL")


def failure_pareto(detail: DataFrame) -> DataFrame:
    """Failures per failure mode with share and cumulative share, by count descending then code."""
    keys = ["failure_code", "failure_category", "failure_description"]
    counts = _failures(detail).groupBy(*keys).agg(F.count(F.lit(1)).alias("failure_count"))
    # Windows over the per-mode counts: one row per failure mode, a fixed-size set.
    everything = Window.partitionBy()
    running = Window.orderBy(F.desc("failure_count"), "failure_code").rowsBetween(Window.unboundedPreceding, 0)
    with_totals = counts.withColumn("_all", F.sum("failure_count").over(everything)).withColumn(
        "_cum", F.sum("failure_count").over(running)
    )
    return with_totals.select(
        *keys,
        "failure_count",
        round_pct("failure_count", "_all").alias("failure_pct"),
        round_pct("_cum", "_all").alias("cumulative_failure_pct"),
    )


def pareto_class(pareto: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Pareto rows without the category, classed 'Vital few' while the rounded cumulative share <= threshold."""
    return pareto.select(
        "failure_code",
        "failure_description",
        "failure_count",
        "failure_pct",
        "cumulative_failure_pct",
        F.when(F.col("cumulative_failure_pct") <= F.lit(threshold), F.lit("Vital few"))
        .otherwise(F.lit("Remaining"))
        .alias("pareto_class"),
    ).orderBy(F.desc("failure_count"), "failure_code")


def yield_by_line_day(detail: DataFrame) -> DataFrame:
    """Unrounded yield per line and test day (days without tests are absent)."""
    g = detail.groupBy("line_code", "test_date").agg(_tested(), _passed())
    return g.select("line_code", "test_date", "tested_units", "passed_units",
                    pct("passed_units", "tested_units").alias("yield_pct"))


def yield_by_station_week(detail: DataFrame) -> DataFrame:
    """Unrounded yield per station and Monday-start week."""
    g = detail.groupBy("station_code", F.trunc("test_date", "week").alias("week_start")).agg(_tested(), _passed())
    return g.select("station_code", "week_start", "tested_units", "passed_units",
                    pct("passed_units", "tested_units").alias("yield_pct"))


def failure_counts(detail: DataFrame) -> DataFrame:
    """FAIL rows per line and failure description (codes sharing a description merge)."""
    return _failures(detail).groupBy("line_code", "failure_description").agg(
        F.count(F.lit(1)).alias("failure_count")
    )


def yield_by_plant_line(detail: DataFrame) -> DataFrame:
    """Units, passes and rounded yield per plant name and line name, worst first."""
    g = detail.groupBy("plant_name", "line_name").agg(_tested(), _passed())
    return g.select(
        "plant_name", "line_name", "tested_units", "passed_units",
        round_pct("passed_units", "tested_units").alias("yield_pct"),
    ).orderBy("yield_pct", "plant_name", "line_name")


def below_fleet_yield(detail: DataFrame, by: str = "line_code") -> DataFrame:
    """Groups whose yield is strictly below the overall unit-weighted yield, compared exactly."""
    g = detail.groupBy(by).agg(_tested(), _passed())
    # One row per line: the overall totals are a window over the small grouped table.
    everything = Window.partitionBy()
    g = g.withColumn("_all_t", F.sum("tested_units").over(everything)).withColumn(
        "_all_p", F.sum("passed_units").over(everything)
    )
    d = "decimal(38,0)"
    below = F.col("passed_units").cast(d) * F.col("_all_t").cast(d) < F.col("_all_p").cast(d) * F.col("tested_units").cast(d)
    return g.where(below).select(by, pct("passed_units", "tested_units").alias(f"{by.split('_')[0]}_yield_pct")).orderBy(
        f"{by.split('_')[0]}_yield_pct", by
    )


def top_failures_per_line(detail: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent failure descriptions per line, ties kept (rank, not row number)."""
    w = Window.partitionBy("line_code").orderBy(F.desc("failure_count"))
    ranked = failure_counts(detail).withColumn("failure_rank", F.rank().over(w))
    return ranked.where(F.col("failure_rank") <= k).orderBy("line_code", "failure_rank", "failure_description")


def yield_change(detail: DataFrame) -> DataFrame:
    """Day-over-day change of each line's yield against its previous day with tests."""
    daily = yield_by_line_day(detail)
    w = Window.partitionBy("line_code").orderBy("test_date")
    prev = daily.withColumn("_pp", F.lag("passed_units").over(w)).withColumn("_pt", F.lag("tested_units").over(w))
    return prev.select(
        "test_date",
        "line_code",
        round_pct("passed_units", "tested_units").alias("yield_pct"),
        round_pct_change("passed_units", "tested_units", "_pp", "_pt").alias("yield_change_pp"),
    ).orderBy("line_code", "test_date")


def _exact_yield(passed: str, tested: str) -> Column:
    """100 * passed / tested as decimal(38,18)."""
    return (F.col(passed) * F.lit(100)).cast("decimal(20,0)") / F.col(tested).cast("decimal(20,0)")


def rolling_yield(detail: DataFrame, n: int = 7) -> DataFrame:
    """Plain mean of the line's last n observed daily yields (fewer at the start), unweighted."""
    daily = yield_by_line_day(detail).withColumn("_y", _exact_yield("passed_units", "tested_units"))
    w = Window.partitionBy("line_code").orderBy("test_date").rowsBetween(-(n - 1), 0)
    mean = F.sum("_y").over(w) / F.count("_y").over(w).cast("decimal(20,0)")
    return daily.select(
        "test_date",
        "line_code",
        round_pct("passed_units", "tested_units").alias("daily_yield_pct"),
        round_half_up(mean, 2, snap=12).alias("rolling_7_day_yield_pct"),
    ).orderBy("line_code", "test_date")


def worst_weekly_change(detail: DataFrame) -> DataFrame:
    """Per station, the week(s) with the lowest week-over-week yield change (ties kept)."""
    weekly = yield_by_station_week(detail)
    w = Window.partitionBy("station_code").orderBy("week_start")
    prev = weekly.withColumn("_pp", F.lag("passed_units").over(w)).withColumn("_pt", F.lag("tested_units").over(w))
    changes = prev.where(F.col("_pt").isNotNull()).withColumn(
        "_c9", round_pct_change("passed_units", "tested_units", "_pp", "_pt", places=9)
    )
    ranked = changes.withColumn("_r", F.rank().over(Window.partitionBy("station_code").orderBy("_c9")))
    return ranked.where(F.col("_r") == 1).select(
        "week_start",
        "station_code",
        round_pct("passed_units", "tested_units").alias("yield_pct"),
        round_pct_change("passed_units", "tested_units", "_pp", "_pt").alias("wow_change_pp"),
    ).orderBy("wow_change_pp", "station_code")


# Grouping kind -> detail column.
GAP_GROUPINGS = {
    "line": "line_code",
    "station": "station_code",
    "product": "product_code",
    "shift": "shift_name",
}


def yield_gap_to_best(detail: DataFrame) -> DataFrame:
    """Yield per line, station, product and shift with the gap in points to the best group of its kind.

    One scan: units are added up by all four columns together, and the four
    groupings are grouping sets of these totals.
    """
    cols = list(GAP_GROUPINGS.values())
    totals = detail.groupBy(*cols).agg(_tested(), _passed())
    g = totals.groupingSets([[c] for c in cols], *cols).agg(
        F.sum("tested_units").alias("tested_units"), F.sum("passed_units").alias("passed_units"), F.grouping_id(*cols).alias("_gid")
    )
    kind = None
    value = None
    for i, (name, col) in enumerate(GAP_GROUPINGS.items()):
        # grouping_id has a 0 bit for the column that is grouped
        gid = (1 << len(cols)) - 1 - (1 << (len(cols) - 1 - i))
        kind = (F.when(F.col("_gid") == gid, F.lit(name)) if kind is None
                else kind.when(F.col("_gid") == gid, F.lit(name)))
        value = (F.when(F.col("_gid") == gid, F.col(col)) if value is None
                 else value.when(F.col("_gid") == gid, F.col(col)))
    g = g.select(kind.alias("grouping"), value.alias("group_value"), "tested_units", "passed_units")
    best = Window.partitionBy("grouping").orderBy(F.desc(pct("passed_units", "tested_units")))
    g = g.withColumn("_bp", F.first("passed_units").over(best)).withColumn("_bt", F.first("tested_units").over(best))
    return g.select(
        "grouping",
        "group_value",
        "tested_units",
        round_pct("passed_units", "tested_units").alias("yield_pct"),
        round_pct_change("_bp", "_bt", "passed_units", "tested_units").alias("gap_to_best_pp"),
    )


def yield_before_after(detail: DataFrame, cutoff: str | _dt.date = "2025-12-10", by: str = "station_code") -> DataFrame:
    """Yield before a cut-off date and from it on, per station, with the change in points."""
    before = F.col("test_date") < F.lit(cutoff).cast("date")
    g = detail.groupBy(by).agg(
        F.count_if(before).alias("tested_before"),
        F.count_if(before & (F.col("outcome") == "PASS")).alias("_pb"),
        F.count_if(~before).alias("tested_after"),
        F.count_if(~before & (F.col("outcome") == "PASS")).alias("_pa"),
    )
    return g.select(
        by,
        "tested_before",
        round_pct("_pb", "tested_before").alias("yield_before_pct"),
        "tested_after",
        round_pct("_pa", "tested_after").alias("yield_after_pct"),
        round_pct_change("_pa", "tested_after", "_pb", "tested_before").alias("change_pp"),
    )


def out_of_spec_rate(detail: DataFrame) -> DataFrame:
    """Share of measured units outside their spec limits per station and product."""
    m, lo, hi = F.col("measurement_value"), F.col("lower_spec_limit"), F.col("upper_spec_limit")
    measured = m.isNotNull() & lo.isNotNull() & hi.isNotNull()
    outside = measured & ((m < lo) | (m > hi))
    g = detail.groupBy("station_code", "product_code").agg(
        F.count_if(measured).alias("measured_units"),
        F.count_if(outside).alias("out_of_spec_units"),
        F.count_if(outside & (F.col("outcome") == "PASS")).alias("passed_out_of_spec"),
    )
    return g.select(
        "station_code", "product_code", "measured_units", "out_of_spec_units", "passed_out_of_spec",
        round_pct("out_of_spec_units", "measured_units").alias("out_of_spec_pct"),
    )


def station_yield_change_point(detail: DataFrame, min_side: int = 100) -> DataFrame:
    """Per station, the test date that best splits its history into a higher and a lower yield.

    Works on per-(station, day) totals with running sums, so its cost is the
    number of station-days, not the number of units.
    """
    daily = detail.groupBy("station_code", "test_date").agg(_tested(), _passed())
    w_before = Window.partitionBy("station_code").orderBy("test_date").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("station_code")
    d = daily.select(
        "station_code",
        "test_date",
        F.coalesce(F.sum("tested_units").over(w_before), F.lit(0)).alias("_tb"),
        F.coalesce(F.sum("passed_units").over(w_before), F.lit(0)).alias("_pb"),
        F.sum("tested_units").over(w_all).alias("_t"),
        F.sum("passed_units").over(w_all).alias("_p"),
    )
    d = d.withColumn("_ta", F.col("_t") - F.col("_tb")).withColumn("_pa", F.col("_p") - F.col("_pb"))
    cands = d.where((F.col("_tb") >= min_side) & (F.col("_ta") >= min_side))
    # The drop is the fraction _pb/_tb - _pa/_ta; fractions are compared by cross-multiplying, so that ties are exact.
    tb, ta, pb, pa = (F.col(c).cast("decimal(19,0)") for c in ("_tb", "_ta", "_pb", "_pa"))
    cands = cands.withColumn("_num", pb * ta - pa * tb).withColumn("_den", tb * ta)

    def larger_first(x: Column, y: Column) -> Column:
        left, right = x["_num"] * y["_den"], y["_num"] * x["_den"]
        return (F.when(left > right, -1).when(left < right, 1)
                .when(x["test_date"] < y["test_date"], -1).when(x["test_date"] > y["test_date"], 1).otherwise(0))

    days = F.collect_list(F.struct("test_date", "_tb", "_pb", "_ta", "_pa", "_num", "_den"))
    best = cands.groupBy("station_code").agg(F.array_sort(days, larger_first)[0].alias("_best")).select("station_code", "_best.*")
    return best.select(
        "station_code",
        F.col("test_date").alias("change_date"),
        round_pct("_pb", "_tb").alias("yield_before_pct"),
        round_pct("_pa", "_ta").alias("yield_after_pct"),
        round_pct_change("_pb", "_tb", "_pa", "_ta").alias("drop_pp"),
    )


def approx_cycle_percentiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p95/p99 cycle time per station and product.

    percentile_approx keeps a bounded sketch per group (rank error about
    1/accuracy of n), so it suits very large groups where exact percentiles
    would hold every distinct value.
    """
    qs = [0.5, 0.9, 0.95, 0.99]
    g = detail.groupBy("station_code", "product_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("cycle_time_seconds").cast("double"), qs, accuracy).alias("_q"),
    )
    names = ["p50_cycle_seconds", "p90_cycle_seconds", "p95_cycle_seconds", "p99_cycle_seconds"]
    return g.select("station_code", "product_code", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_serials(exports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalized serials per line and arrival day of the raw exports.

    HyperLogLog++ with relative standard deviation `rsd`; the sketches merge
    map-side, so a hot line or day costs one sketch per task.
    """
    from fabyield.functions.text import norm

    arrival = F.to_date(
        F.regexp_extract("export_file", r"([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$", 0).substr(1, 10), "yyyy/MM/dd"
    )
    return exports.select(
        arrival.alias("arrival_date"), norm("line_code").alias("line_key"), norm("serial_number").alias("_s")
    ).groupBy("arrival_date", "line_key").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("_s", rsd).alias("approx_distinct_serials")
    )
