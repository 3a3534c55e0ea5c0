"""Reports over the exported rows themselves, retests and late files included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabyield.functions.parsing import parse_timestamp
from fabyield.functions.rounding import round_pct, round_ratio
from fabyield.functions.text import blank_to_null, map_outcome, norm
from fabyield.operators.conform import conform_failure_modes, conform_stations

EVENT_ORDER = ("tested_at", "export_file", "file_line")


def _known(rows: DataFrame, code: str, dimension: DataFrame) -> DataFrame:
    """rows with a code set to null where the (fixed-size) dimension lacks it."""
    known = F.broadcast(dimension.select(F.col(code).alias("known_code")))
    return rows.join(known, rows[code] == known["known_code"], "left").withColumn(code, F.col("known_code")).drop("known_code")


def tests(exports: DataFrame, stations: DataFrame, failure_modes: DataFrame, *columns: Column) -> DataFrame:
    """Every readable test once: its time, place in the exports, station, failure code and outcome, and more columns.

    stations and failure_modes are the extracts. A row repeated in the exports is
    one test; rows without a readable time or outcome are none.
    """
    rows = exports.select(
        *columns, parse_timestamp("tested_at_text").alias("tested_at"), "export_file", "file_line",
        norm("station_code").alias("station_code"), F.upper(blank_to_null("failure_code")).alias("failure_code"),
        map_outcome("outcome_text").alias("outcome"))
    rows = rows.where(F.col("tested_at").isNotNull() & F.col("outcome").isNotNull()).distinct()
    rows = _known(rows, "station_code", conform_stations(stations))
    return _known(rows, "failure_code", conform_failure_modes(failure_modes))


def retest_outcomes(exports: DataFrame, stations: DataFrame, failure_modes: DataFrame) -> DataFrame:
    """How many units that failed their first test passed the second, per station and failure code of the first.

    Each task keeps only the first two tests that it sees of a serial, so a serial
    with very many rows costs no more than others.
    """
    events = tests(exports, stations, failure_modes, blank_to_null(norm("serial_number")).alias("serial")).where("serial is not null")
    turn = F.row_number().over(Window.partitionBy("serial").orderBy(*EVENT_ORDER))
    firsts = events.withColumn("turn", turn).where("turn <= 2")
    first, second = (F.max(F.when(F.col("turn") == n, F.struct("outcome", "station_code", "failure_code"))) for n in (1, 2))
    units = firsts.groupBy("serial").agg(first.alias("first"), second.alias("second"))
    failed = units.where("first.outcome = 'FAIL' and second is not null")
    found = failed.groupBy("first.station_code", "first.failure_code").agg(
        F.count(F.lit(1)).alias("retested_units"), F.count_if(F.col("second.outcome") == "PASS").alias("passed_on_retest"))
    return found.withColumn("retest_pass_pct", round_pct("passed_on_retest", "retested_units"))


def late_arrival_profile(exports: DataFrame) -> DataFrame:
    """The share of rows per station and test day that arrive in a file dated later, and how many days late."""
    dated = F.regexp_extract("export_file", r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    rows = exports.select(norm("station_code").alias("station_code"), F.to_date(parse_timestamp("tested_at_text")).alias("test_date"),
                          F.replace(dated, F.lit("/"), F.lit("-")).try_cast("date").alias("file_date"))
    days = F.when(F.col("file_date") > F.col("test_date"), F.datediff("file_date", "test_date"))
    groups = rows.withColumn("days", days).groupBy("station_code", "test_date").agg(
        F.count(F.lit(1)).alias("exported_rows"), F.count("days").alias("late"), F.sum("days").alias("total"),
        F.max("days").alias("max_days_late"))
    known = F.col("test_date").isNotNull()
    return groups.select("station_code", "test_date", "exported_rows", F.when(known, F.col("late")).alias("late_rows"),
                         F.when(known, round_pct("late", "exported_rows")).alias("late_pct"),
                         round_ratio("total", "late").alias("avg_days_late"), "max_days_late")


def failure_streaks(exports: DataFrame, stations: DataFrame, failure_modes: DataFrame, lots: DataFrame,
                    min_tests: int = 3) -> DataFrame:
    """Unbroken runs of at least min_tests failed tests at a station, with the lots and failure codes involved.

    lots is the conformed dimension; other lot codes do not count. Runs are found within each station's day, then those that reach the end of one
    day and the start of the next one with tests are joined, so no task orders all
    tests of a station.
    """
    events = tests(exports, stations, failure_modes, norm("lot_code").alias("lot_code"))
    known = lots.select(F.col("lot_code").alias("known_lot"))
    events = events.join(known, events["lot_code"] == known["known_lot"], "left").withColumn("lot_code", F.col("known_lot"))
    events = events.where("station_code is not null").withColumn("day", F.to_date("tested_at"))
    day = Window.partitionBy("station_code", "day").orderBy(*EVENT_ORDER)
    failed, place = F.col("outcome") == "FAIL", F.struct(*EVENT_ORDER)
    # With as many passes before them, failures of a day follow each other without a break. All passes form one more group.
    passes = F.when(failed, F.count_if(~failed).over(day))
    pieces = events.withColumn("passes", passes).groupBy("station_code", "day", "passes").agg(
        F.count(F.lit(1)).alias("tests"), F.min(place).alias("first"), F.max(place).alias("last"),
        F.collect_set("lot_code").alias("lots"), F.collect_set("failure_code").alias("codes"))
    # Failures before a day's first pass go on from the last pass of an earlier day.
    earlier = Window.partitionBy("station_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = pieces.groupBy("station_code", "day").agg(F.max(F.when(F.col("passes").isNull(), F.struct("day", F.col("tests").alias("passes")))).alias("end"))
    days = days.select("station_code", "day", F.last("end", ignorenulls=True).over(earlier).alias("end"))
    opened = F.when(F.col("passes") > 0, F.struct("day", "passes")).otherwise(F.col("end"))
    pieces = pieces.where("passes is not null").join(days, ["station_code", "day"]).withColumn("streak", opened)
    joined = pieces.groupBy("station_code", "streak").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("tests").alias("failed_tests"),
        F.size(F.array_distinct(F.flatten(F.collect_list("lots")))).cast("long").alias("lot_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("long").alias("failure_code_count"))
    return joined.where(F.col("failed_tests") >= min_tests).select(
        "station_code", "first.export_file", "first.file_line", F.col("first.tested_at").alias("first_failed_at"),
        F.col("last.tested_at").alias("last_failed_at"), "failed_tests", "lot_count", "failure_code_count")
