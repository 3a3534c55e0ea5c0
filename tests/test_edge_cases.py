"""Hand-computed cases for the semantics that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fabyield import schemas
from fabyield.functions import parsing
from fabyield.functions.parsing import parse_decimal, parse_timestamp
from fabyield.functions.rounding import round_pct, round_pct_change
from fabyield.operators import analytics as A
from fabyield.operators import reports as R
from fabyield.operators.cleaning import gate, keep_first_per_serial
from fabyield.operators.conform import DimensionError, Dimensions, conform_all
from fabyield.operators.ordering import number_within_groups, tag_range_positions, attach_ordinal
from fabyield.plans import jobs

from .conftest import TABLES, data_dir


def dims(spark):
    # made-up plants, lines, products, stations, modes and lots for the tests
    ex = {
        "plant_sites": spark.createDataFrame([("P1", "Plant one", "X", "UTC")], schemas.PLANT_SITES),
        "production_lines": spark.createDataFrame([("L1", "P1", "Line"), ("L2", " p1", "Line"), ("L9", "PX", "Orphan")],
                                                  schemas.PRODUCTION_LINES),
        "products": spark.createDataFrame([("PR", "Prod", "Fam", Decimal("30.00"))], schemas.PRODUCTS),
        "test_stations": spark.createDataFrame([("S1", "Station", "aoi ")], schemas.TEST_STATIONS),
        "failure_modes": spark.createDataFrame([("FM", "Cat", "Desc")], schemas.FAILURE_MODES),
        "production_lots": spark.createDataFrame(
            [("LOT", "L1", "PR", dt.date(2026, 1, 1)), ("BADLOT", "L9", "PR", dt.date(2026, 1, 1))],
            schemas.PRODUCTION_LOTS),
    }
    return conform_all(ex)


def row(raw_id, serial="SN1", station="S1", outcome="PASS", failure=None, cycle="40.00", srn=None, line="L1",
        lot="LOT", shift="Day", ts="2026-01-05 10:00:00", operator="OP1", meas="1.0", lo="0.5", hi="1.5"):
    return (raw_id, "f.csv", raw_id, str(srn if srn is not None else raw_id), serial, lot, line, "PR", station, shift,
            ts, outcome, failure, cycle, meas, lo, hi, operator)


STAGED = ("raw_id long, export_file string, file_line int, source_row_number string, serial_number string, "
          "lot_code string, line_code string, product_code string, station_code string, shift_name string, "
          "tested_at_text string, outcome_text string, failure_code string, cycle_time_seconds_text string, "
          "measurement_value_text string, lower_spec_limit_text string, upper_spec_limit_text string, operator_code string")


def verdicts(spark, rows):
    g = gate(spark.createDataFrame(rows, STAGED), dims(spark))
    return {r["raw_id"]: (r["accepted"], r["failed_rules"]) for r in g.collect()}


def test_first_load_wins_even_when_invalid(spark):
    # made-up serials: the first load (unknown station) suppresses a valid later one
    v = verdicts(spark, [row(1, "a1", station="S9"), row(2, "A1")])
    assert v[1] == (False, ["unknown_station"])
    assert v[2] == (False, ["repeated_serial"])


def test_first_by_load_order_not_test_time(spark):
    v = verdicts(spark, [row(1, "X", ts="2026-01-05 10:00:00"), row(2, "X", ts="2026-01-01 10:00:00")])
    assert v[1][0] and not v[2][0]


def test_failure_mode_rule_uses_resolved_code(spark):
    v = verdicts(spark, [row(1, "A", failure="N/A"), row(2, "B", failure="fm"), row(3, "C", outcome="FAIL", failure="ZZ"),
                         row(4, "D", outcome=" ng ", failure=" fm ")])
    assert v[1][0] is True
    assert v[2] == (False, ["failure_mode_mismatch"])
    assert v[3] == (False, ["failure_mode_mismatch"])
    assert v[4][0] is True


def test_cycle_rounded_before_positivity(spark):
    v = verdicts(spark, [row(1, "A", cycle="0.004"), row(2, "B", cycle="1.005"), row(3, "C", cycle="1000000"),
                         row(4, "D", cycle="-3"), row(5, "E", cycle="n/a")])
    assert v[1] == (False, ["bad_cycle_time"])
    assert v[2][0] is True
    assert not v[3][0] and not v[4][0] and not v[5][0]


def test_unknown_parent_drops_lot_and_rejects_rows(spark):
    v = verdicts(spark, [row(1, "A", lot="BADLOT")])
    assert v[1] == (False, ["unknown_lot"])


def test_repeated_source_row_number_only_when_otherwise_valid(spark):
    v = verdicts(spark, [row(1, "A", srn=7, station="S9"), row(2, "B", srn=7), row(3, "C", srn=7)])
    assert v[2][0] is True
    assert v[3] == (False, ["repeated_source_row_number"])
    assert v[1] == (False, ["unknown_station"])


def test_rules_listed_sorted_and_null_safe(spark):
    v = verdicts(spark, [row(1, None, shift=None, outcome=None, ts=None, operator=None, srn="x", lo="6", hi="5")])
    assert v[1][0] is False
    assert v[1][1] == sorted(["bad_serial", "bad_shift", "bad_outcome", "bad_timestamp", "bad_operator",
                              "bad_source_row_number", "inverted_limits"])


def test_parsers(spark):
    df = spark.createDataFrame([(" 1.005 ", "2025-11-31 10:00:00"), ("1.00499999", " 2024-02-29 23:59:59 "),
                                ("1e3", "01/02/2026 10:00"), ("-0.005", "2026-01-01 24:00:00")], "d string, t string")
    got = df.select(parse_decimal("d", 8, 2).alias("d"), parse_timestamp("t").alias("t")).collect()
    assert [r["d"] for r in got] == [Decimal("1.01"), Decimal("1.00"), None, Decimal("-0.01")]
    assert [r["t"] for r in got] == [None, dt.datetime(2024, 2, 29, 23, 59, 59), None, None]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 160, 1, 3, 2, 3)], "p long, t long, a long, b long, c long, d long")
    r = df.select(round_pct("p", "t").alias("y"), round_pct_change("c", "d", "a", "b").alias("ch")).first()
    assert r["y"] == 14.38
    assert r["ch"] == 33.33


def detail_rows(spark, rows):
    """rows: (line, station, date, outcome, cycle, failure_description)"""
    data = [
        (i, ln, st, d, o, Decimal(c), Decimal("30.00"), fd, int(o == "PASS"), int(o == "FAIL"), "P1", "PR", "Day")
        for i, (ln, st, d, o, c, fd) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "test_result_id long, line_code string, station_code string, test_date date, outcome string, "
        "cycle_time_seconds decimal(8,2), target_cycle_seconds decimal(8,2), failure_description string, "
        "pass_count int, fail_count int, plant_code string, product_code string, shift_name string",
    )


def test_p95_interpolates(spark):
    d = detail_rows(spark, [("L", "S", dt.date(2026, 1, 1), "PASS", c, None) for c in ("10", "20", "30", "40")])
    d = d.withColumn("station_name", F.lit("n")).withColumn("test_type", F.lit("AOI"))
    assert A.station_performance(d).first()["p95_cycle_seconds"] == 38.5


def test_yield_change_and_rolling_skip_gaps(spark):
    day1, day5 = dt.date(2026, 1, 1), dt.date(2026, 1, 5)
    rows = [("L", "S", day1, "PASS", "1", None)] + [("L", "S", day1, "FAIL", "1", "x")] * 2
    rows += [("L", "S", day5, "PASS", "1", None)] * 2 + [("L", "S", day5, "FAIL", "1", "x")]
    ch = {r["test_date"]: r["yield_change_pp"] for r in A.yield_change(detail_rows(spark, rows)).collect()}
    assert ch == {day1: None, day5: 33.33}
    rows = [("L", "S", day1, "PASS", "1", None)] + [("L", "S", day5, "FAIL", "1", "x")] * 9
    roll = {r["test_date"]: r["rolling_7_day_yield_pct"] for r in A.rolling_yield(detail_rows(spark, rows)).collect()}
    assert roll == {day1: 100.0, day5: 50.0}


def test_top_failures_keep_ties(spark):
    rows = []
    for desc, n in (("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 1)):
        rows += [("L", "S", dt.date(2026, 1, 1), "FAIL", "1", desc)] * n
    got = [(r["failure_description"], r["failure_rank"]) for r in A.top_failures_per_line(detail_rows(spark, rows)).collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


@pytest.mark.parametrize("counts,classes", [((8, 2), ["Vital few", "Remaining"]), ((9, 1), ["Remaining", "Remaining"])])
def test_pareto_class_uses_cumulative_share(spark, counts, classes):
    pareto = spark.createDataFrame(
        [(f"F{i}", "c", f"d{i}", n) for i, n in enumerate(counts)],
        "failure_code string, failure_category string, failure_description string, failure_count long",
    )
    total = sum(counts)
    cum = 0
    rows = []
    for code, cat, desc, n in pareto.collect():
        cum += n
        rows.append((code, cat, desc, n, round(100 * n / total, 2), round(100 * cum / total, 2)))
    p = spark.createDataFrame(rows, "failure_code string, failure_category string, failure_description string, "
                                    "failure_count long, failure_pct double, cumulative_failure_pct double")
    assert [r["pareto_class"] for r in A.pareto_class(p).collect()] == classes


def test_worst_weekly_change_keeps_any_sign(spark):
    mondays = [dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)]
    rows = []
    for d, passes in zip(mondays, (5, 6, 9)):
        rows += [("L", "S", d, "PASS", "1", None)] * passes + [("L", "S", d, "FAIL", "1", "x")] * (10 - passes)
    rows += [("L", "S2", mondays[0], "PASS", "1", None)]
    got = [(r["station_code"], r["week_start"], r["wow_change_pp"]) for r in A.worst_weekly_change(detail_rows(spark, rows)).collect()]
    assert got == [("S", mondays[1], 10.0)]


def test_iso_and_civil_years_differ(spark):
    d = spark.createDataFrame([(dt.date(2027, 1, 1),), (dt.date(2025, 12, 29),)], "test_date date")
    from fabyield.functions.dates import iso_week, iso_year, week_start
    got = d.select(iso_year("test_date").alias("y"), iso_week("test_date").alias("w"), week_start("test_date").alias("m"),
                   R.calendar_parts("test_date")["year"].alias("cy")).collect()
    assert (got[0]["y"], got[0]["w"], got[0]["m"], got[0]["cy"]) == (2026, 53, dt.date(2026, 12, 28), 2027)
    assert (got[1]["y"], got[1]["w"]) == (2026, 1)


def test_measures_on_empty_slice(spark):
    d = detail_rows(spark, [("L", "S", dt.date(2026, 1, 1), "PASS", "40", None)])
    r = R.overview_kpis(d, products=["NONE"]).first()
    assert r["total_tests"] == 0 and r["first_pass_yield"] is None
    assert R.failure_kpis(d).first()["cycle_target_attainment"] is None


def test_hotspot_rates(spark):
    rows = [("L", "S", dt.date(2026, 1, 1), "PASS", "1", None)] * 3 + [("L", "S", dt.date(2026, 1, 1), "FAIL", "1", "m")]
    got = {r["failure_description"]: (r["defect_rate"], r["line_station_defect_rate"])
           for r in R.failure_hotspots(detail_rows(spark, rows)).collect()}
    assert got == {None: (0.0, 0.0), "m": (1.0, 0.25)}


def test_numbering_within_groups_matches_row_number(spark):
    rows = [(i, None if i % 7 == 0 else ("HOT" if i % 3 else f"k{i % 5}")) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "raw_id long, serial_key string")
    got = number_within_groups(df, "serial_key", "raw_id", "r", bucket_width=16).select("raw_id", "r").collect()
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("serial_key").orderBy("raw_id"))).select("raw_id", "r")
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))


def test_dense_ordinal_splits_a_run_of_identical_keys(spark, tmp_path):
    # one key holds most rows; the tiebreaker lets the range partition split it
    rows = [("same", 1, i) for i in range(300)] + [("a", 2, 0), ("z", 1, 0)]
    df = spark.createDataFrame(rows, "export_file string, file_line int, pos int")
    tagged = tag_range_positions(df, ["export_file", "file_line", "pos"], 6)
    tagged.write.parquet(str(tmp_path / "t"))
    out = attach_ordinal(spark.read.parquet(str(tmp_path / "t")), "raw_id").collect()
    ids = sorted(r["raw_id"] for r in out)
    assert ids == list(range(1, 303))
    first = {(r["export_file"], r["file_line"]): r["raw_id"] for r in out if r["export_file"] != "same"}
    assert first[("a", 2)] == 1 and first[("z", 1)] == 302
    assert len({r["raw_id"] for r in out}) == 302


def test_keep_first_ranks_null_serials_as_one_group(spark):
    staged = spark.createDataFrame([row(1, None), row(2, " x "), row(3, None), row(4, "X")], STAGED)
    got = {r["raw_id"]: (r["serial_key"], r["dup_rank"]) for r in keep_first_per_serial(staged, bucket_width=2).collect()}
    assert got == {1: (None, 1), 2: ("X", 1), 3: (None, 2), 4: ("X", 2)}


def test_dimension_conform_drops_orphans(spark):
    d: Dimensions = dims(spark)
    assert sorted(r["line_code"] for r in d.lines.collect()) == ["L1", "L2"]
    assert [r["lot_code"] for r in d.lots.collect()] == ["LOT"]
    assert [r["test_type"] for r in d.stations.collect()] == ["AOI"]


def test_text_after_a_number_or_time_does_not_parse(spark):
    for tail in ("\n", "\t", "\u00a0"):
        row = spark.createDataFrame([("7" + tail, "12.50" + tail, "2025-11-01 10:00:00" + tail)], "i string, d string, t string")
        parsed = row.select(parsing.parse_int("i"), parsing.parse_decimal("d", 8, 2), parsing.parse_timestamp("t")).first()
        assert tuple(parsed) == (None, None, None)


def test_dimension_jobs_check_only_their_own_tables(spark, tmp_path):
    for table in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        if table == "production_lots":  # a repeated code, made up for the test
            rows = rows.union(rows.limit(1))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    assert jobs.conform_plants(spark, str(tmp_path)).count() == 5
    with pytest.raises(DimensionError, match="repeated code in production_lots"):
        jobs.conform_lots(spark, str(tmp_path))


def test_reporting_extract_types(spark):
    kinds = dict(jobs.reporting_extract(spark, data_dir("odd")).dtypes)
    assert len(kinds) == 31 and sum(k == "double" for k in kinds.values()) == 6
    assert {kinds[c] for c in ("Test Result ID", "Pass Count", "test_week")} == {"bigint"}
