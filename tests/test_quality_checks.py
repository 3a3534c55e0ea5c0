"""Each check finds the fault planted for it and passes without one."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fabyield.operators import cleaning as C
from fabyield.operators import conform as D
from fabyield.operators import quality as Q
from fabyield.plans.model import read_dimension_extracts

from .helpers import line, model_of

# Made-up export lines with one fault each.
ROWS = [
    line(1, "A"), line(2, " a "), line(3, "B", "ng", failure="fm"), line(4, "C", station="S9"), line(5, "", shift=" nIGHT"),
    line(6, "D", "FAIL"), line(7, "E", limits="2.0,1.0"), line(8, "F" * 31), line(9, "G", operator="o" * 21), line(10, "H", row=1),
    line(11, "I", lot="GONE", shift="dusk"),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    lots = [("LOT", "L1", "PR", dt.date(2026, 1, 1)), ("STRAY", "L7", "P7", dt.date(2026, 1, 1))]
    lines = [("L1", "P1", "Line"), ("L2", "P2", "Line")]
    return model_of(spark, tmp_path_factory.mktemp("load") / "x", *ROWS, production_lots=lots, production_lines=lines)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_gate_of_the_planted_rows(model):
    assert {r.raw_id: r.failed_rules for r in model.gated.collect() if not r.accepted} == {
        2: ["repeated_serial"], 4: ["unknown_station"], 6: ["failure_mode_mismatch"], 7: ["inverted_limits"], 8: ["bad_serial"],
        9: ["bad_operator"], 10: ["repeated_source_row_number"], 11: ["bad_shift", "unknown_lot"]}
    assert {r.test_result_id for r in model.fact.collect()} == {1, 3, 5}


def test_shifts_and_keys(model):
    assert {r.shift_name for r in C.normalize_shift(model.staged).collect()} == {"Day", "Night", "Dusk"}
    keys = D.assign_surrogate_keys(model.dims).collect()
    assert {(r.dimension, r.code, r.id) for r in keys} == {
        ("plant", "P1", 1), ("line", "L1", 1), ("product", "PR", 1), ("station", "S1", 1), ("failure_mode", "FM", 1), ("lot", "LOT", 1)}


def test_nulls_and_repeats(spark, model):
    assert all(r.passed for r in Q.check_not_null(model.staged, model.fact).collect())
    lacking = model.staged.withColumn("shift_name", F.when(F.col("raw_id") > 9, F.col("shift_name")))
    found = Q.check_not_null(lacking, model.fact).where("not passed")
    assert rows(found) == {("staged", "shift_name", 9, 0, False)}
    extracts = read_dimension_extracts(spark, model.source_dir)
    assert rows(Q.check_unique(extracts, model.staged, model.fact)) == {("staged.serial_number", "A", 2)}
    twice = extracts | {"products": extracts["products"].union(extracts["products"])}
    found = rows(Q.check_unique(twice, model.staged, model.fact.union(model.fact.where("test_result_id = 3"))))
    assert found == {("staged.serial_number", "A", 2), ("products.product_code", "PR", 2), ("fact.test_result_id", "3", 2),
                     ("fact.serial_number", "B", 2), ("fact.source_row_number", "3", 2)}


def test_orphans(spark, model):
    found = rows(Q.check_orphans(read_dimension_extracts(spark, model.source_dir), model.dims, model.staged))
    assert found == {("line.plant_code", "P2", 1), ("lot.line_code", "L7", 1), ("lot.product_code", "P7", 1),
                     ("staged.lot_code", "GONE", 1), ("staged.station_code", "S9", 1)}


def test_domains(spark, model):
    extracts = read_dimension_extracts(spark, model.source_dir)
    found = {r.rule_name: r.violations for r in Q.check_domain(extracts, model.dims, model.staged, model.fact).collect()}
    assert len(found) == 13 and {k: v for k, v in found.items() if v} == {"serial_length": 1, "operator_length": 1}
    bad = model.fact.selectExpr("'Noon' as shift_name", "'?' as outcome", "cast(0 as decimal(8,2)) as cycle_time_seconds")
    found = {r.rule_name: r.passed for r in Q.check_domain(extracts, model.dims, model.staged, bad).collect()}
    assert not any(found[r] for r in ("fact_shift", "fact_outcome", "fact_cycle_positive"))


def test_outcomes_limits_and_counts(model):
    resolved = C.resolved_rows(model.staged, model.dims)
    assert {r[0]: r[1:] for r in Q.check_outcome_consistency(resolved, model.fact).collect()} == {
        "fact": (0, 0, True), "staged": (0, 1, False)}
    assert rows(Q.check_spec_limits(C.cast_fields(model.staged), model.fact)) == {("staged", 1, False), ("fact", 0, True)}
    units = model.fact.count()
    assert rows(Q.check_row_count(model.fact, units, units)) == {(units, units, units, True)}
    assert not Q.check_row_count(model.fact, units + 1, units + 2).first().passed
    counts = {r.count_name: (r.observed, r.passed) for r in Q.check_expected_counts(model.gated, {"raw_rows": 11, "fail_rows": 2}).collect()}
    assert counts["raw_rows"] == (11, True) and counts["fail_rows"] == (1, False) and counts["pass_rows"] == (units - 1, None)


def test_repeated_serials_and_lot_mismatches(spark, model):
    assert rows(Q.repeated_serials(model.staged, model.gated)) == {("A", 2, 1, True)}
    lots = spark.createDataFrame([("LOT", "L2", "PR")], "lot_code string, line_code string, product_code string")
    assert {r.mismatch for r in Q.lot_assignment_mismatches(model.fact, lots).collect()} == {"line"}


def test_corrections_hold_the_rejected_text(model):
    rejected = {r.raw_id: r for r in Q.rejected_rows(model.staged, model.gated).collect()}
    assert set(rejected) == {r.raw_id for r in model.quarantine.collect()}
    assert rejected[11].shift_name == "dusk" and rejected[11].failed_rules == ["bad_shift", "unknown_lot"]
    assert Decimal(rejected[7].lower_spec_limit_text) == 2


def test_differences_count_repeats(spark):
    # made-up tables whose columns come in another order
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k long, v string")
    b = spark.createDataFrame([("x", 1), (None, 2), ("y", 3), ("y", 3)], "v string, k long")
    found = sorted(tuple(r) for r in Q.diff_tables(a, b, ("k", "v")).collect())
    assert found == [("a_only", 1, "x"), ("a_only", 3, "z"), ("b_only", 3, "y"), ("b_only", 3, "y")]
    assert Q.diff_tables(a, a, ("k",)).count() == 0
