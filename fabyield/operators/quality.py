"""Data-quality checks over the staged rows, the dimensions and the fact.

Each check returns rows of (what, observed, expected, passed) or the
offending keys, so it can be asserted, stored or shown. Row-level checks on
one table are fused into a single aggregation (one scan, partial aggregation
map-side), and key checks are grouped aggregations, never collects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield import schemas
from fabyield.functions.rounding import round_pct
from fabyield.functions.text import blank_to_null, norm
from fabyield.operators.conform import DIMENSION_CODES, Dimensions


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(df: DataFrame, counts: Mapping[str, Column], name_col: str, value_col: str) -> DataFrame:
    """One aggregation computing every count, then one row per count."""
    agg = df.agg(*[c.alias(n) for n, c in counts.items()])
    return agg.unpivot([], list(counts), name_col, value_col)


STAGED_REQUIRED = (
    "serial_number",
    "tested_at_text",
    "operator_code",
    "source_row_number",
    "cycle_time_seconds_text",
    "outcome_text",
    "shift_name",
    "lot_code",
    "line_code",
    "product_code",
    "station_code",
)

FACT_OPTIONAL = ("failure_code", "measurement_value", "lower_spec_limit", "upper_spec_limit")


def check_not_null(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """(layer, column_name, observed nulls, expected 0, passed) for required columns."""
    fact_required = [c for c in schemas.FACT_COLUMNS if c not in FACT_OPTIONAL]
    parts = []
    for layer, df, cols in (("staged", staged, STAGED_REQUIRED), ("fact", fact, fact_required)):
        counts = {c: F.count_if(F.col(c).isNull()) for c in cols}
        parts.append(_unpivot_counts(df, counts, "column_name", "observed").select(F.lit(layer).alias("layer"), "column_name", "observed"))
    return _union(parts).select(
        "layer", "column_name", F.col("observed").cast("bigint"), F.lit(0).cast("bigint").alias("expected"),
        (F.col("observed") == 0).alias("passed"),
    )


def check_unique(extracts: Mapping[str, DataFrame], staged: DataFrame, fact: DataFrame) -> DataFrame:
    """(key_name, key_value, occurrences) for every key value found more than once."""
    parts = [
        extracts[table].select(F.lit(f"{table}.{code}").alias("key_name"), norm(code).alias("key_value"))
        for table, code in DIMENSION_CODES.values()
    ]
    for col in ("test_result_id", "serial_number", "source_row_number"):
        parts.append(fact.select(F.lit(f"fact.{col}").alias("key_name"), F.col(col).cast("string").alias("key_value")))
    parts.append(
        staged.select(F.lit("staged.serial_number").alias("key_name"), norm("serial_number").alias("key_value"))
        .where(F.col("key_value").isNotNull())
    )
    return (
        _union(parts).groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _orphans(relation: str, child: DataFrame, code: str, parents: DataFrame, parent_code: str,
             blank_is_null: bool = True) -> DataFrame:
    key = blank_to_null(norm(code)) if blank_is_null else norm(code)
    children = child.select(key.alias("child_code")).where(F.col("child_code").isNotNull())
    known = parents.select(norm(parent_code).alias("child_code")).distinct()
    return (
        children.join(known, "child_code", "left_anti")
        .groupBy("child_code").agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(relation).alias("relation"), "child_code", "orphan_rows")
    )


def check_orphans(extracts: Mapping[str, DataFrame], dims: Dimensions, staged: DataFrame) -> DataFrame:
    """(relation, child_code, orphan_rows) for child codes without a parent.

    Extract-to-extract relations (line to plant, lot to line and product) and
    staged rows to the kept dimensions. Null or empty child codes are no
    orphans. Staged codes are grouped before they meet the (small) parent
    lists, so the anti-joins see one row per distinct orphan candidate.
    """
    parts = [
        _orphans("line.plant_code", extracts["production_lines"], "plant_code", extracts["plant_sites"], "plant_code"),
        _orphans("lot.line_code", extracts["production_lots"], "line_code", extracts["production_lines"], "line_code"),
        _orphans("lot.product_code", extracts["production_lots"], "product_code", extracts["products"], "product_code"),
    ]
    staged_codes = {
        "lot_code": (dims.lots, "lot_code"),
        "line_code": (dims.lines, "line_code"),
        "product_code": (dims.products, "product_code"),
        "station_code": (dims.stations, "station_code"),
        "failure_code": (dims.failure_modes, "failure_code"),
    }
    for col, (parent, pcode) in staged_codes.items():
        counted = (
            staged.select(blank_to_null(norm(col)).alias("child_code")).where(F.col("child_code").isNotNull())
            .groupBy("child_code").agg(F.count(F.lit(1)).alias("orphan_rows"))
        )
        known = parent.select(F.col(pcode).alias("child_code"))
        parts.append(
            counted.join(known, "child_code", "left_anti").select(
                F.lit(f"staged.{col}").alias("relation"), "child_code", "orphan_rows"
            )
        )
    return _union(parts)


# Code length limits of the dimensions.
CODE_LENGTHS = {
    "plant_code_length": ("plant", "plant_code", 10),
    "line_code_length": ("line", "line_code", 20),
    "product_code_length": ("product", "product_code", 30),
    "station_code_length": ("station", "station_code", 20),
    "failure_code_length": ("failure_mode", "failure_code", 30),
    "lot_code_length": ("lot", "lot_code", 40),
}


def check_domain(extracts: Mapping[str, DataFrame], dims: Dimensions, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """(rule_name, violations, passed): values outside domains or length limits; nulls pass."""

    def violations(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    parts = [
        _unpivot_counts(
            extracts["test_stations"],
            {"station_test_type": violations(~norm("test_type").isin("AOI", "ICT", "FCT"))},
            "rule_name", "violations",
        ),
        _unpivot_counts(
            extracts["products"],
            {"product_target_positive": violations(F.col("target_cycle_seconds") <= 0)},
            "rule_name", "violations",
        ),
        _unpivot_counts(
            fact,
            {
                "fact_shift": violations(~F.col("shift_name").isin("Day", "Evening", "Night")),
                "fact_outcome": violations(~F.col("outcome").isin("PASS", "FAIL")),
                "fact_cycle_positive": violations(F.col("cycle_time_seconds") <= 0),
            },
            "rule_name", "violations",
        ),
        _unpivot_counts(
            staged,
            {
                "serial_length": violations(F.length(norm("serial_number")) > 30),
                "operator_length": violations(F.length(norm("operator_code")) > 20),
            },
            "rule_name", "violations",
        ),
    ]
    by_name = dims.by_name()
    for rule, (dim, code, limit) in CODE_LENGTHS.items():
        parts.append(_unpivot_counts(by_name[dim], {rule: violations(F.length(code) > limit)}, "rule_name", "violations"))
    return _union(parts).select("rule_name", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


def _consistency(df: DataFrame, layer: str, outcome: Column, mode: Column) -> DataFrame:
    return df.agg(
        F.count_if((outcome == "PASS") & mode.isNotNull()).alias("pass_with_mode"),
        F.count_if((outcome == "FAIL") & mode.isNull()).alias("fail_without_mode"),
    ).select(
        F.lit(layer).alias("layer"), "pass_with_mode", "fail_without_mode",
        ((F.col("pass_with_mode") == 0) & (F.col("fail_without_mode") == 0)).alias("passed"),
    )


def check_outcome_consistency(resolved_staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows whose outcome and failure-mode presence disagree, in the fact and before the gate.

    resolved_staged carries `outcome` (mapped) and `failure_code` (resolved).
    """
    return _consistency(fact, "fact", F.col("outcome"), F.col("failure_code")).unionByName(
        _consistency(resolved_staged, "staged", F.col("outcome"), F.col("failure_code"))
    )


def check_spec_limits(typed_staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows whose lower spec limit exceeds the upper, before the gate and in the fact."""

    def inverted(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.count_if(F.col("lower_spec_limit") > F.col("upper_spec_limit")).alias("inverted")).select(
            F.lit(layer).alias("layer"), "inverted", (F.col("inverted") == 0).alias("passed")
        )

    return inverted(typed_staged, "staged").unionByName(inverted(fact, "fact"))


def check_row_count(fact: DataFrame, lo: int = 1, hi: int = 1_000_000_000) -> DataFrame:
    """The fact's row count against inclusive bounds."""
    return fact.agg(F.count(F.lit(1)).alias("observed")).select(
        "observed", F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi"),
        F.col("observed").between(lo, hi).alias("passed"),
    )


COUNT_NAMES = ("raw_rows", "clean_rows", "rejected_rows", "pass_rows", "fail_rows")


def check_expected_counts(gated: DataFrame, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Staged, clean, rejected, pass and fail counts against caller-supplied values.

    Without expected values the observed counts are reported with a null
    expectation, ready to be recorded as the next run's baseline.
    """
    accepted = F.col("accepted")
    counts = {
        "raw_rows": F.count(F.lit(1)),
        "clean_rows": F.count_if(accepted),
        "rejected_rows": F.count_if(~accepted),
        "pass_rows": F.count_if(accepted & (F.col("outcome") == "PASS")),
        "fail_rows": F.count_if(accepted & (F.col("outcome") == "FAIL")),
    }
    observed = _unpivot_counts(gated, counts, "count_name", "observed")
    expected = expected or {}
    exp = F.create_map(*[x for n in COUNT_NAMES for x in (F.lit(n), F.lit(expected.get(n)).cast("bigint"))])
    return observed.select(
        "count_name", F.col("observed").cast("bigint"), exp[F.col("count_name")].alias("expected"),
    ).withColumn("passed", F.col("observed") == F.col("expected"))


def load_summary(gated: DataFrame, daily: DataFrame) -> DataFrame:
    """One row: staged, clean and rejected rows and daily summary rows."""
    counts = gated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("accepted")).alias("clean_rows"),
        F.count_if(~F.col("accepted")).alias("rejected_rows"),
    )
    return counts.crossJoin(daily.agg(F.count(F.lit(1)).alias("daily_summary_rows")))


def reconcile_views(fact: DataFrame, detail: DataFrame, daily: DataFrame, stations: DataFrame,
                    pareto: DataFrame) -> DataFrame:
    """Detail rows and view totals against the fact's counts."""
    f = fact.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "FAIL").alias("fails"))
    observed = (
        detail.agg(F.count(F.lit(1)).alias("detail_rows"))
        .crossJoin(daily.agg(F.sum("tested_units").alias("daily_tested_total")))
        .crossJoin(stations.agg(F.sum("tested_units").alias("station_tested_total")))
        .crossJoin(pareto.agg(F.sum("failure_count").alias("pareto_failure_total")))
        .crossJoin(f)
    )
    rows = []
    for name, exp in (("detail_rows", "n"), ("daily_tested_total", "n"), ("station_tested_total", "n"),
                      ("pareto_failure_total", "fails")):
        rows.append(observed.select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("observed"),
            F.col(exp).cast("bigint").alias("expected"),
        ))
    return _union(rows).withColumn("passed", F.col("observed") == F.col("expected"))


def repeated_serials(staged: DataFrame, gated: DataFrame) -> DataFrame:
    """Serials loaded more than once: copies, the first load and whether it was accepted."""
    groups = (
        staged.select(norm("serial_number").alias("serial_number"), "raw_id")
        .where(F.col("serial_number").isNotNull())
        .groupBy("serial_number")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("raw_id").alias("first_raw_id"))
        .where(F.col("copies") > 1)
    )
    verdict = gated.select(F.col("raw_id").alias("first_raw_id"), F.col("accepted").alias("first_accepted"))
    return groups.join(verdict, "first_raw_id").select("serial_number", "copies", "first_raw_id", "first_accepted")


# Rules of the strict load's own gate (the others are constraint violations).
STRICT_GATE_RULES = (
    "repeated_serial",
    "unknown_lot",
    "unknown_line",
    "unknown_product",
    "unknown_station",
    "bad_shift",
    "bad_outcome",
    "bad_cycle_time",
    "failure_mode_mismatch",
)
STRICT_CONSTRAINT_RULES = ("bad_serial", "bad_timestamp", "bad_operator", "bad_source_row_number", "inverted_limits")


def strict_load_precheck(gated: DataFrame) -> DataFrame:
    """Staged rows that would stop a strict load: 'malformed', else 'constraint'."""
    rules = F.col("failed_rules")
    passes_gate = F.size(F.array_intersect(rules, F.array(*[F.lit(r) for r in STRICT_GATE_RULES]))) == 0
    breaks = F.size(F.array_intersect(rules, F.array(*[F.lit(r) for r in STRICT_CONSTRAINT_RULES]))) > 0
    rows = gated.select("raw_id", "malformed", "source_row_number", passes_gate.alias("_gate"), breaks.alias("_breaks"))
    eligible = rows.where(~F.col("malformed") & F.col("_gate"))
    winners = (
        eligible.where(F.col("source_row_number").isNotNull())
        .groupBy("source_row_number").agg(F.min("raw_id").alias("raw_id"))
        .select("raw_id", F.lit(True).alias("_srn_first"))
    )
    judged = eligible.join(winners, "raw_id", "left").where(
        F.col("_breaks") | (F.col("source_row_number").isNotNull() & F.col("_srn_first").isNull())
    )
    return rows.where(F.col("malformed")).select("raw_id", F.lit("malformed").alias("problem")).unionByName(
        judged.select("raw_id", F.lit("constraint").alias("problem"))
    )


PROFILED_COLUMNS = ("line_code", "product_code", "station_code", "shift_name", "outcome_text", "failure_code")


def profile_raw_labels(exports: DataFrame, cols: tuple[str, ...] = PROFILED_COLUMNS) -> DataFrame:
    """Each raw spelling of categorical export fields with its row count and a padded flag."""
    long = exports.select(*cols).unpivot([], list(cols), "column_name", "raw_value")
    return long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count")).select(
        "column_name", "raw_value", "row_count", (F.col("raw_value") != F.trim("raw_value")).alias("padded")
    )


def lot_assignment_mismatches(fact: DataFrame, lots: DataFrame) -> DataFrame:
    """Clean units whose line or product differs from their lot's."""
    lot = lots.select("lot_code", F.col("line_code").alias("lot_line_code"), F.col("product_code").alias("lot_product_code"))
    joined = fact.select("test_result_id", "lot_code", "line_code", "product_code").join(lot, "lot_code")
    line_diff = F.col("line_code") != F.col("lot_line_code")
    product_diff = F.col("product_code") != F.col("lot_product_code")
    mismatch = (
        F.when(line_diff & product_diff, F.lit("both")).when(line_diff, F.lit("line")).when(product_diff, F.lit("product"))
    )
    return joined.where(line_diff | product_diff).select(
        "test_result_id", "lot_code", "line_code", "lot_line_code", "product_code", "lot_product_code",
        mismatch.alias("mismatch"),
    )



DIFF_COLUMNS = ("test_result_id", "serial_number", "outcome", "tested_at")


def diff_tables(a: DataFrame, b: DataFrame, shown: tuple[str, ...] = DIFF_COLUMNS) -> DataFrame:
    """Rows found on one side only, compared on all shared columns as multisets.

    A row twice in `a` and once in `b` gives one 'a_only' row. Empty when
    the two loads agree.
    """
    cols = [c for c in a.columns if c in b.columns]
    both = a.select(*cols, F.lit(1).alias("_more_in_a")).union(b.select(*cols, F.lit(-1)))
    differing = both.groupBy(*cols).agg(F.sum("_more_in_a").alias("_more_in_a")).where("_more_in_a <> 0")
    side = F.when(F.col("_more_in_a") > 0, "a_only").otherwise("b_only")
    times = F.array_repeat(side, F.abs("_more_in_a").cast("int"))
    return differing.select(F.explode(times).alias("side"), *shown)


def rejected_rows(staged: DataFrame, gated: DataFrame) -> DataFrame:
    """Every rejected row with its original text and the rules it broke, as a file to correct and deliver again."""
    return staged.join(gated.where(~F.col("accepted")).select("raw_id", "failed_rules"), "raw_id")


def reject_reasons_by_station(staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """How many rows of each exported station code break each rule, and how many break no other."""
    station = norm("station_code").alias("station_code")
    sent = staged.groupBy(station).agg(F.count(F.lit(1)).alias("staged_rows"))
    broken = rejected.select(station, F.explode("failed_rules").alias("failed_rule"), (F.size("failed_rules") == 1).alias("alone"))
    counts = broken.groupBy("station_code", "failed_rule").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.count_if("alone").alias("only_this_rule"))
    return counts.join(sent, counts["station_code"].eqNullSafe(sent["station_code"])).select(
        counts["station_code"], "failed_rule", "staged_rows", "rejected_rows", "only_this_rule",
        round_pct("rejected_rows", "staged_rows").alias("rejected_pct"))
