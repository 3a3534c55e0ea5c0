"""The cleaning job: staged export text -> validated unit fact + quarantine.

Steps, all as column expressions and joins on the staged rows:

1. normalize: codes stripped of U+0020 and upper-cased, shift title-cased,
   outcome spellings mapped to PASS/FAIL, blank failure codes and
   measurements nulled, text fields parsed into typed values.
2. resolve: normalized codes looked up in the conformed dimensions; a miss
   stays null. The five fixed-size dimensions are broadcast; the lot
   dimension grows with the data and is joined by Spark's size-based choice.
3. first per serial: only the first load (smallest raw_id) of a normalized
   serial can be accepted. The first ids come from a grouped min (partially
   aggregated map-side, so a hot serial costs one row per task), and are
   sent to the rows as bitmaps, so no row moves.
4. gate: every rule is a non-null Boolean; failed_rules names the broken
   ones. Among rows passing every other rule, the first row (by raw_id) of a
   source row number wins and later ones break repeated_source_row_number.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.functions.parsing import (
    failed_parse,
    parse_decimal,
    parse_int,
    parse_optional_decimal,
    parse_timestamp,
)
from fabyield.functions.text import SHIFT_NAMES, blank_to_null, map_outcome, norm, title_label
from fabyield.operators.conform import Dimensions
from fabyield.operators.ordering import number_within_groups

MAX_SERIAL_LENGTH = 30
MAX_OPERATOR_LENGTH = 20

CODE_COLUMNS = ("serial_number", "lot_code", "line_code", "product_code", "station_code", "operator_code")


def normalize_codes(staged: DataFrame) -> DataFrame:
    """raw_id plus the six code columns stripped and upper-cased (nulls and empties kept)."""
    return staged.select("raw_id", *[norm(c).alias(c) for c in CODE_COLUMNS])


def normalize_shift(staged: DataFrame) -> DataFrame:
    return staged.select("raw_id", title_label("shift_name").alias("shift_name"))


def outcomes(staged: DataFrame) -> DataFrame:
    return staged.select("raw_id", map_outcome("outcome_text").alias("outcome"))


def blank_fields_to_null(staged: DataFrame) -> DataFrame:
    return staged.select(
        "raw_id",
        F.upper(blank_to_null("failure_code")).alias("failure_code"),
        blank_to_null("measurement_value_text").alias("measurement_value_text"),
        blank_to_null("lower_spec_limit_text").alias("lower_spec_limit_text"),
        blank_to_null("upper_spec_limit_text").alias("upper_spec_limit_text"),
    )


def typed_columns() -> dict[str, Column]:
    """Typed values parsed from the staged text fields."""
    return {
        "source_row_number": parse_int("source_row_number_text"),
        "tested_at": parse_timestamp("tested_at_text"),
        "cycle_time_seconds": parse_decimal("cycle_time_seconds_text", 8, 2),
        "measurement_value": parse_optional_decimal("measurement_value_text", 12, 4),
        "lower_spec_limit": parse_optional_decimal("lower_spec_limit_text", 12, 4),
        "upper_spec_limit": parse_optional_decimal("upper_spec_limit_text", 12, 4),
    }


_TYPED_SOURCES = {
    "source_row_number": "source_row_number_text",
    "tested_at": "tested_at_text",
    "cycle_time_seconds": "cycle_time_seconds_text",
    "measurement_value": "measurement_value_text",
    "lower_spec_limit": "lower_spec_limit_text",
    "upper_spec_limit": "upper_spec_limit_text",
}


def _malformed(field: str) -> Column:
    """Input non-null but typed value null. Blank measurements and limits are fine."""
    raw = F.col(_TYPED_SOURCES[field])
    if field in ("measurement_value", "lower_spec_limit", "upper_spec_limit"):
        raw = blank_to_null(raw)
    return failed_parse(raw, F.col(field))


def cast_fields(staged: DataFrame) -> DataFrame:
    """raw_id, the six typed fields and `malformed` (some field did not parse)."""
    typed = staged.withColumnRenamed("source_row_number", "source_row_number_text").withColumns(typed_columns())
    malformed = None
    for field in _TYPED_SOURCES:
        m = _malformed(field)
        malformed = m if malformed is None else (malformed | m)
    return typed.select("raw_id", *_TYPED_SOURCES.keys(), malformed.alias("malformed"))


def keep_first_per_serial(staged: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """raw_id, serial_key and dup_rank: position among rows of the same normalized serial by raw_id."""
    keyed = staged.select("raw_id", norm("serial_number").alias("serial_key"))
    return number_within_groups(keyed, "serial_key", "raw_id", "dup_rank", bucket_width).select(
        "raw_id", "serial_key", "dup_rank"
    )


def prepare(staged: DataFrame) -> DataFrame:
    """Staged rows with normalized keys, mapped labels and typed values added."""
    typed = staged.withColumnRenamed("source_row_number", "source_row_number_text")
    return typed.withColumns(
        {
            "serial_key": norm("serial_number"),
            "lot_key": norm("lot_code"),
            "line_key": norm("line_code"),
            "product_key": norm("product_code"),
            "station_key": norm("station_code"),
            "failure_key": F.upper(blank_to_null("failure_code")),
            "operator_key": norm("operator_code"),
            "shift_key": norm("shift_name"),
            "shift_label": title_label("shift_name"),
            "outcome": map_outcome("outcome_text"),
            **typed_columns(),
        }
    )


def _lookup(df: DataFrame, dim: DataFrame, code: str, key: str, out: str, broadcast: bool) -> DataFrame:
    right = dim.select(F.col(code).alias(key), F.col(code).alias(out))
    if broadcast:
        right = F.broadcast(right)
    return df.join(right, key, "left")


def resolve_keys(prepared: DataFrame, dims: Dimensions) -> DataFrame:
    """Add resolved codes (lot_code_r, line_code_r, ...): the matched normalized code or null.

    A row's line and product are never compared with its lot's.
    """
    out = _lookup(prepared, dims.lots, "lot_code", "lot_key", "lot_code_r", False)
    out = _lookup(out, dims.lines, "line_code", "line_key", "line_code_r", True)
    out = _lookup(out, dims.products, "product_code", "product_key", "product_code_r", True)
    out = _lookup(out, dims.stations, "station_code", "station_key", "station_code_r", True)
    return _lookup(out, dims.failure_modes, "failure_code", "failure_key", "failure_code_r", True)


def _row_rules() -> list[tuple[str, Column]]:
    """(rule name, broken) for every rule decided by the row alone; non-null Booleans."""
    c = F.col

    def broken(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    measurement_bad = None
    for field in ("measurement_value", "lower_spec_limit", "upper_spec_limit"):
        m = _malformed(field)
        measurement_bad = m if measurement_bad is None else (measurement_bad | m)
    return [
        ("bad_serial", c("serial_number").isNull() | broken(F.length("serial_key") > MAX_SERIAL_LENGTH)),
        ("unknown_lot", c("lot_code_r").isNull()),
        ("unknown_line", c("line_code_r").isNull()),
        ("unknown_product", c("product_code_r").isNull()),
        ("unknown_station", c("station_code_r").isNull()),
        ("bad_shift", ~broken(c("shift_key").isin(*SHIFT_NAMES))),
        ("bad_outcome", c("outcome").isNull()),
        ("bad_timestamp", c("tested_at").isNull()),
        ("bad_cycle_time", c("cycle_time_seconds").isNull() | broken(c("cycle_time_seconds") <= 0)),
        ("bad_measurement", broken(measurement_bad)),
        ("inverted_limits", broken(c("lower_spec_limit") > c("upper_spec_limit"))),
        ("bad_operator", c("operator_code").isNull() | broken(F.length("operator_key") > MAX_OPERATOR_LENGTH)),
        ("bad_source_row_number", c("source_row_number").isNull()),
        (
            "failure_mode_mismatch",
            broken((c("outcome") == "FAIL") & c("failure_code_r").isNull())
            | broken((c("outcome") == "PASS") & c("failure_code_r").isNotNull()),
        ),
    ]


# Every rule a staged row can break, in gate order.
RULE_NAMES = (
    "repeated_serial",
    "bad_serial",
    "unknown_lot",
    "unknown_line",
    "unknown_product",
    "unknown_station",
    "bad_shift",
    "bad_outcome",
    "bad_timestamp",
    "bad_cycle_time",
    "bad_measurement",
    "inverted_limits",
    "bad_operator",
    "bad_source_row_number",
    "failure_mode_mismatch",
    "repeated_source_row_number",
)


def resolved_rows(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """One narrow pass per staged row: typed fact columns, the serial key and the
    row-level rules already broken (`_row_rules`), ready for the two
    first-load rules of gate_rows.
    """
    prepared = resolve_keys(prepare(staged), dims)
    row_rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _row_rules()]))
    return prepared.select(
        "raw_id",
        "serial_key",
        row_rules.alias("_row_rules"),
        "source_row_number",
        F.col("lot_code_r").alias("lot_code"),
        F.col("line_code_r").alias("line_code"),
        F.col("product_code_r").alias("product_code"),
        F.col("station_code_r").alias("station_code"),
        F.col("failure_code_r").alias("failure_code"),
        F.col("shift_label").alias("shift_name"),
        "tested_at",
        "outcome",
        "cycle_time_seconds",
        "measurement_value",
        "lower_spec_limit",
        "upper_spec_limit",
        F.col("operator_key").alias("operator_code"),
        reduce(or_, map(_malformed, _TYPED_SOURCES)).alias("malformed"),
    )


def marked(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """rows with the Boolean column `name`: whether ids holds their raw_id.

    The ids are sent to every task as bitmaps, one bit for each row of the load
    (33 MB for 266 million rows), so that the rows themselves stay where they are.
    """
    bits = ids.select(F.bitmap_bucket_number("raw_id").alias("_bucket"), F.bitmap_bit_position("raw_id").alias("_bit"))
    bits = bits.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    joined = rows.withColumn("_bucket", F.bitmap_bucket_number("raw_id")).join(F.broadcast(bits), "_bucket", "left")
    held = F.expr("""getbit(ascii(decode(substring(_bits, cast(bitmap_bit_position(raw_id) div 8 as int) + 1, 1), 'ISO-8859-1')),
                            cast(bitmap_bit_position(raw_id) % 8 as int)) = 1""")
    return joined.withColumn(name, F.coalesce(held, F.lit(False))).drop("_bucket", "_bits")


def gate(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Every staged row with its typed and resolved values, failed_rules and accepted."""
    return gate_rows(resolved_rows(staged, dims))


def gate_rows(rows: DataFrame, prior_serials: DataFrame | None = None,
              prior_source_rows: DataFrame | None = None) -> DataFrame:
    """Add the two first-load rules to resolved rows (see resolved_rows) and decide.

    Output columns: raw_id, accepted, failed_rules, the fact columns (named as
    in the fact; filled from the row whatever its verdict) and malformed.
    `rows` is used three times (serial firsts, source-row-number winners, the
    rows themselves); persisting it avoids parsing three times.

    For a batch appended to an earlier load, prior_serials (column
    serial_key, null meaning the null-serial group) lists serial keys of all
    earlier staged rows, and prior_source_rows (column source_row_number) the
    numbers taken by earlier accepted rows; a batch row repeating either is
    not first.
    """
    keyed = rows.groupBy("serial_key").agg(F.min("raw_id").alias("raw_id"))
    if prior_serials is not None:
        # Only the batch's own keys matter; as the small side they can be broadcast, and the history stays in place.
        batch = rows.select(F.col("serial_key").alias("_batch_key"))
        seen = prior_serials.select(F.col("serial_key").alias("_seen_key"))
        seen = seen.join(batch, seen["_seen_key"].eqNullSafe(batch["_batch_key"]), "left_semi").distinct()
        keyed = keyed.join(seen, keyed["serial_key"].eqNullSafe(seen["_seen_key"]), "left_anti")
    flagged = marked(rows, keyed, "_first")
    repeated = F.when(~F.col("_first"), F.array(F.lit("repeated_serial"))).otherwise(F.array().cast("array<string>"))
    flagged = flagged.withColumn("_other_rules", F.concat(repeated, F.col("_row_rules")))
    # Rows passing every other rule compete for their source row number.
    candidates = flagged.where(F.size("_other_rules") == 0).select("raw_id", "source_row_number")
    srn_firsts = candidates.groupBy("source_row_number").agg(F.min("raw_id").alias("raw_id"))
    if prior_source_rows is not None:
        batch = rows.select("source_row_number")
        taken = prior_source_rows.select("source_row_number").join(batch, "source_row_number", "left_semi").distinct()
        srn_firsts = srn_firsts.join(taken, "source_row_number", "left_anti")
    gated = marked(flagged, srn_firsts, "_srn_first")
    srn_repeat = (F.size("_other_rules") == 0) & ~F.col("_srn_first")
    failed = F.sort_array(
        F.when(srn_repeat, F.array(F.lit("repeated_source_row_number"))).otherwise(F.col("_other_rules"))
    )
    return gated.select(
        "raw_id",
        (F.size(failed) == 0).alias("accepted"),
        failed.alias("failed_rules"),
        F.col("raw_id").alias("test_result_id"),
        "source_row_number",
        F.col("serial_key").alias("serial_number"),
        "lot_code",
        "line_code",
        "product_code",
        "station_code",
        "failure_code",
        "shift_name",
        "tested_at",
        "outcome",
        "cycle_time_seconds",
        "measurement_value",
        "lower_spec_limit",
        "upper_spec_limit",
        "operator_code",
        "malformed",
    )
