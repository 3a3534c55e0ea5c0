"""Typed parsing of staged text fields.

Every parser strips U+0020 first, accepts one exact shape and returns null for
anything else; a row is malformed when its input is non-null but the parse is
null. All of it stays in JVM expressions (regex guard plus try_cast), so it
runs inside whole-stage codegen and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fabyield.functions.text import _col

INT_SHAPE = r"^-?[0-9]+\z"
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_int(c: Column | str) -> Column:
    """Optional minus and digits within int range, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_SHAPE), t.try_cast("int"))


def parse_timestamp(c: Column | str) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' naming a real wall-clock time, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to `scale` places.

    Null when the text is not '-?digits[.digits]' or the rounded value does
    not fit decimal(precision, scale). Rounding half away from zero to k
    places depends only on the first k + 1 fractional digits, so the text is
    cut there and cast to a long-backed decimal(18, k + 1): exact, and no
    arbitrary-precision arithmetic per row.
    """
    t = F.trim(_col(c))
    dot = F.instr(t, ".")
    cut = F.when(dot > 0, t.substr(F.lit(1), dot + F.lit(scale + 1))).otherwise(t)
    rounded = F.round(cut.try_cast(f"decimal(18,{scale + 1})"), scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(DECIMAL_SHAPE), rounded)


def parse_optional_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """As parse_decimal, but empty-after-trim text is a legitimate null."""
    return parse_decimal(F.nullif(F.trim(_col(c)), F.lit("")), precision, scale)


def failed_parse(raw: Column | str, parsed: Column) -> Column:
    """True when the input is non-null but its parse is null."""
    return _col(raw).isNotNull() & parsed.isNull()
