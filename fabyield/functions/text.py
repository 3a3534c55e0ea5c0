"""Text normalization expressions.

Codes arrive untrimmed and in mixed case. They are compared after removing
leading and trailing ASCII spaces (U+0020 only; tabs and other white space are
kept and make a code unknown) and upper-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; nulls stay null."""
    return F.trim(_col(c))


def norm(c: Column | str) -> Column:
    """Normalized code: spaces stripped, upper-cased. Idempotent."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Spaces stripped, or null when the input is null or nothing remains."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after stripping spaces."""
    return blank_to_null(c).isNull()


def title_label(c: Column | str) -> Column:
    """Spaces stripped, lower-cased, first letter of each word upper-cased."""
    return F.initcap(F.trim(_col(c)))


# Outcome spellings, compared after norm(): PASS and OK mean a pass, FAIL and NG a failure.
PASS_SPELLINGS = ("PASS", "OK")
FAIL_SPELLINGS = ("FAIL", "NG")

# Valid shifts after norm(), and how they are stored.
SHIFT_NAMES = ("DAY", "EVENING", "NIGHT")


def map_outcome(c: Column | str) -> Column:
    """'PASS' or 'FAIL' from the raw spelling; anything else (null included) is null."""
    n = norm(c)
    return F.when(n.isin(*PASS_SPELLINGS), F.lit("PASS")).when(
        n.isin(*FAIL_SPELLINGS), F.lit("FAIL")
    )
