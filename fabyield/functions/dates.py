"""Date parts: civil calendar parts for the report calendar, ISO week parts for the detail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fabyield.functions.text import _col


def iso_year(d: Column | str) -> Column:
    """ISO 8601 week-numbering year (2025-12-29 belongs to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number 1..53."""
    return F.weekofyear(_col(d)).cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def quarter_label(quarter_no: Column | str) -> Column:
    return F.concat(F.lit("Qtr "), _col(quarter_no).cast("string"))


def month_name(d: Column | str) -> Column:
    """English full month name ('January')."""
    return F.date_format(_col(d), "MMMM")
