"""Exact rounding of ratios and differences of ratios.

Reported percentages are rounded half away from zero from the exact value.
Doubles cannot do that (23 of 160 is 14.375 exactly, 14.37499... in binary),
so ratios of counts are rounded with integer arithmetic on decimal(38,0):

    round(n / d, k) = sign(n) * ((2 * |n| * 10^k + d) div (2 * d)) / 10^k,  d > 0

and the result is returned as the double nearest to that decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fabyield.functions.text import _col

_D = "decimal(38,0)"


def _dec(c: Column | str) -> Column:
    return _col(c).cast(_D)


def round_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places`, as double; null if den is 0 or null."""
    n, d = _dec(num), _dec(den)
    scale = F.lit(10**places).cast(_D)
    a = F.lit(2).cast(_D) * F.abs(n) * scale + d
    b = F.lit(2).cast(_D) * d
    # exact floor(a / b): subtract the remainder so the division has none
    mag = ((a - a % b) / b).cast(_D)
    signed = F.when(n < 0, -mag).otherwise(mag)
    # both operands are exact doubles, so the quotient is the double nearest the decimal
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**places)))


def round_pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """100 * num / den rounded half away from zero, as double."""
    return round_ratio(_dec(num) * F.lit(100).cast(_D), den, places)


def round_pct_change(p1: Column | str, t1: Column | str, p0: Column | str, t0: Column | str,
                     places: int = 2) -> Column:
    """(100*p1/t1 - 100*p0/t0) rounded half away from zero, exactly; null if a side is missing."""
    a1, b1, a0, b0 = _dec(p1), _dec(t1), _dec(p0), _dec(t0)
    num = (a1 * b0 - a0 * b1) * F.lit(100).cast(_D)
    return round_ratio(num, b1 * b0, places)


def pct(num: Column | str, den: Column | str) -> Column:
    """Unrounded 100 * num / den as double; null when den is 0."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den as double; null when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c: Column | str, places: int = 2, snap: int = 9) -> Column:
    """Round a double half away from zero after snapping it to `snap` places.

    For values computed in floating point (means of ratios) whose exact value
    has few decimals: the snap removes binary noise such as 12.34499999999
    standing for 12.345 before the final rounding.
    """
    snapped = F.round(_col(c).cast(f"decimal(38,{snap})"), snap)
    return F.round(snapped, places).cast("double")


def mean_decimal(total: Column | str, count: Column | str, places: int = 2,
                 total_scale: int = 2) -> Column:
    """Exact mean from a decimal sum with `total_scale` places and a count, rounded."""
    shift = F.lit(10**total_scale).cast(_D)
    return round_ratio(_col(total) * shift, _dec(count) * shift, places)
