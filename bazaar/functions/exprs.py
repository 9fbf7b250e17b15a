"""Exact money and time arithmetic as built-in column expressions.

Means and shares are computed as a decimal division of an exact sum by a count
and then rounded half away from zero, never through doubles, so a cent is never
lost to binary rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round(numerator, denominator, places: int = 2) -> Column:
    """``round(numerator / denominator, places)`` half away from zero, as decimal(20, places).

    The numerator is an exact decimal or integer sum and the denominator a count;
    a zero or NULL denominator gives NULL.
    """
    num = _col(numerator).cast("decimal(20,2)")
    den = _col(denominator).cast("decimal(20,0)")
    quotient = F.try_divide(num, F.when(den != 0, den))
    return F.round(quotient, places).cast(f"decimal(20,{places})")


def pct_round(part, whole, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``places`` places."""
    return div_round(_col(part).cast("decimal(20,0)") * F.lit(100), whole, places)


def day_name_padded(date_col) -> Column:
    """English day name right-padded with spaces to nine characters ('Sunday   ')."""
    return F.rpad(F.date_format(_col(date_col), "EEEE"), 9, " ")
