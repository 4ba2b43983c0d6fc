"""Shared measures and exact rounding.

Reports round ratios and means half away from zero on the exact value. Spark's
``round`` is exact on decimals but a double quotient has already lost the exact
value, and decimal division rounds at six places before the final rounding.
So a rounded ratio is computed from whole numbers: with integer numerator ``n``
and positive integer denominator ``d``, the quotient rounded to ``k`` places is
``sign(n) * floor((2*|n|*10^k + d) / (2*d)) / 10^k``. The floor is taken as
``(x - pmod(x, y)) / y``, which stays exact in decimal and integer arithmetic.

Money (scale 2) and rates (scale 4) are turned into whole units with
:func:`units` before they enter a ratio; sums of those units are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def col(x) -> Column:
    """A Column from a column name or a Column."""
    return F.col(x) if isinstance(x, str) else x


def units(x, scale: int) -> Column:
    """A decimal value as a whole number of 10^-scale units (decimal(38,0))."""
    return (col(x) * F.lit(10**scale)).cast(WHOLE)


def _rounded_units(num, den, places: int) -> Column:
    """Whole number q with q / 10^places = num / den rounded half away from zero.

    ``num`` and ``den`` must hold whole numbers; NULL when ``den`` is 0 or NULL.
    """
    n = col(num).cast(WHOLE)
    d = col(den).cast(WHOLE)
    x = F.abs(n) * F.lit(2 * 10**places) + d
    y = d * F.lit(2)
    q = ((x - F.pmod(x, y)) / y).cast(WHOLE)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d != 0, signed)


def round_div(num, den, places: int) -> Column:
    """num / den rounded half away from zero to ``places``, as a double.

    Both arguments hold whole numbers; a zero or NULL divisor gives NULL.
    """
    return _rounded_units(num, den, places).cast("double") / F.lit(float(10**places))


def round_div_dec(num, den, places: int, precision: int = 18, scale: int | None = None) -> Column:
    """As :func:`round_div` but returned as an exact decimal."""
    s = places if scale is None else scale
    q = _rounded_units(num, den, places)
    return (q / F.lit(10**places)).cast(f"decimal({precision},{s})")


def round_half_up(x, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(col(x), places).cast("double")


def mean_rounded(x, scale: int, places: int) -> Column:
    """Mean of a decimal (or integer, scale 0) column over non-null rows, rounded exactly.

    Use inside ``agg``; NULL when the group has no non-null value.
    """
    return round_div(F.sum(units(x, scale)), F.count(col(x)) * F.lit(10**scale), places)


def ratio_of_sums(num, den, scale: int, places: int) -> Column:
    """sum(num) / sum(den) for two columns of the same decimal scale, rounded.

    Use inside ``agg``; NULL when the denominator's sum is 0 or NULL.
    """
    return round_div(F.sum(units(num, scale)), F.sum(units(den, scale)), places)


def pct_of(part, whole, places: int) -> Column:
    """100 * part / whole for whole-number columns, rounded; NULL on a zero whole."""
    return round_div(col(part).cast(WHOLE) * F.lit(100), whole, places)


def floor_at_least(x, minimum) -> Column:
    """``max(x, minimum)`` that keeps a NULL input NULL (``greatest`` skips NULLs)."""
    c = col(x)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(minimum)))


def exact_mean(x) -> Column:
    """Unrounded mean as a double: the exact sum, converted once, over the count.

    Summing exactly before converting keeps the result independent of how the
    rows are split across tasks. Use inside ``agg``.
    """
    c = col(x)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
