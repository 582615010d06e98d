"""Numeric readers for the platform's text counters, and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_integer(c, dtype: str = "decimal(38,9)") -> Column:
    """Leading digits of the text (``'12.57 h'`` gives 12); ``NULL`` when the text
    does not start with a digit or the number does not fit ``dtype``."""
    return F.regexp_substr(_col(c), F.lit(r"^\d+")).try_cast(dtype)


def first_decimal_hours(c, default_zero: bool = True) -> Column:
    """First match of digits, a dot and one digit (``'12.57 h'`` gives 12.5), as an
    exact ``decimal(38,1)``. ``'12 h'`` and ``'12,5 h'`` have no match: 0, or
    ``NULL`` when ``default_zero`` is false; so has a number of more than 37 digits."""
    value = F.regexp_substr(_col(c), F.lit(r"\d+\.\d")).try_cast("decimal(38,1)")
    return F.coalesce(value, F.lit(0).cast("decimal(38,1)")) if default_zero else value


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative longs (``den`` > 0)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def rounded_mean(total, count, places: int, divide_by: int = 1) -> Column:
    """``round(total / count / divide_by, places)`` with halves away from zero on the
    exact rational value, for a non-negative integer ``total`` and a ``count``.

    Rounding a double average can turn 0.285 into 0.28; here the rounding is done
    in integers: ``floor((2 * total * s + q) / (2 * q))`` with ``s = 10**places``
    and ``q = count * divide_by``. ``NULL`` when ``count`` is 0 or ``total`` is NULL.
    """
    total, count = _col(total).cast("long"), _col(count).cast("long")
    scale = 10 ** places
    den = count * F.lit(divide_by)
    num = total * F.lit(2 * scale) + den
    rounded = _floor_div(num, den * F.lit(2))
    return F.when(count > 0, rounded / F.lit(float(scale)))
