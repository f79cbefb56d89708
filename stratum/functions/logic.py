"""Conditional, null-handling and arithmetic helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._util import col

# Spellings accepted as "true" for yes/no flags kept as text.
TRUTHY = ("Y", "YES", "1", "TRUE")


def is_truthy(c) -> Column:
    """Trimmed, upper-cased value in Y, YES, 1, TRUE; null is false."""
    return F.coalesce(F.upper(F.trim(col(c))).isin(list(TRUTHY)), F.lit(False))


def classify(rules, default=None) -> Column:
    """``CASE``: the first (condition, value) pair that holds wins."""
    out = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(default)


def multiply(x, y, precision: int = 2) -> Column:
    """Product rounded half up to ``precision`` places."""
    return F.round(col(x) * col(y), precision)


def price_band(c) -> Column:
    """Below 100 ``low``, below 200 ``medium``, otherwise (null included) ``high``."""
    c = col(c)
    return F.when(c < 100, "low").when(c < 200, "medium").otherwise("high")


def safe_ratio(num, den, places: int | None = None) -> Column:
    """Division that is null for a zero or null divisor, optionally rounded half up."""
    q = F.try_divide(col(num), col(den))
    return q if places is None else F.round(q, places)


def null_safe_equal(columns, left: str = "l", right: str = "r") -> Column:
    """True when every listed column is equal in two aliased sides, nulls equal."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def any_null(columns) -> Column:
    """True when any listed column is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.lit(False))
