"""Calendar parts and date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._util import col


def date_parts(c) -> dict[str, Column]:
    """Calendar attributes of a date: ISO week, Sunday = 0 day of week, short day name."""
    d = col(c)
    return {
        "year_nbr": F.year(d),
        "quarter_nbr": F.quarter(d),
        "month_nbr": F.month(d),
        "week_of_year": F.weekofyear(d),
        "day_of_year": F.dayofyear(d),
        "day_of_week": F.dayofweek(d) - 1,
        "day_of_month": F.dayofmonth(d),
        "weekday_name": F.date_format(d, "EEE"),
    }


def date_shift(c, unit: str, n: int) -> Column:
    """Shift a date by ``n`` days, months or years."""
    d = col(c)
    if unit == "day":
        return F.date_add(d, n)
    if unit == "month":
        return F.add_months(d, n)
    if unit == "year":
        return F.add_months(d, 12 * n)
    raise ValueError(f"unknown unit {unit!r}")


def month_label(month) -> Column:
    """Three-letter English month name (Jan .. Dec) of a month number."""
    return F.date_format(F.make_date(F.lit(2000), col(month), F.lit(1)), "MMM")
