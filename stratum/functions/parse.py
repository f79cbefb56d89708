"""Typed parsing of landed text: numbers, booleans, dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._util import col


def cast_strict(c, type_name: str) -> Column:
    """ANSI cast: malformed input raises an error and fails the job."""
    return col(c).cast(type_name)


def try_number(c, precision: int = 38, scale: int = 0) -> Column:
    """Trimmed text as ``decimal(precision, scale)``, rounding half away from zero;
    text that is not a number gives null."""
    return F.trim(col(c)).try_cast(f"decimal({precision},{scale})")


def try_id(c) -> Column:
    """Trimmed text as a whole-number id (half away from zero); bad text gives null."""
    return try_number(c).try_cast("bigint")


def try_whole_number(c, type_name: str = "int") -> Column:
    """Trimmed text made only of digits (with an optional sign); anything else is null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))


def parse_bool(c) -> Column:
    """``true``/``false`` after trimming and lower-casing; anything else is null."""
    t = F.lower(F.trim(col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def try_date(c, formats=("yyyy-MM-dd",)) -> Column:
    """First format that parses the trimmed text; impossible dates give null."""
    t = F.trim(col(c))
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def parse_timestamp(c, fmt: str, strict: bool = False, zoned: bool = False) -> Column:
    """Text to a timestamp with ``fmt``.

    ``zoned`` keeps an instant (``timestamp``); otherwise the wall-clock value
    is kept without a zone (``timestamp_ntz``). ``strict`` raises on text the
    format cannot parse instead of giving null.
    """
    c = col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if strict:
        parsed = F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("unparseable timestamp: "), c)))
    return parsed if zoned else parsed.cast("timestamp_ntz")


def from_epoch(c) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(col(c))
