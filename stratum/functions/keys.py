"""Deterministic keys computed from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._util import col


def _encoded(columns) -> Column:
    # JSON array of the values as text: nulls and value boundaries stay unambiguous.
    return F.to_json(F.array(*[col(c).cast("string") for c in columns]))


def hash_key(columns) -> Column:
    """64-bit key: the first 60 bits of SHA-1 over the JSON-encoded values."""
    return F.conv(F.substring(F.sha1(_encoded(columns)), 1, 15), 16, 10).cast("bigint")


def surrogate_key(columns) -> Column:
    """Text key: MD5 over the dash-joined values, nulls written as a marker."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("_null_")) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
