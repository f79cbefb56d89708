"""Sensitivity tags carried in column metadata, and output masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sensitivity labels a column may carry.
ALLOWED_TAGS = ("PII", "PRICE", "SENSITIVE", "EMAIL")
TAG_KEY = "sensitivity"

# Fixed replacement text of each masking policy.
MASKS = {
    "pii": "[PII withheld]",
    "email": "[email redacted]",
    "phone": "[phone redacted]",
}


def tag_columns(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Label columns; the label travels with the schema into written tables."""
    for column, tag in tags.items():
        if tag not in ALLOWED_TAGS:
            raise ValueError(f"tag {tag!r} is not one of {ALLOWED_TAGS}")
        if column not in df.columns:
            raise ValueError(f"no column {column!r} to tag")
        meta = dict(df.schema[column].metadata)
        meta[TAG_KEY] = tag
        df = df.withMetadata(column, meta)
    return df


def column_tags(df: DataFrame) -> list[tuple[str, str]]:
    """(column, label) for every tagged column of a frame's schema."""
    return [(f.name, f.metadata[TAG_KEY]) for f in df.schema.fields if TAG_KEY in f.metadata]


def tag_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per tagged column of each named table (read from schemas only)."""
    rows = [(name, c, t) for name, df in tables.items() for c, t in column_tags(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, tag string")


def mask_columns(df: DataFrame, policies: dict[str, str]) -> DataFrame:
    """Replace every value of each column, null included, with its policy's text.
    Apply last, on output only."""
    return df.withColumns({c: F.lit(MASKS[p]).cast("string") for c, p in policies.items()})
