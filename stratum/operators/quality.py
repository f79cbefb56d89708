"""Data-quality checks. Each check returns its failing rows; none means it passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import any_null
from stratum.operators.relational import orphans


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns) -> DataFrame:
    """Non-null key values that occur more than once, with their counts."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    keyed = df.where(~any_null(columns))
    return keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(
        "n_records > 1")


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-null ``column`` that matches no parent ``field``."""
    return orphans(child, parent, column, field)


def check_no_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in any column."""
    return df.where(any_null(df.columns))


def check_rule(df: DataFrame, failing: Column) -> DataFrame:
    """Rows for which the ``failing`` predicate is true (null is not a failure)."""
    return df.where(F.coalesce(failing, F.lit(False)))


def not_null_counts(df: DataFrame, table: str, columns, severity: str = "error",
                    kind: str = "not_null") -> DataFrame:
    """Null counts of several columns of one table in a single pass, one row per column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(f"{kind}:{table}.{c}").alias("check_name"),
                 F.col(c).cast("bigint").alias("failures")) for c in columns])).alias("_r"))
    return stacked.select("_r.check_name", F.lit(severity).alias("severity"), "_r.failures")


def count_failures(failing: DataFrame, name: str, severity: str = "error") -> DataFrame:
    """One report row counting the rows of a failing-rows frame."""
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "failures")


def quality_report(parts) -> DataFrame:
    """Union of report rows (check_name, severity, failures)."""
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out
