"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, order: list[str], name: str,
                buckets: int = 256) -> DataFrame:
    """Add ``name``: gap-free numbers from 0 within each value of ``group``.

    A group is spread over ``buckets`` hash buckets, numbered inside each one
    and shifted by the rows of the buckets before it, so a group holding most
    of the rows is never sorted in one task. ``group`` must not be null.
    """
    spread = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = spread.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(group).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                          .alias("_shift"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    numbered = spread.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(shifts, [group, "_bucket"])
            .select(*rows.columns, (F.col("_shift") + F.col("_row")).cast("long").alias(name)))
