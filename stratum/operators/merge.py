"""Merging a batch into a table state, and change data between states.

Parquet tables cannot be updated in place, so every merge is a function from
(target state, source rows) to the next state, which the caller writes to a
new folder. Matches are decided per key with aggregates (``max_by``/``min_by``)
that Spark combines map-side before the shuffle, so a key holding a large
share of the rows never lands in one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import any_null

ORDER = "_order"
ORDER_FIRST = "_order_first"
ACTION = "_action"
IS_UPDATE = "_is_update"


def _keyed(df: DataFrame, keys) -> DataFrame:
    # Null keys never match anything and are not stored.
    return df.where(~any_null(keys))


def latest_per_key(df: DataFrame, keys, order: Column | str = ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (ties: any)."""
    order = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def upsert(target: DataFrame | None, source: DataFrame, keys, order: str = ORDER) -> DataFrame:
    """Insert new keys and replace matched ones; the latest image per key wins.

    Both sides carry the ``order`` struct column, so a late source row older
    than the stored one does not overwrite it, and an update to null is kept.
    """
    src = _keyed(source, keys)
    both = src if target is None else target.select(*src.columns).unionByName(src)
    return latest_per_key(both, keys, order)


def upsert_partial(target: DataFrame | None, source: DataFrame, keys, update_cols,
                   order: str = ORDER, order_first: str = ORDER_FIRST) -> DataFrame:
    """Merge where matched rows change only ``update_cols``.

    Columns outside ``update_cols`` keep the value of the key's first image
    (least ``order_first``); ``update_cols`` take the latest image (greatest
    ``order``). Source rows need only ``order``.
    """
    src = _keyed(source, keys).withColumn(order_first, F.col(order))
    both = src if target is None else target.select(*src.columns).unionByName(src)
    fixed = [c for c in src.columns if c not in keys and c not in update_cols
             and c not in (order, order_first)]
    agg = both.groupBy(*keys).agg(
        F.min_by(F.struct(*fixed), F.col(order_first)).alias("_first"),
        F.max_by(F.struct(*update_cols), F.col(order)).alias("_last"),
        F.min(order_first).alias(order_first),
        F.max(order).alias(order),
    )
    cols = {c: F.col(f"_first.{c}") for c in fixed}
    cols.update({c: F.col(f"_last.{c}") for c in update_cols})
    cols.update({order: F.col(order), order_first: F.col(order_first)})
    return agg.select(*keys, *[cols[c].alias(c) for c in src.columns if c not in keys])


def upsert_if_changed(target: DataFrame | None, source: DataFrame, keys, compare_cols,
                      order: str = ORDER) -> DataFrame:
    """Like :func:`upsert`, but a matched row whose ``compare_cols`` would not
    change is left untouched (its stored lineage and order stay)."""
    merged = upsert(target, source, keys, order)
    if target is None:
        return merged
    old = target.select(*keys, F.struct(*target.columns).alias("_old"))
    joined = merged.join(old, keys, "left")
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in compare_cols])
    keep_old = F.col("_old").isNotNull() & same
    return joined.select(*[F.when(keep_old, F.col(f"_old.{c}")).otherwise(F.col(c)).alias(c)
                           if c not in keys else F.col(c) for c in merged.columns])


def last_change(changes: DataFrame, keys, seq) -> DataFrame:
    """The deciding change per key: greatest ``seq``; inside one update pair
    the INSERT comes after the DELETE."""
    seq = [seq] if isinstance(seq, str) else list(seq)
    rank = F.when(F.col(ACTION) == "INSERT", 1).otherwise(0)
    order = F.struct(*[F.col(s) for s in seq], rank)
    rest = [c for c in changes.columns if c not in keys]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def apply_changes(target: DataFrame | None, changes: DataFrame, keys, seq, columns) -> DataFrame:
    """Apply a change feed: per key the last change decides; a DELETE removes
    the key, an INSERT (alone or as the second half of an update) sets the row."""
    decided = last_change(_keyed(changes, keys), keys, seq)
    inserts = decided.where(F.col(ACTION) == "INSERT").select(*columns)
    if target is None:
        return inserts
    kept = target.select(*columns).join(decided.select(*keys), keys, "left_anti")
    return kept.unionByName(inserts)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def append_new(target: DataFrame | None, source: DataFrame, ts_col: str, floor=None) -> DataFrame:
    """Rows of ``source`` strictly after the target's largest ``ts_col``.

    With an empty target the mark is ``floor``, and with no floor every row
    is taken. The mark is a scalar subquery planned by Spark.
    """
    if target is None:
        mark = F.lit(floor) if floor is not None else None
    else:
        mark = target.agg(F.max(ts_col)).scalar()
        if floor is not None:
            mark = F.coalesce(mark, F.lit(floor).cast(source.schema[ts_col].dataType))
    if mark is None:
        return source
    return source.where(mark.isNull() | (F.col(ts_col) > mark))


def check_same_columns(target_schema, source_schema) -> None:
    """Fail when the column names or types of two schemas differ."""
    t = [(f.name, f.dataType.simpleString()) for f in target_schema.fields]
    s = [(f.name, f.dataType.simpleString()) for f in source_schema.fields]
    if t != s:
        raise ValueError(f"schema change refused: target {t} but source {s}")


def append_checked(target: DataFrame, source: DataFrame) -> DataFrame:
    """Incremental append that refuses a source whose columns differ."""
    check_same_columns(target.schema, source.schema)
    return target.unionByName(source)


def table_changes(before: DataFrame, after: DataFrame, keys) -> DataFrame:
    """Net row changes from ``before`` to ``after``.

    A key only after gives an INSERT; only before, a DELETE; present in both
    with any difference (nulls equal), a DELETE of the old image and an INSERT
    of the new one, both flagged as an update. Unchanged keys give nothing.
    """
    cols = list(after.columns)
    rest = [c for c in cols if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"))
    j = b.join(a, keys, "full_outer")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    same = reduce(lambda x, y: x & y,
                  [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in rest], F.lit(True))
    changed = both & ~same

    def img(side, action, upd):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in cols],
                        F.lit(action).alias(ACTION), upd.alias(IS_UPDATE))

    dele = F.when(F.col("_b").isNotNull() & (F.col("_a").isNull() | changed),
                  img("_b", "DELETE", changed))
    ins = F.when(F.col("_a").isNotNull() & (F.col("_b").isNull() | changed),
                 img("_a", "INSERT", changed))
    rows = j.select(F.explode(F.filter(F.array(dele, ins), lambda x: x.isNotNull())).alias("_c"))
    return rows.select("_c.*")


def assign_sequence(df: DataFrame, order_cols, name: str, start=0, partitions: int | None = None,
                    scratch: str = "sequence") -> DataFrame:
    """Number rows 1, 2, 3 ... after ``start`` in ``order_cols`` order, with no gaps.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row count of the partitions before; only one count per
    partition is combined in a single task, never the rows themselves.
    ``order_cols`` must be a total order.
    """
    from stratum.sources.tables import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    local = materialize(local, scratch)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (start_col + F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_pid", "_local", "_off")
