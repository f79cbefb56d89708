"""History: type-2 dimensions, timestamp snapshots, restores and the calendar."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import date_parts, hash_key
from stratum.operators.merge import apply_changes

EFF_START = "eff_start_ts"
EFF_END = "eff_end_ts"
IS_CURRENT = "is_current_row"


def scd2_apply(dim: DataFrame | None, changes: DataFrame, keys, tracked, ts_col: str,
               hk: str, start: str = EFF_START, end: str = EFF_END,
               current: str = IS_CURRENT) -> DataFrame:
    """Apply keyed images to a type-2 dimension.

    ``changes`` holds the state of a key after each batch, stamped with the
    batch time ``ts_col`` (one image per key and time; several batches may
    come at once). A key's first image opens its first version. An image whose
    tracked values differ from the key's open version (nulls equal) closes
    that version at the image time and opens a new one; an equal image changes
    nothing, so replaying a batch is a no-op and A, B, A gives three versions.
    Keys absent from ``changes`` are untouched; nothing closes by absence.
    The version key ``hk`` is a 64-bit hash of key, tracked values and start.
    """
    cols = [*keys, *tracked]
    chg = (changes.select(*cols, F.col(ts_col).cast("timestamp_ntz").alias("_ts"))
           .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
           .dropDuplicates([*keys, "_ts"])
           .withColumn("_src", F.lit(1)).withColumn(hk, F.lit(None).cast("bigint")))
    if dim is None:
        closed = None
        pending = chg
    else:
        closed = dim.where(~F.col(current))
        open_rows = dim.where(F.col(current)).select(
            *cols, F.col(start).alias("_ts"), F.lit(0).alias("_src"), hk)
        pending = open_rows.unionByName(chg)
    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy("_ts", "_src")
    pending = pending.withColumn("_open_ts", F.max(F.when(F.col("_src") == 0, F.col("_ts")))
                                 .over(by_key))
    # Images at or before the open version's start are replays of applied batches.
    pending = pending.where((F.col("_src") == 0) | F.col("_open_ts").isNull()
                            | (F.col("_ts") > F.col("_open_ts")))
    unchanged = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in tracked])
    first = F.lag("_ts").over(in_order).isNull()
    kept = pending.withColumn("_keep", first | ~unchanged).where("_keep")
    kept = (kept.withColumn(end, F.lead("_ts").over(in_order))
            .withColumn(start, F.col("_ts"))
            .withColumn(current, F.col(end).isNull())
            .withColumn(hk, F.coalesce(F.col(hk), hash_key([*keys, *tracked, start]))))
    out_cols = [*cols, start, end, current, hk]
    result = kept.select(*out_cols)
    return result if closed is None else closed.select(*out_cols).unionByName(result)


SNAP_ID = "snap_id"
SNAP_UPDATED = "snap_updated_at"
SNAP_FROM = "snap_valid_from"
SNAP_TO = "snap_valid_to"


def snapshot(history: DataFrame | None, source: DataFrame, keys, updated_at: str,
             open_end=None) -> DataFrame:
    """Timestamp-strategy snapshot: a key gets a new version when its
    ``updated_at`` advances past the open version's, valid from that value.

    A changed attribute with an unchanged ``updated_at`` makes no version.
    Open versions end at ``open_end`` (null, or a far-future timestamp).
    """
    cols = list(source.columns)
    open_val = F.lit(open_end).cast("timestamp_ntz") if open_end is not None else \
        F.lit(None).cast("timestamp_ntz")
    src = source.select(*cols, F.col(updated_at).cast("timestamp_ntz").alias("_u"))
    if history is None:
        latest = src
        opened = None
        closed = None
    else:
        is_open = F.col(SNAP_TO).isNull() if open_end is None else (F.col(SNAP_TO) == open_val)
        opened = history.where(is_open)
        closed = history.where(~is_open)
        mark = opened.select(*keys, F.col(SNAP_UPDATED).alias("_mark"))
        latest = src.join(mark, keys, "left").where(
            F.col("_mark").isNull() | (F.col("_u") > F.col("_mark"))).drop("_mark")
    # One new version per key per run: the source's latest image, found map-side so
    # that a key with very many rows never meets in one task. Wrapped, as null
    # times would be skipped otherwise.
    image = F.max_by(F.struct(*cols, "_u"), F.struct("_u"))
    latest = latest.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(image.alias("_i")).select("_i.*")
    new_rows = latest.select(
        *cols,
        F.md5(F.concat_ws("|", *[F.col(k).cast("string") for k in keys],
                          F.col("_u").cast("string"))).alias(SNAP_ID),
        F.col("_u").alias(SNAP_UPDATED), F.col("_u").alias(SNAP_FROM), open_val.alias(SNAP_TO))
    if history is None:
        return new_rows
    advanced = new_rows.select(*keys, F.col(SNAP_FROM).alias("_next"))
    reopened = opened.join(advanced, keys, "left").select(
        *[F.col(c) for c in history.columns if c != SNAP_TO],
        F.coalesce(F.col("_next"), F.col(SNAP_TO)).alias(SNAP_TO))
    return closed.unionByName(reopened.select(*history.columns)).unionByName(
        new_rows.select(*history.columns))


def snapshot_hard_deletes(history: DataFrame | None, source: DataFrame, keys, updated_at: str,
                          as_of, open_end=None) -> DataFrame:
    """:func:`snapshot`, and open versions whose key left the source close at ``as_of``.
    A key that returns later opens a new version from its own ``updated_at``,
    never earlier than that close."""
    snap = snapshot(history, source, keys, updated_at, open_end)
    if history is None:
        return snap
    open_val = F.lit(open_end).cast("timestamp_ntz") if open_end is not None else None
    is_open = F.col(SNAP_TO).isNull() if open_end is None else (F.col(SNAP_TO) == open_val)
    present = source.select(*keys).distinct().withColumn("_present", F.lit(True))
    marked = snap.join(present, keys, "left")
    was_closed = F.col(SNAP_TO).isNotNull() if open_end is None else (F.col(SNAP_TO) != open_val)
    closed = history.where(was_closed).groupBy(*keys).agg(F.max(SNAP_TO).alias("_closed"))
    marked = marked.join(closed, keys, "left")
    gone = is_open & F.col("_present").isNull()
    changed = {SNAP_TO: F.when(gone, F.greatest(F.lit(as_of).cast("timestamp_ntz"), SNAP_FROM))
               .otherwise(F.col(SNAP_TO)),
               SNAP_FROM: F.when(is_open, F.greatest(SNAP_FROM, "_closed")).otherwise(F.col(SNAP_FROM))}
    return marked.select(*[changed.get(c, F.col(c)).alias(c) for c in snap.columns])


def restore_before(changes: DataFrame, keys, seq, before: Column, columns) -> DataFrame:
    """The table as it stood before a change: apply only changes with ``before`` true."""
    return apply_changes(None, changes.where(before), keys, seq, columns)


def date_spine(dates: DataFrame, date_col: str, as_of: dt.date,
               years_back_if_empty: int = 5) -> DataFrame:
    """One row per day from the earliest ``date_col`` (or ``as_of`` minus five
    years when there is none) to ``as_of`` inclusive, with calendar parts and a
    64-bit key. Empty when the start is after ``as_of``. The row count is
    bounded by the date range, not by the data."""
    end = F.lit(as_of).cast("date")
    fallback = F.add_months(end, -12 * years_back_if_empty)
    bounds = dates.agg(F.coalesce(F.min(F.col(date_col).cast("date")), fallback).alias("_s"))
    days = bounds.select(F.explode(F.when(
        F.col("_s") <= end, F.sequence(F.col("_s"), end, F.expr("INTERVAL 1 DAY")))
        .otherwise(F.array().cast("array<date>"))).alias("calendar_date"))
    parts = date_parts("calendar_date")
    return days.select(
        hash_key(["calendar_date"]).alias("date_dim_hk"), "calendar_date",
        *[c.cast("int").alias(n) if n != "weekday_name" else c.alias(n)
          for n, c in parts.items()])
