"""Daily sales: raw text rows arrive as files, changes accrue with an action
and a sequence, and a merge keeps a typed table with one row per date.

A change row has ``date_text``, ``sales_text``, ``_action`` (INSERT or
DELETE) and the ordering columns ``_seq`` (a struct: later changes are
greater). The merged state keeps, per date, the deciding change including
deletes (as tombstones), so applying batches is order-independent and a
replayed batch changes nothing; the sales table is the state's inserts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.merge import ACTION, delete_where, last_change
from stratum.streaming.ingest import (AVAILABLE_NOW, VersionedState, auto_ingest, file_stream,
                                      stream_merge)

RAW_COLUMNS = ("date_text", "sales_text")
KEY = "date_text"
SEQ = "_seq"
SEQ_TYPE = T.StructType([T.StructField("ts", T.TimestampNTZType()),
                         T.StructField("pos", T.LongType())])
CHANGE_SCHEMA = T.StructType([T.StructField("date_text", T.StringType()),
                              T.StructField("sales_text", T.StringType()),
                              T.StructField(ACTION, T.StringType()),
                              T.StructField(SEQ, SEQ_TYPE)])
SALES_SCHEMA = "sales_date date, sales_amount decimal(38,0)"


def typed(rows: DataFrame) -> DataFrame:
    """Strict casts: a date or amount that does not parse fails the job."""
    return rows.select(F.col("date_text").cast("date").alias("sales_date"),
                       F.col("sales_text").cast("decimal(38,0)").alias("sales_amount"))


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Deciding change per date over the previous state and new changes."""
    rows = changes.select(*CHANGE_SCHEMA.fieldNames())
    both = rows if state is None else state.select(*rows.columns).unionByName(rows)
    return last_change(both.where(F.col(KEY).isNotNull()), [KEY], [SEQ])


def sales_table(state: DataFrame) -> DataFrame:
    """The typed table: one row per date whose deciding change is a write."""
    return typed(state.where(F.col(ACTION) == "INSERT"))


def change_merge(changes: DataFrame) -> DataFrame:
    return sales_table(merge_changes(None, changes))


def restore_before(changes: DataFrame, before: Column) -> DataFrame:
    """The table as it stood before the change whose sequence is ``before``."""
    return change_merge(changes.where(F.col(SEQ) < before))


def change_record(changes: DataFrame) -> DataFrame:
    """Row images of every change, in the order in which the raw table saw them.

    A write to a date that has a row gives a DELETE with the old text and an INSERT
    with the new one, both with ``is_update``. Deleting an absent date gives
    nothing. Changes need distinct sequences.
    """
    in_order = Window.partitionBy(KEY).orderBy(SEQ)
    writes = F.col(ACTION) == "INSERT"
    present = F.coalesce(F.lag(writes).over(in_order), F.lit(False))
    seen = changes.where(F.col(KEY).isNotNull()).select(
        KEY, SEQ, "sales_text", writes.alias("_writes"), present.alias("_present"),
        F.lag("sales_text").over(in_order).alias("_old"))
    image = lambda action, text: F.struct(F.lit(action).alias("action"), F.col(text).alias("sales_text"))
    images = F.filter(F.array(F.when(F.col("_present"), image("DELETE", "_old")),
                              F.when(F.col("_writes"), image("INSERT", "sales_text"))), lambda i: i.isNotNull())
    return (seen.withColumn("_image", F.explode(images))
            .select(F.col(f"{SEQ}.ts").alias("changed_at"), F.col(f"{SEQ}.pos").alias("event_id"), "_image.action",
                    (F.col("_writes") & F.col("_present")).alias("is_update"), KEY, "_image.sales_text"))


def restore_from_record(record: DataFrame, before: Column) -> DataFrame:
    """The raw table just before a change, from the row images of all changes
    ``before`` it: the last image of a date decides, and a DELETE comes first."""
    order = F.struct("changed_at", "event_id", F.col("action") == "INSERT")
    last = record.where(before).groupBy(KEY).agg(F.max_by(F.struct("action", "sales_text"), order).alias("_last"))
    return last.where("_last.action = 'INSERT'").select(KEY, "_last.sales_text")


def delete_rows(table: DataFrame, cond: Column) -> DataFrame:
    return delete_where(table, cond)


def inserts_from_raw(raw: DataFrame) -> DataFrame:
    """Change rows for raw rows appended by the file loader, ordered by file
    time, then position in the file."""
    return raw.select(*RAW_COLUMNS, F.lit("INSERT").alias(ACTION),
                      F.struct(F.col("_src_file_ts").alias("ts"),
                               F.col("_pos").alias("pos")).alias(SEQ))


RAW_SCHEMA = T.StructType([T.StructField("date_text", T.StringType()),
                           T.StructField("sales_text", T.StringType()),
                           T.StructField("_src_file", T.StringType()),
                           T.StructField("_src_file_ts", T.TimestampNTZType()),
                           T.StructField("_pos", T.LongType())])


def ingest(spark: SparkSession, stage: str, raw_path: str, checkpoint: str,
           trigger: dict | None = None):
    """Load new sales files into the raw table exactly once."""
    return auto_ingest(spark, stage, RAW_COLUMNS, raw_path, checkpoint, trigger)


def merge_stream(spark: SparkSession, raw_path: str, deletes_path: str, state: VersionedState,
                 checkpoint: str, trigger: dict | None = None):
    """Merge raw-table appends (as inserts) and delete change rows into the
    versioned change state, one micro-batch per trigger (every minute by default)."""
    inserts = inserts_from_raw(file_stream(spark, raw_path, RAW_SCHEMA,
                                           recursiveFileLookup=True))
    deletes = file_stream(spark, deletes_path, CHANGE_SCHEMA)
    changes = inserts.unionByName(deletes.select(*CHANGE_SCHEMA.fieldNames()))
    return stream_merge(changes, state, merge_changes, checkpoint, trigger)


def continuous_run(spark: SparkSession, stage: str, deletes_path: str, work: str,
                   trigger: dict | None = None) -> VersionedState:
    """One pass of the end-to-end flow: ingest new files, then merge all
    pending changes. Call it after every arrival; state survives restarts."""
    state = VersionedState(spark, f"{work}/state", CHANGE_SCHEMA)
    ingest(spark, stage, f"{work}/raw", f"{work}/checkpoints/ingest", trigger or AVAILABLE_NOW)
    merge_stream(spark, f"{work}/raw", deletes_path, state, f"{work}/checkpoints/merge",
                 trigger or AVAILABLE_NOW)
    return state
