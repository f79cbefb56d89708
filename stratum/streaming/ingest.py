"""Structured Streaming jobs: file auto-ingest, exactly-once consumers of
appended rows, and merges applied per micro-batch.

Offsets live in each query's checkpoint, so a restart resumes where the
last committed batch ended, and a restart with nothing new runs no batch.
``foreachBatch`` is at-least-once, so every consumer here is idempotent:
micro-batch ``n`` writes only folders named after ``n`` (overwriting them
on a retry) and reads only state committed by earlier batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.files import text_schema
from stratum.sources.tables import read_if_exists

AVAILABLE_NOW = {"availableNow": True}
EVERY_MINUTE = {"processingTime": "1 minute"}
BATCH = "_batch"


def _run(writer, trigger: dict | None, wait: bool = True):
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if wait:
        query.awaitTermination()
    return query


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                glob: str | None = None, max_files: int | None = None, **options) -> DataFrame:
    """A stream of the rows of files appearing under ``path`` (oldest first).

    A file counts whatever its age: by default, Spark skips files more than a
    week older than the newest one it has seen."""
    reader = (spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
              .option("maxFileAge", "36500d"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stream of the rows of ``folder/table.parquet``, which may be one file or a
    folder of part files."""
    name = f"{table}.parquet"
    stored = spark.read.parquet(f"{folder}/{name}")
    if any(f.endswith(f"/{name}") for f in stored.inputFiles()):
        return file_stream(spark, folder, stored.schema, glob=name)
    return file_stream(spark, f"{folder}/{name}", stored.schema)


def auto_ingest(spark: SparkSession, stage: str, columns, sink: str, checkpoint: str,
                trigger: dict | None = None, wait: bool = True):
    """Load every new CSV file under ``stage`` into the Parquet table ``sink`` once.

    Rows keep their text as written, plus the file path, the file time and
    the record's position in its file (a file is read in offset order, so
    the position increases down each file). Micro-batch ``n`` writes
    ``sink/_batch=n``, overwritten on a retry; the checkpoint records which
    files were loaded, so a restart loads only new files.
    """
    stream = file_stream(spark, stage, text_schema(columns), "csv", header=True,
                         enforceSchema=True, escape='"', recursiveFileLookup=True)
    rows = stream.select(*columns, F.col("_metadata.file_path").alias("_src_file"),
                         F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                         .alias("_src_file_ts"))

    def load(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("_pos", F.monotonically_increasing_id())
        numbered.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    return consume_appends(rows, load, checkpoint, trigger, wait)


def consume_appends(stream: DataFrame, consumer: Callable[[DataFrame, int], None],
                    checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Hand each micro-batch of appended rows to ``consumer(batch, batch_id)``.

    A plain read of the source does not consume; only committed batches move
    the checkpointed offsets. The consumer must be idempotent per batch id.
    """
    writer = stream.writeStream.foreachBatch(consumer).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)


def write_batch(out: str) -> Callable[[DataFrame, int], None]:
    """Consumer writing batch ``n`` to ``out/_batch=n`` (a retry overwrites it)."""
    def consume(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")
    return consume


def read_batches(spark: SparkSession, out: str, schema: T.StructType | None = None,
                 before: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch` (optionally only batches below ``before``)."""
    reader = spark.read.option("basePath", out)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields,
                                             T.StructField(BATCH, T.LongType(), True)]))
    df = reader.parquet(out)
    return df.where(F.col(BATCH) < before) if before is not None else df


class VersionedState:
    """A table whose every version is a folder ``root/v=<n>``, plus a small
    log of completed versions. Micro-batch ``n`` reads the newest completed
    version below ``n`` and (over)writes version ``n``, so a retried batch
    recomputes the same result and a half-written version is never read."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    @property
    def log(self) -> str:
        return f"{self.root}/_versions"

    def latest(self, below: int | None = None) -> int | None:
        log = read_if_exists(self.spark, self.log)
        if log is None:
            return None
        if below is not None:
            log = log.where(F.col("version") < below)
        row = log.agg(F.max("version")).first()
        return None if row is None or row[0] is None else int(row[0])

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(
            self.log)


def stream_merge(stream: DataFrame, state: VersionedState,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], checkpoint: str,
                 trigger: dict | None = None, wait: bool = True):
    """Apply each micro-batch of changes to a versioned table with ``merge``.

    The default trigger fires every minute; pass ``AVAILABLE_NOW`` to drain
    what has arrived and stop.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = state.latest(below=batch_id)
        current = state.read(prev) if prev is not None else None
        state.write(merge(current, batch), batch_id)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, trigger if trigger is not None else EVERY_MINUTE, wait)
