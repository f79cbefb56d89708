"""Exact deduplication with keyed state that outlives its runs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.relational import split_by_keys
from stratum.session import work_path
from stratum.sources import materialize
from stratum.streaming.ingest import AVAILABLE_NOW, read_batches, write_batch

BLANKS = r"[\x20\x09-\x0D]+"
# State on disk. There is a store per partition, so each has small buffers and
# reserves no space ahead of need.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}


def sha256(body: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(body, 256)


def first_row() -> Column:
    """The record with the smallest id, null last."""
    return F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "locator"))


def normalized(text: Column) -> Column:
    """The text with one space for each run of blanks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def seen_digests(records: DataFrame, state: str) -> DataFrame:
    """Feed a stream of (digest, id, locator) to the state in folder ``state``.

    The state has a row per digest and never expires: its smallest id, where
    that document's content is, and how many documents had the digest. It is
    kept on disk by RocksDB and in the folder's checkpoint, so a later call with
    new files goes on from there. Rows are summed up before they reach a
    digest's task. Returns the newest state of each digest.
    """
    groups = records.groupBy("digest").agg(first_row().alias("first"), F.count(F.lit(1)).alias("n"))
    with _disk_backed_state(records.sparkSession):
        writer = groups.writeStream.outputMode("update").foreachBatch(write_batch(f"{state}/groups"))
        (writer.option("checkpointLocation", f"{state}/checkpoint").trigger(**AVAILABLE_NOW)
         .start().awaitTermination())
    newest = F.max_by(F.struct("first", "n"), "_batch")
    return (read_batches(records.sparkSession, f"{state}/groups").groupBy("digest")
            .agg(newest.alias("s")).select("digest", "s.first.id", "s.first.locator", "s.n"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find for each document the one that stays of all with the same text.

    Texts are equal if they are once each run of blanks is one space. A document's
    record (digest, key, locator) passes through :func:`seen_digests`. Where a
    digest was seen before, the document's text is compared in full with the one
    at the retained locator; texts that differ in spite of equal digests are
    grouped by the texts themselves.

    Returns the key, ``keep_id`` (the smallest key of the group), ``group_size``,
    ``kept`` and ``digest``. Null texts count as empty and null keys come after
    all others. Exactly one row of a group is kept, also if rows are repeated.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    state = work_path(spark, "exact-dedup")
    body = normalized(F.col(text))
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("locator"),
                       digest(body).alias("digest"), body.alias("body"))
    rows.drop("body").write.parquet(f"{state}/records")
    records = spark.read.parquet(f"{state}/records")
    stream = spark.readStream.schema(records.schema).parquet(f"{state}/records")
    groups = materialize(seen_digests(stream, state), "digests")

    hits = groups.where("n > 1").select("digest", F.col("locator").alias("first"))
    ids = materialize(records.join(hits, "digest").select("id").distinct(), "hits")
    named = split_by_keys(docs.select(key, text), ids, key)[0].join(
        ids, F.col(key).eqNullSafe(ids["id"]), "left_semi")
    texts = materialize(named.select(F.xxhash64(key, text).alias("locator"),
                                     digest(body).alias("digest"), body.alias("body")), "hit-texts")
    # Stored, so that the next join can split a digest that very many rows share.
    firsts = materialize(hits.join(texts.withColumnRenamed("locator", "first"), ["digest", "first"])
                         .dropDuplicates(["digest"])
                         .select("digest", F.col("body").alias("first_body")), "first-texts")
    clashes = materialize(texts.join(firsts, "digest").where("body != first_body")
                          .select("digest", "locator", "body").distinct(), "clashes")
    if clashes.isEmpty():
        members = records.join(groups.select("digest", F.col("id").alias("keep_id"),
                                             F.col("locator").alias("first"), "n"), "digest")
    else:
        told = records.join(clashes, ["digest", "locator"], "left").withColumn(
            "body", F.coalesce(F.concat(F.lit("="), "body"), F.lit("")))
        regrouped = told.groupBy("digest", "body").agg(first_row().alias("f"), F.count(F.lit(1)).alias("n"))
        members = told.join(regrouped.select("digest", "body", F.col("f.id").alias("keep_id"),
                                             F.col("f.locator").alias("first"), "n"), ["digest", "body"])
    # Only rows that repeat the first one need to be told apart.
    at_first = F.col("locator") == F.col("first")
    turn = F.row_number().over(Window.partitionBy("digest", "locator").orderBy("id"))
    columns = ["id", "keep_id", F.col("n").alias("group_size")]
    repeated = members.where(at_first).select(*columns, (turn == 1).alias("kept"), "digest")
    others = members.where(~at_first).select(*columns, F.lit(False).alias("kept"), "digest")
    return repeated.unionAll(others).withColumnRenamed("id", key)
