"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and works on all that the one before kept.
Its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.exact_dedup import exact_duplicates
from stratum.llm.language_id import UNKNOWN, identify_languages, learn
from stratum.llm.mixing import copies_taken, mix_thresholds
from stratum.llm.packing import pack, token_pieces
from stratum.llm.simhash import near_duplicates
from stratum.operators.relational import split_by_keys
from stratum.sources import materialize, read_source

# Python workers get whole texts, so they get few at once. Batches fill memory on both
# sides, and neither the workers nor Spark's executors give it back between stages.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500",
                 "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def _with_small_batches(spark: SparkSession) -> None:
    for name, value in SMALL_BATCHES.items():
        spark.conf.set(name, value)


def _plain(docs: DataFrame) -> DataFrame:
    """The rows with names for further columns that no stage uses for its own."""
    return docs.toDF(*[c if c in ("doc_id", "text", "lang", "source") else f"_further_{i}"
                       for i, c in enumerate(docs.columns)])


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows, each with a ``_row`` and a ``_key`` of its own. Keys order rows by
    id, null last, and tell apart those that share one.

    A stored row is known by its place in its file, so texts are not stored again.
    Rows without such a place, or that share one, are stored first.
    """
    try:
        rows = _placed(docs)
        stored = rows.groupBy("_row").count().where("count > 1").isEmpty()
    except AnalysisException:
        stored = False
    rows = rows if stored else _placed(materialize(docs, "rows"))
    return rows.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))


def _placed(docs: DataFrame) -> DataFrame:
    place = docs.metadataColumn("_metadata")
    return docs.select("*", F.struct(place["file_path"].alias("file"), place["row_index"].alias("at")).alias("_row"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose keys are not in ``dropped``, which is stored first, as it is
    read for each part of the rows."""
    places = materialize(dropped.select("_key._row"), "dropped")
    doubtful, others = split_by_keys(rows, places, "_row")
    return others.unionAll(doubtful.join(places, "_row", "left_anti").select(rows.columns)).drop("_row", "_key")


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language can be told. The prediction replaces ``lang``.

    Null texts and those without letters go. If no document has a language to learn
    from, none can be told from another, and all documents stay as they are.
    """
    _with_small_batches(spark)
    samples = learn(docs, F.lit(True))
    if not samples:
        return docs
    rows = _plain(docs)
    found = identify_languages(rows, samples).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(rows.columns).toDF(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of all with the same text: the one with the smallest id."""
    rows = _numbered(docs)
    return _without(rows, exact_duplicates(rows, key="_key").where("not kept"))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id."""
    _with_small_batches(spark)
    rows = _numbered(docs)
    found = near_duplicates(rows, words=3, distance=3, key="_key")
    return _without(rows, found.where("_key._row != component_id._row"))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.
    Null sources are one source; documents without words cost nothing."""
    rows = _plain(docs)
    taken = copies_taken(rows, mix_thresholds(rows)[1]).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return taken.withColumn("_copy", copies).select(rows.columns).toDF(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096. Each row holds the token
    ids of a piece, so a sequence is its rows' ``ids`` in the order of ``offset``."""
    _with_small_batches(spark)
    return pack(materialize(token_pieces(docs, 4096), "pieces"), 4096)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_fingerprints),
    ("source mixing", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_source(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
