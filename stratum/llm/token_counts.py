"""Token counts of documents from a table of pre-token lengths."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.wordpieces import encoder, split_words, tokenizer_path
from stratum.sources import materialize

# Bounds of the lookup table that every task gets: its rows and their length.
FREQUENT_ROWS = 1 << 18
FREQUENT_CHARS = 40


def pretoken_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token (text between spaces and line feeds) of a corpus
    with its frequency ``n`` and its number of tokens ``pieces``, encoded once."""
    words = docs.select(F.explode(F.split(F.translate(text, "\n", " "), " ")).alias("pretoken"))
    counted = words.where("pretoken != ''").groupBy("pretoken").agg(F.count(F.lit(1)).alias("n"))

    def measure(batches):
        encode = encoder(tokenizer)
        for batch in batches:
            pieces = [len(encode[w]) // 4 for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())],
                                             ["pretoken", "n", "pieces"])

    return counted.mapInArrow(measure, "pretoken string, n bigint, pieces bigint")


def _frequent(lengths: DataFrame) -> dict[str, int]:
    """The most frequent pre-tokens, at most FREQUENT_ROWS short ones: whole
    frequency levels are taken from the top while they fit."""
    short = lengths.where(F.length("pretoken") <= FREQUENT_CHARS).withColumn(
        "level", F.floor(F.log2("n") * 8))
    least, rows = None, 0
    for level, n in sorted(short.groupBy("level").count().collect(), reverse=True):
        rows += n
        if rows > FREQUENT_ROWS:
            break
        least = level
    if least is None:
        return {}
    table = short.where(F.col("level") >= least).select("pretoken", "pieces").toArrow()
    return dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of each whole text, and whether tokens exceed ``limit``.

    Each distinct pre-token is encoded once. A document's total is the sum of
    its pre-token frequencies times their lengths: frequent pre-tokens are
    looked up in a table of bounded size, and the others are joined. No task
    gets more than a small share of them, as none of these is frequent.

    Null texts count as empty: 0 bytes and 0 tokens. Repeated rows and null
    keys each give their own row. Other columns are ignored.
    """
    tokenizer = tokenizer_path(tokenizer)
    spark = docs.sparkSession
    lengths = materialize(pretoken_lengths(docs, tokenizer, text), "pretokens")
    frequent = spark.sparkContext.broadcast(_frequent(lengths))
    rows = docs.select(F.col(key).alias("key"), F.crc32(F.coalesce(text, F.lit(""))).alias("crc"),
                       F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))

    def sums(batches):
        known = frequent.value.get
        for batch in batches:
            words, counts = [], []
            for text, crc, size in zip(*(batch.column(i).to_pylist() for i in (3, 1, 2))):
                frequencies = Counter(split_words(text or ""))
                frequencies.pop("", None)
                total, rare, n_rare = 0, [], []
                for word, n in frequencies.items():
                    pieces = known(word)
                    if pieces is None:
                        rare.append(word)
                        n_rare.append(n)
                    else:
                        total += pieces * n
                # The sum so far goes along as a word that no text can hold.
                words.append([f" {crc} {size}", *rare])
                counts.append([total, *n_rare])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(words, pa.list_(pa.string())),
                 pa.array(counts, pa.list_(pa.int64()))],
                ["key", "crc", "n_bytes", "words", "counts"])

    schema = T.StructType([*rows.schema.fields[:3], T.StructField("words", T.ArrayType(T.StringType())),
                           T.StructField("counts", T.ArrayType(T.LongType()))])
    parts = (rows.mapInArrow(sums, schema)
             .select("key", "crc", "n_bytes", F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .select("key", "crc", F.when(F.col("w.words").startswith(" "), F.col("n_bytes"))
                     .alias("n_bytes"), F.col("w.words").alias("pretoken"), F.col("w.counts").alias("n")))
    joined = parts.join(lengths.select("pretoken", "pieces"), "pretoken", "left")
    totals = joined.groupBy("key", "crc").agg(
        F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").alias("copies"),
        F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("total"))
    # Equal rows were summed together: each has its share of the total.
    tokens = (F.col("total") / F.col("copies")).cast("long")
    return totals.select(
        F.col("key").alias(key), "n_bytes", tokens.alias("n_tokens"),
        (tokens > limit).alias("over_limit"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
