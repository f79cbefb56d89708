"""Jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.exact_dedup import exact_duplicates
from stratum.llm.language_id import identify_languages
from stratum.llm.language_id import learn as learn_languages
from stratum.llm.line_dedup import drop_repeated_lines
from stratum.llm.mixing import copies_taken, mix_thresholds
from stratum.llm.packing import pack, token_pieces
from stratum.llm.personal_data import KINDS, find_personal_data
from stratum.llm.quality import learn as learn_quality
from stratum.llm.quality import score_quality
from stratum.llm.sharding import assign_shards
from stratum.llm.simhash import near_duplicates
from stratum.llm.source_divergence import source_divergence
from stratum.llm.token_counts import token_counts
from stratum.llm.vector_codes import compress_vectors
from stratum.llm.vector_search import nearest_neighbours
from stratum.sources import materialize, read_source


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from 0: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts(read_source(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for each 20th vector id."""
    return nearest_neighbours(read_source(spark, root, "embeddings"), lambda key: key % 20 == 0, k=20)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_source(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    samples = learn_languages(docs, ~held_out)
    return identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among 40, and among 41, from its id alone."""
    return assign_shards(read_source(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(read_source(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized, edges = mix_thresholds(read_source(spark, root, "documents"))
    return copies_taken(sized, edges).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = learn_quality(docs, read_source(spark, root, "labels"), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_duplicates(read_source(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = token_pieces(read_source(spark, root, "documents"), 4096)
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), 4096)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_source(spark, root, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(places(F.col("base")), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that it shares with two others or more."""
    return drop_repeated_lines(read_source(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their use of frequent terms."""
    return source_divergence(read_source(spark, root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code, with the error it brings about, alone and over all vectors of its label."""
    coded = materialize(compress_vectors(read_source(spark, root, "embeddings"), keep=["label"]), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
