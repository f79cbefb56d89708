"""Removing lines that many documents share, by probing a sharded perfect-hash index."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm import perfect_hash
from stratum.sources import materialize

BLANKS = " \t\n\x0b\x0c\r"
# Distinct lines in a shard of the index, and probes that meet a shard in one task.
SHARD_LINES = 1 << 17
TASK_PROBES = 1 << 19
NO_ID = -(1 << 63)
INDEX = ("shard bigint, sizes array<bigint>, bits binary, fingerprints binary, documents binary, "
         "last binary, probes bigint, shards bigint")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z alone in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def lines_of(text: Column) -> Column:
    """All lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines have in common: no blanks at the ends, no capitals A-Z."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _hashes() -> list[Column]:
    """Two independent hashes of the column ``line``, 128 bits together."""
    return [F.xxhash64("line").alias("first"), F.xxhash64(F.lit(1), "line").alias("second")]


def _id(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id")


def _unsigned(column) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _shard_arrays(rows: pa.Table) -> pa.Table:
    """One row of the index from the distinct line hashes of a shard."""
    first, second = _unsigned(rows["first"]), _unsigned(rows["second"])
    sizes, bits = perfect_hash.build(first, second)
    order = np.argsort(perfect_hash.slots(first, second, sizes, bits))
    documents = rows["documents"].to_numpy()[order]
    arrays = [np.packbits(bits), second[order].astype(np.uint32),
              np.minimum(documents, 2**32 - 1).astype(np.uint32), rows["last"].to_numpy()[order]]
    return pa.table([rows["shard"].slice(0, 1), pa.array([sizes], pa.list_(pa.int64())),
                     *[pa.array([a.tobytes()], pa.binary()) for a in arrays],
                     pa.array([int(documents.sum())]), rows["shards"].slice(0, 1)],
                    ["shard", "sizes", "bits", "fingerprints", "documents", "last", "probes", "shards"])


def index_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20) -> DataFrame:
    """Index all distinct lines whose key has at least ``min_chars`` characters.

    A row holds a shard: a minimal perfect hash that gives each line hash a slot,
    and arrays with the slot's fingerprint (32 bits of the line's second hash),
    the number of documents that hold the line, and the largest id among them.
    ``probes`` is the sum of those numbers and ``shards`` the number of shards, of
    about SHARD_LINES lines each. Documents without such lines give an empty index.
    """
    distinct = F.array_distinct(F.transform(lines_of(F.col(text)), line_key))
    held = docs.select(_id(key), F.explode(distinct).alias("line")).where(F.char_length("line") >= min_chars)
    lines = materialize(held.select("id", *_hashes()).groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("documents"), F.max("id").alias("last")), "lines")
    shards = max(1, -(-lines.count() // SHARD_LINES))
    return materialize(lines.withColumns({"shard": F.pmod("second", F.lit(shards)), "shards": F.lit(shards).cast("long")})
                       .groupBy("shard").applyInArrow(_shard_arrays, INDEX), "line-index")


def _probe(probes: pa.Table, shard: pa.Table, min_docs: int) -> pa.Table:
    """The probes whose lines go: those of repeated lines outside their last document."""
    taken = probes.select(["row", "id", "at"])
    if not probes.num_rows or not shard.num_rows:
        return taken.slice(0, 0)
    first, second = _unsigned(probes["first"]), _unsigned(probes["second"])
    entry = shard.to_pylist()[0]
    bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=sum(entry["sizes"])).astype(bool)
    slot = perfect_hash.slots(first, second, entry["sizes"], bits)
    array = lambda name, kind: np.frombuffer(entry[name], kind)[slot]
    known = (slot >= 0) & (array("fingerprints", np.uint32) == second.astype(np.uint32))
    gone = known & (array("documents", np.uint32) >= min_docs) & (
        array("last", np.int64) != probes["id"].to_numpy())
    return taken.filter(pa.array(gone))


def drop_repeated_lines(docs: DataFrame, index: DataFrame | None = None, key: str = "doc_id",
                        text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Take lines that at least ``min_docs`` documents hold out of all but the last one.

    Lines are equal if they are once blanks at their ends are stripped and A-Z is
    in lower case; keys below ``min_chars`` characters always stay. The last
    document is the one with the largest id. Each line probes the arrays of its
    shard, see :func:`index_lines`. A shard that gets very many probes, as one
    with a line that most documents share, is copied to several tasks.

    Returns the key, the text that is left, ``n_lines`` (before) and
    ``n_dropped``. Null texts count as empty. Every row counts as a document;
    of rows with the same id all keep the line or none. Null ids come before
    all others. Ids are integers. Other columns are ignored.
    """
    if index is None:
        index = index_lines(docs, key, text, min_chars)
    shards = F.lit((index.agg(F.max("shards")).first()[0]) or 1)
    # Tells apart documents whose ids are missing or repeated.
    row = F.xxhash64(key, text).alias("row")
    keys = F.transform(lines_of(F.col(text)), line_key)
    probes = (docs.select(row, _id(key), F.posexplode(keys).alias("at", "line"))
              .where(F.char_length("line") >= min_chars)
              .select("row", "id", "at", *_hashes()).withColumn("shard", F.pmod("second", shards)))
    parts = F.ceil(F.col("probes") / TASK_PROBES).cast("long")
    busy = index.select("shard", parts.alias("parts")).where("parts > 1")
    dealt = (probes.join(busy, "shard", "left")
             .withColumn("part", F.pmod("row", F.coalesce("parts", F.lit(1)))).drop("parts"))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    gone = (dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInArrow(lambda lines, shard: _probe(lines, shard, min_docs), "row bigint, id bigint, at int"))
    dropped = materialize(gone.groupBy("row", "id").agg(F.sort_array(F.collect_set("at")).alias("gone")),
                          "dropped-lines")
    found = docs.select(F.col(key), F.col(text).alias("body"), row, _id(key)).join(
        dropped, ["row", "id"], "left").withColumn("lines", lines_of(F.col("body")))
    return found.select(
        F.col(key), F.array_join(_without(F.col("lines"), F.col("gone")), "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines outside the ascending positions ``gone``: the runs between them."""
    ends = F.concat(gone, F.array(F.size(lines)))
    run = lambda end, i: F.slice(lines, start(i) + 1, end - start(i))
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
    return F.when(gone.isNull(), lines).otherwise(F.flatten(F.transform(ends, run)))
