"""Short codes for vectors: one codebook entry for each part of a vector."""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm import metric_tree
from stratum.sources import materialize

SCALE = 256
# Whole numbers are kept within this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Vectors whose trees are stored as one row.
BLOCK_ROWS = 4096


def whole_numbers(vectors: DataFrame, key: str, vector: str, keep: list[str]) -> DataFrame:
    """Rows (id, kept, vector) of all sound vectors, with floor(256 * x) for each component x."""
    values = F.transform(F.col(vector).cast("array<double>"), lambda x: x * SCALE)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return vectors.select(F.col(key).alias("id"), F.struct(key, *keep).alias("kept"), values.alias("vector")).where(
        sound & (F.size("vector") > 0)).withColumn("vector", F.transform("vector", whole).cast("array<bigint>"))


def _parts(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    return np.array_split(vectors, count, axis=1)


def _blocks(batches, parts: int, most: int):
    """Pack (kept, vector) rows into blocks of equally long vectors, with a tree for each part."""
    for batch in batches:
        length = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            for i in range(0, len(rows), most):
                some = batch.take(pa.array(rows[i:i + most]))
                vectors = some.column(1).flatten().to_numpy().reshape(-1, size)
                trees = pickle.dumps([metric_tree.build(part) for part in _parts(vectors, parts)])
                kept = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column(0))
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), kept, pa.array([trees])],
                                                 ["size", "kept", "trees"])


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> dict[int, list[np.ndarray]]:
    """For each length of vectors the parts of the ``entries`` rows with the smallest ids."""
    order = Window.partitionBy(F.size("vector")).orderBy(F.col("id").asc_nulls_last(), "vector")
    first = rows.select("id", "vector", F.row_number().over(order).alias("place")).where(F.col("place") <= entries)
    books = {}
    for row in sorted(first.collect(), key=lambda row: row.place):
        books.setdefault(len(row.vector), []).append(row.vector)
    return {size: _parts(np.array(vectors, np.int64), parts) for size, vectors in books.items()}


def _totals(batches, books):
    """Sums and counts of the parts nearest to each entry, over all blocks of a task."""
    held = {}
    for batch in batches:
        for size, trees in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = [metric_tree.totals(*x) for x in zip(pickle.loads(trees.as_py()), books[size])]
            held[size] = [(s + t, n + m) for (s, n), (t, m) in zip(held[size], found)] if size in held else found
    for size, found in held.items():
        sums = np.concatenate([s.ravel() for s, _ in found])
        counts = np.concatenate([np.repeat(n, s.shape[1]) for s, n in found])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), size), pa.int32()), pa.array(used),
                                          pa.array(sums[used]), pa.array(counts[used])], ["size", "at", "sum", "n"])


def refine(blocks: DataFrame, books: dict[int, list[np.ndarray]]) -> dict[int, list[np.ndarray]]:
    """Move each entry to the mean, rounded down, of the parts nearest to it. Unused entries stay."""
    sums = (blocks.select("size", "trees").mapInArrow(lambda batches: _totals(batches, books),
                                                      "size int, at bigint, sum bigint, n bigint")
            .groupBy("size", "at").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("n").alias("n")))
    flat = {size: np.concatenate([part.ravel() for part in book]) for size, book in books.items()}
    for row in sums.collect():
        flat[row.size][row.at] = int(row.sum) // row.n
    edges = {size: np.cumsum([part.size for part in book])[:-1] for size, book in books.items()}
    return {size: [new.reshape(part.shape) for new, part in zip(np.split(flat[size], edges[size]), book)]
            for size, book in books.items()}


def codebook_digest(book: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place in the part."""
    return hashlib.sha256(",".join(str(x) for part in book for x in part.ravel()).encode()).hexdigest()


def _assign(batches, books, digests):
    for batch in batches:
        for size, kept, trees in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            found = [metric_tree.assign(*x) for x in zip(pickle.loads(trees.as_py()), books[size])]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*kept.values.flatten(), pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(error for _, error in found)), pa.array([digests[size]] * len(codes))],
                [*kept.values.type.names, "code", "error", "codebooks_sha256"])


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: list[str] = (),
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Replace each vector by the numbers of the codebook entries nearest to its parts.

    Components x become floor(256 * x), and vectors are cut into ``parts`` equal
    consecutive parts (lengths differ by one where that isn't possible). Each
    part's codebook starts with that part of the vectors with the smallest ids
    and is refined ``rounds`` times. Vectors are stored once, in blocks with a
    metric tree for each part; every round visits these trees, and only the sums
    and counts of codebook entries leave the tasks.

    Returns the key, the columns ``keep``, ``code`` (two hex digits for each
    part), ``error`` (the squared distance to the entries) and
    ``codebooks_sha256``. Null and empty vectors, and those with null or
    non-finite components, are left out. Repeated rows are coded each on their
    own; null ids come last. Vectors of each length have codebooks of their own.
    Components beyond 2^19 in size count as 2^19. ``entries`` is at most 256.
    """
    keep, most = list(keep), BLOCK_ROWS
    rows = whole_numbers(vectors, key, vector, keep)
    packed = T.StructType([T.StructField("size", T.IntegerType()),
                           T.StructField("kept", T.ArrayType(rows.schema["kept"].dataType)),
                           T.StructField("trees", T.BinaryType())])
    blocks = materialize(rows.select("kept", "vector").mapInArrow(
        lambda batches: _blocks(batches, parts, most), packed), "vector-trees")
    books = first_codebooks(rows, parts, entries)
    for _ in range(rounds):
        books = refine(blocks, books)
    digests = {size: codebook_digest(book) for size, book in books.items()}
    schema = T.StructType([*rows.schema["kept"].dataType.fields, T.StructField("code", T.StringType()),
                           T.StructField("error", T.LongType()), T.StructField("codebooks_sha256", T.StringType())])
    return blocks.mapInArrow(lambda batches: _assign(batches, books, digests), schema)
