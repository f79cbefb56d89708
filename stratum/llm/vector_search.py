"""Nearest neighbours by inner product from randomly rotated one-bit codes."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.sources import materialize

# Candidates and queries that meet in a task, and queries compared at once.
PART_ROWS = 32768
BLOCK_ROWS = 1024
AT_ONCE = 128
RERANK_ROWS = 2048
SEED = 7
# Width of the error bound in standard deviations of the estimate.
BOUND = 3.0
EMPTY = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                  "score": pa.array([], pa.float64())})


def rotation(dim: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sign bit per rotated component, packed, and two correction scalars.

    With s the +-1 vector of the bits over sqrt(dim) and o the vector scaled to
    length 1: ``scale`` is the vector's length over <s, o>, so that scale * <s, q>
    estimates its inner product with q without bias; ``error`` is the standard
    deviation of that estimate for a q of length 1.
    """
    dim = vectors.shape[1]
    turned = vectors @ turn.T
    length = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(1) / np.sqrt(dim) / length
    error = length * np.sqrt(np.maximum(1 / match**2 - 1, 0) / max(dim - 1, 1))
    return np.packbits(turned > 0, axis=1), length / match, error


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 codes: tuple, turn: np.ndarray, k: int, bound: float = BOUND):
    """The ``k`` nearest rows of a block for each query, as arrays (query, id, score).

    The most promising candidates by estimate are scored exactly, and the k-th
    of their scores is a bar. Every other candidate whose estimate plus error
    bound reaches the bar is scored exactly as well.
    """
    bits, scale, error = codes
    dim = vectors.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=dim).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(dim))
    estimate = ((queries @ turn.T).astype(np.float32) @ signs.T) * scale.astype(np.float32)
    length = np.linalg.norm(queries, axis=1)
    own = query_ids[:, None] == ids[None, :] if np.intersect1d(query_ids, ids).size else None
    if own is not None:
        estimate[own] = -np.inf
    first = min(len(ids), 3 * k)
    promising = np.argpartition(estimate, len(ids) - first, axis=1)[:, len(ids) - first:]
    exact = np.einsum("qd,qcd->qc", queries, vectors[promising])
    exact[np.isneginf(np.take_along_axis(estimate, promising, 1))] = -np.inf
    bar = np.partition(exact, first - k, axis=1)[:, first - k] if first >= k else np.full(len(queries), -np.inf)
    high = estimate + (bound * length)[:, None].astype(np.float32) * error.astype(np.float32)
    np.put_along_axis(high, promising, -np.inf, 1)
    if own is not None:
        high[own] = -np.inf
    floor = np.maximum(bar, np.finfo(np.float32).min).astype(np.float32)
    which, candidate = np.divmod(np.flatnonzero(high >= floor[:, None]), len(ids))
    score = np.empty(len(which))
    for i in range(0, len(which), RERANK_ROWS):
        part = slice(i, i + RERANK_ROWS)
        score[part] = np.einsum("nd,nd->n", queries[which[part]], vectors[candidate[part]])
    good = score >= bar[which]
    which = np.concatenate([np.repeat(np.arange(len(queries)), first), which[good]])
    candidate = np.concatenate([promising.ravel(), candidate[good]])
    score = np.concatenate([exact.ravel(), score[good]])
    order = np.lexsort((ids[candidate], -score, which))
    order = order[~np.isneginf(score[order])]
    rank = np.arange(len(order)) - np.searchsorted(which[order], which[order])
    order = order[rank < k]
    return query_ids[which[order]], ids[candidate[order]], score[order]


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector of doubles) without null, zero or non-finite vectors. Of
    several with one id the smallest vector counts."""
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), values.alias("vector")).where(
        sound & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def code_vectors(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the packed ``code`` of each vector and its scalars ``scale`` and ``error``."""
    def code(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                bits, scale, error = encode(vectors, rotation(vectors.shape[1], seed))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()),
                     pa.array(scale), pa.array(error)], ["id", "vector", "code", "scale", "error"])
    return rows.mapInArrow(
        code, "id bigint, vector array<double>, code binary, scale double, error double")


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", seed: int = SEED, bound: float = BOUND) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``queries`` turns the id column into the condition that selects the query
    rows; each of them searches all rows but itself. Every vector is coded once.
    Queries and candidates are dealt into blocks of bounded size by a hash, and
    each block of queries meets each block of candidates in a task of its own,
    where estimates from the codes choose what is scored exactly, see
    :func:`search_block`.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), the
    neighbour's id under ``key`` and ``score``, the exact inner product. Null,
    zero and non-finite vectors and null ids take no part; a query with fewer
    candidates than ``k`` gets them all. Vectors of each length are searched among
    their own. Ids are integers; repeated ones count once, see :func:`usable_vectors`.
    """
    rows = materialize(usable_vectors(vectors, key, vector), "vectors")
    sizes = [r[0] for r in rows.select(F.size("vector")).distinct().collect()] or [0]
    return reduce(DataFrame.unionAll, [_nearest(rows.where(F.size("vector") == size), queries, k, key, seed, bound)
                                       for size in sorted(sizes)])


def _nearest(rows: DataFrame, queries, k: int, key: str, seed: int, bound: float) -> DataFrame:
    """The search among vectors of one length."""
    coded = materialize(code_vectors(rows, seed), "codes")
    asked = coded.where(queries(F.col("id"))).select("id", "vector")
    n, n_asked = coded.count(), asked.count()
    parts, blocks = max(1, -(-n // PART_ROWS)), max(1, -(-n_asked // BLOCK_ROWS))
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))
    left = asked.withColumn("block", deal(blocks)).withColumn("part", every(parts))
    right = coded.withColumn("part", deal(parts)).withColumn("block", every(blocks))

    def search(asked, block):
        if not asked.num_rows or not block.num_rows:
            return EMPTY
        ids, vectors = block["id"].to_numpy(), _matrix(block["vector"])
        bits = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        codes = bits, block["scale"].to_numpy(), block["error"].to_numpy()
        query_ids, wanted = asked["id"].to_numpy(), _matrix(asked["vector"])
        turn = rotation(vectors.shape[1], seed)
        found = [search_block(wanted[i:i + AT_ONCE], query_ids[i:i + AT_ONCE], vectors, ids, codes,
                              turn, k, bound) for i in range(0, len(query_ids), AT_ONCE)]
        return pa.table([np.concatenate(x) for x in zip(*found)], EMPTY.schema)

    found = (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
             .applyInArrow(search, "query_id bigint, id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
