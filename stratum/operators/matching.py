"""The best partners of each row by inner product, without comparing all pairs in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of each side that meet in one task.
LEFT_ROWS = 1024
RIGHT_ROWS = 4096
# Share of the features that every pair is compared on before the rest is bounded.
HEAD = 0.25
PAIRS_AT_ONCE = 4096
FOUND = "left_id bigint, right_id bigint, score double, feature bigint"


def _matrix(rows: pa.Table, features: np.ndarray) -> np.ndarray:
    """Rows as a dense matrix over the sorted ``features``."""
    items = rows["items"].combine_chunks()
    out = np.zeros((len(items), len(features)))
    row = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
    at, value = (x.to_numpy() for x in items.flatten().flatten())
    out[row, np.searchsorted(features, at)] = value
    return out


def _features(rows: pa.Table) -> np.ndarray:
    return np.unique(rows["items"].combine_chunks().flatten().field(0).to_numpy())


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(1))


def nearest(left: np.ndarray, right: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (left, right) that may be among the ``k`` best of their left row.

    All pairs are compared on the heaviest features. The rest of an inner product
    is at most the product of the lengths of both rests, which bounds every pair
    from above. The k pairs with the highest bounds are scored in full and set a
    bar; a pair whose bound stays below it is hopeless and is skipped.
    """
    order = np.argsort(-(left**2).sum(0) * (right**2).sum(0))
    head, rest = np.split(order, [max(1, int(len(order) * HEAD))])
    bound = left[:, head] @ right[:, head].T + np.outer(_length(left[:, rest]), _length(right[:, rest]))
    bound = np.where(allowed, bound * (1 + 1e-9 * np.sign(bound)), -np.inf)
    if right.shape[0] > k:
        first = np.argpartition(-bound, k - 1, axis=1)[:, :k]
        score = np.einsum("lf,lkf->lk", left, right[first])
        score[~np.take_along_axis(allowed, first, 1)] = -np.inf
        bar = score.min(1) - 1e-9
        return np.nonzero((bound >= bar[:, None]) & allowed)
    return np.nonzero(allowed)


def _search(left: pa.Table, right: pa.Table, k: int, positive: bool) -> pa.Table:
    empty = pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64())],
                     ["left_id", "right_id", "score", "feature"])
    if not left.num_rows or not right.num_rows:
        return empty
    features = np.union1d(_features(left), _features(right))
    a, b = _matrix(left, features), _matrix(right, features)
    ids, others = left["id"].to_numpy(), right["id"].to_numpy()
    allowed = np.ones((len(ids), len(others)), bool)
    order = np.argsort(others)
    skip = left["skip"].combine_chunks()
    who, whom = np.repeat(np.arange(len(ids)), skip.value_lengths().to_numpy()), skip.flatten().to_numpy()
    place = np.minimum(np.searchsorted(others, whom, sorter=order), len(others) - 1)
    here = others[order[place]] == whom
    allowed[who[here], order[place[here]]] = False
    i, j = nearest(a, b, allowed, k)
    score, top = np.empty(len(i)), np.empty(len(i), int)
    for start in range(0, len(i), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        products = a[i[part]] * b[j[part]]
        score[part], top[part] = products.sum(1), products.argmax(1)
    if positive:
        i, j, top, score = i[score > 0], j[score > 0], top[score > 0], score[score > 0]
    order = np.lexsort((others[j], -score, i))
    order = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < k]
    return pa.table([ids[i[order]], others[j[order]], score[order], features[top[order]]], empty.schema)


def best_matches(left: DataFrame, right: DataFrame, k: int, positive: bool = False) -> DataFrame:
    """For each left row the ``k`` right rows with the largest inner product.

    Both sides have a unique ``id`` and ``items``, an array of (feature, value)
    structs with each feature at most once. ``left`` also has ``skip``, the right
    ids that are no partners of the row. With ``positive``, neither are those
    without a score above 0. Rows are dealt into blocks, and each two blocks meet
    in a task of bounded size, see :func:`nearest`; a block hands on ``k`` rows
    for each left row at most.

    Returns ``left_id``, ``right_id``, ``rank`` (from 1; ties go to the smaller
    right id), ``score`` and ``feature``, the one with the greatest product (ties:
    the smallest).
    """
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    n_left, n_right = blocks(left, LEFT_ROWS), blocks(right, RIGHT_ROWS)
    deal = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count).cast("long"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))
    lefts = (left.select("id", "items", "skip", deal("id", n_left).alias("l"), every(n_right).alias("r"))
             .withColumn("skip", F.filter("skip", lambda x: deal(x, n_right) == F.col("r"))))
    rights = right.select("id", "items", deal("id", n_right).alias("r"), every(n_left).alias("l"))
    found = (lefts.groupBy("l", "r").cogroup(rights.groupBy("l", "r"))
             .applyInArrow(lambda a, b: _search(a, b, k, positive), FOUND))
    best = Window.partitionBy("left_id").orderBy(F.desc("score"), "right_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "left_id", "right_id", "rank", "score", "feature")
