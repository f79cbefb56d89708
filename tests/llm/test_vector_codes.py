"""Vector codes and their metric trees against brute force."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import metric_tree, vector_codes
from stratum.llm.vector_codes import compress_vectors


@pytest.mark.parametrize("n", [1, 40, 700])
@pytest.mark.parametrize("spread", [0, 3, 2**20])
def test_trees_find_the_nearest_entries(n, spread):
    random = np.random.default_rng(n)
    points = random.integers(-50, 50, (8, 3))[random.integers(0, 8, n)] * max(1, spread) + random.integers(
        -spread, spread + 1, (n, 3))
    entries = np.concatenate([points[:20], points[:5], points[:3] + 1])
    tree = metric_tree.build(points)
    away = ((points[:, None] - entries) ** 2).sum(-1)
    found, error = metric_tree.assign(tree, entries)
    assert (found == away.argmin(1)).all() and (error == away.min(1)).all()
    sums, counts = metric_tree.totals(tree, entries)
    assert [list(x) for x in sums] == [list(points[found == i].sum(0)) for i in range(len(entries))]
    assert list(counts) == [int((found == i).sum()) for i in range(len(entries))]


def test_tight_balls_count_as_a_whole():
    points = np.repeat([[0, 0], [1000, 0], [0, 1000]], 50, 0) + np.arange(150)[:, None] % 5
    balls, _, places, _ = metric_tree.owners(metric_tree.build(points), points[[0, 60, 120]])
    assert len(balls) == 3 and not len(places)


def slow_codes(rows, parts=16, entries=64, rounds=2):
    """{id: (code, error, digest)} of rows (id, whole-number vector) of one length, ids ascending."""
    vectors = np.array([v for _, v in rows])
    codes, errors, text = [], 0, []
    for part in np.split(vectors, parts, 1):
        book = part[:entries].copy()
        for i in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(-1)
            found = away.argmin(1)
            if i < rounds:
                book = np.array([part[found == e].sum(0) // (found == e).sum() if (found == e).any() else book[e]
                                 for e in range(len(book))])
        codes.append(found)
        errors += away.min(1)
        text += map(str, book.ravel())
    digest = hashlib.sha256(",".join(text).encode()).hexdigest()
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(e), digest)
            for r, code, e in zip(rows, np.transpose(codes), errors)}


def test_codes(spark, monkeypatch):
    """Made-up vectors of two lengths, with unsound and repeated ones and clashing columns."""
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 60)
    random = np.random.default_rng(5)
    long = [(i, random.normal(0, .3, 32).round(4).tolist()) for i in range(200)]
    short = [(i + 1000, random.normal(0, .3, 16).round(4).tolist()) for i in range(30)]
    bad = [(-1, None), (-2, []), (-3, [None] * 32), (-4, [float("nan")] * 32), (-5, [float("-inf")] * 32)]
    frame = spark.createDataFrame([(*r, r[0] % 3, "x") for r in long + short + bad + long[:3]],
                                  "vec_id bigint, embedding array<double>, size int, id string").repartition(3)
    found = compress_vectors(frame, keep=["size", "id"]).collect()
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in long + short + long[:3])
    assert all(r["size"] == r.vec_id % 3 and r.id == "x" for r in found)
    whole = lambda rows: [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows]
    expected = slow_codes(whole(sorted(long + long[:3]))) | slow_codes(whole(short))
    assert {r.vec_id: (r.code, r.error, r.codebooks_sha256) for r in found} == expected


def test_codes_of_real_vectors_and_of_none(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    rows = sorted((r.vec_id, np.floor(np.array(r.embedding) * 256).astype(int)) for r in vectors.collect())
    assert {r.vec_id: tuple(r)[1:] for r in compress_vectors(vectors).collect()} == slow_codes(rows)
    assert compress_vectors(vectors.where(F.lit(False))).count() == 0
