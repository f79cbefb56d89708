"""Similar and recommended movies, against brute force and planted tastes."""

import os
from collections import defaultdict

import numpy as np
import pytest

from stratum.operators import matching
from stratum.plans import movie_matches


@pytest.mark.parametrize("low", [0.0, -1.0])
def test_bounds_lose_no_match(low):
    random = np.random.default_rng(7)
    left, right = random.uniform(low, 1, (40, 30)) ** 3, random.uniform(low, 1, (200, 30)) ** 3
    allowed = random.random((40, 200)) > 0.1
    i, j = matching.nearest(left, right, allowed, 5)
    scores = np.where(allowed, left @ right.T, -np.inf)
    best = {(a, b) for a in range(40) for b in np.argsort(-scores[a])[:5]}
    assert best <= set(zip(i.tolist(), j.tolist())) and len(i) < 40 * 200


@pytest.mark.parametrize("rows", [30, 4096])
def test_similar_movies_equal_brute_force(spark, sf01, rows, monkeypatch):
    monkeypatch.setattr(matching, "LEFT_ROWS", rows)
    monkeypatch.setattr(matching, "RIGHT_ROWS", 3 * rows)
    scores = spark.read.parquet(os.path.join(sf01, "genome_scores.parquet"))
    tags = spark.read.parquet(os.path.join(sf01, "genome_tags.parquet"))
    names = {r.tag_id: r.tag_name for r in movie_matches.dim_tags(tags).collect()}
    held = defaultdict(dict)
    for r in scores.where("relevance > 0").collect():
        held[r.movieId][r.tagId] = max(r.relevance, held[r.movieId].get(r.tagId, 0))
    movies, features = sorted(held), sorted({t for v in held.values() for t in v})
    matrix = np.array([[held[m].get(t, 0) for t in features] for m in movies])
    matrix /= np.sqrt((matrix**2).sum(1))[:, None]
    alike = matrix @ matrix.T
    np.fill_diagonal(alike, -1)
    found = defaultdict(list)
    for r in sorted(movie_matches.similar_movies(scores, tags).collect()):
        a, b = movies.index(r.movie_id), movies.index(r.similar_movie_id)
        assert r.similarity == pytest.approx(alike[a, b])
        assert r.top_tag == names[features[int((matrix[a] * matrix[b]).argmax())]]
        found[a].append((r["rank"], r.similarity))
    for a in range(len(movies)):
        assert [s for _, s in sorted(found[a])] == pytest.approx(sorted(alike[a], reverse=True)[:10])
        assert sorted(found[a])[0][0] == 1 and sorted(found[a])[-1][0] == 10


def test_similar_movies_share_a_tag(spark):
    """Movie 3 shares no tag, movie 4 has no relevance above 0, and tag 9 has no name."""
    scores = spark.createDataFrame(
        [(1, 5, 0.5), (1, 5, 0.1), (2, 5, 0.2), (2, 6, None), (3, 7, 1.0), (4, 5, 0.0), (5, 9, .3), (6, 9, .3)],
        "movieId bigint, tagId bigint, relevance double")
    tags = spark.createDataFrame([(5, "dark comedy")], "tagId bigint, tag string")
    assert sorted(map(tuple, movie_matches.similar_movies(scores, tags).collect())) == [
        (1, 2, 1, 1.0, "Dark Comedy"), (2, 1, 1, 1.0, "Dark Comedy"), (5, 6, 1, 1.0, None), (6, 5, 1, 1.0, None)]


def test_latest_rating_of_a_known_movie_counts(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 2.0, 100), (1, 1, 3.0, 200), (1, 1, 4.0, 200), (1, 2, None, 100), (1, 9, 5.0, 100)],
        "userId bigint, movieId bigint, rating double, timestamp bigint")
    movies = spark.createDataFrame([(1,), (2,)], "movieId bigint")
    assert [tuple(r)[:3] for r in movie_matches.latest_ratings(ratings, movies).collect()] == [(1, 1, 4.0)]
    assert movie_matches.recommend(movie_matches.latest_ratings(ratings.limit(0), movies)).count() == 0


def test_recommendations_follow_tastes(spark):
    """Made-up users love movies of their own parity and dislike the others."""
    random = np.random.default_rng(8)
    rows = [(u, m, 4.5 if u % 2 == m % 2 else 1.5, int(random.integers(10**6)))
            for u in range(80) for m in range(40) if random.random() < 0.6] + [(999, m, 3.0, 5) for m in range(40)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    error = movie_matches.held_out_error(ratings).first()
    assert error.n == 81 and error.error < 0.5 * error.error_of_mean
    seen = {r[:2] for r in rows}
    found = defaultdict(list)
    for r in movie_matches.recommend(ratings, 5).orderBy("user_id", "rank").collect():
        assert (r.user_id, r.movie_id) not in seen
        found[r.user_id].append(r)
    assert set(found) == set(range(80))
    for user, best in found.items():
        left = [m for m in range(40) if (user, m) not in seen]
        assert [r["rank"] for r in best] == list(range(1, min(5, len(left)) + 1))
        assert all(a.predicted_rating >= b.predicted_rating for a, b in zip(best, best[1:]))
        own = sum(m % 2 == user % 2 for m in left)
        assert sum(r.movie_id % 2 == user % 2 for r in best) == min(5, own)
