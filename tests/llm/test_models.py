"""Language, quality and vector search: held-out accuracy and brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import language_id, quality, vector_search
from stratum.llm.language_id import CrossParser, identify_languages, learn, suffix_automaton
from stratum.llm.quality import learn as learn_quality
from stratum.llm.quality import score_quality
from stratum.llm.vector_search import nearest_neighbours


def longest_matches(sample, text):
    """Number of greedy phrases, by substring search."""
    phrases, at = 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        phrases, at = phrases + 1, at + n
    return phrases


def test_automaton_knows_exactly_the_substrings():
    text = b"abcbcabbacca"
    steps = suffix_automaton(text)
    def follows(part):
        state = 0
        for c in part:
            state = steps[state].get(c)
            if state is None:
                return False
        return True
    for a in b"abcd":
        for b in b"abcd":
            for c in b"abcd":
                assert follows(bytes([a, b, c])) == (bytes([a, b, c]) in text)


def test_phrases_equal_substring_search():
    samples = {"x": "the cat and the hat", "y": "le chat et le chapeau"}
    texts = [b"the chat and le hat", b"zz", b"", b"tha" * 20]
    expected = [[longest_matches(s.encode(), t) for s in samples.values()] for t in texts]
    assert CrossParser(samples).phrases(texts).tolist() == expected


def test_languages_of_held_out_documents(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = identify_languages(documents, learn(documents, ~held_out)).where(held_out).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.96
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_language_of_held_out_documents(documents):
    """Three labelled documents of a language are enough beside a hundred of each other."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rare = documents.where(~held_out & (F.col("lang") == "en") & (F.length("text") > 600)).orderBy("doc_id").limit(3)
    samples = learn(documents.where("lang != 'en'").unionByName(rare), ~held_out)
    rows = identify_languages(documents, samples).where(held_out & (F.col("lang") == "en")).collect()
    assert np.mean([r.lang_pred == "en" for r in rows]) > 0.96


def test_languages_of_odd_rows(odd_docs, no_docs):
    samples = {"en": "the cat sat on the mat one word", "de": "der hund liegt auf der matte"}
    rows = {r.doc_id: r for r in identify_languages(odd_docs, samples).collect()}
    assert [rows[k].lang_pred for k in (1, 3, 4, 5, 11)] == ["en", "und", "und", "und", "und"]
    assert rows[7].lang_pred == "en" and rows[7].id == "x" and rows[3].score == 0
    assert {r.lang_pred for r in identify_languages(odd_docs, {}).collect()} == {"und"}
    assert identify_languages(no_docs, samples).count() == 0 and learn(no_docs, F.lit(True)) == {}


def test_quality_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs, labels, ~held_out)
    rows = score_quality(docs, model).join(labels, "doc_id").where(held_out).collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_learns_from_whole_texts(spark):
    """Made-up texts that differ only after many equal words."""
    start = "plain words that say nothing " * 200
    docs = spark.createDataFrame([(i, start + ("buy cheap pills now " if i % 2 else "the river runs to the sea ") * 40)
                                  for i in range(60)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = score_quality(docs, learn_quality(docs, labels, F.lit(True)), threshold=0.5).collect()
    assert all(r.predicted == 1 - r.doc_id % 2 for r in rows)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (11, 0), (3, 0), (None, 1), (6, None)], "doc_id bigint, quality int")
    model = learn_quality(odd_docs, labels, F.lit(True))
    rows = score_quality(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(no_docs, learn_quality(no_docs, labels, F.lit(True))).count() == 0


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found[q] = [i for _, i in scores[:k]]
    return found


def test_neighbours_equal_brute_force(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    queries = [i for i in vectors if i % 50 == 0]
    rows = nearest_neighbours(table, lambda key: key % 50 == 0, k=20).collect()
    expected = brute_force(vectors, queries, 20)
    found = {q: set() for q in queries}
    for r in rows:
        found[r.query_id].add(r.vec_id)
        assert r.score == pytest.approx(float(np.dot(vectors[r.query_id], vectors[r.vec_id])), abs=1e-12)
    assert np.mean([len(found[q] & set(expected[q])) / 20 for q in queries]) > 0.98


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0, 2.0, 3.0]), (9, []), (None, [1.0, 1.0]), (10, [-1.0, 5.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, score int")
    found = nearest_neighbours(table, lambda key: key % 5 == 0, k=20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found if r.query_id == 0] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 10, -1.0)]
    assert {r.query_id for r in found} == {0, 10}
    assert nearest_neighbours(table.limit(0), lambda key: key == 0).count() == 0


def test_scores_do_not_depend_on_neighbours():
    """A text that begins with the last word of the one before it."""
    weights = np.random.default_rng(9).normal(0, 1, quality.BUCKETS).astype(np.float32)
    texts = [b"one word", b"word for word", b"", b"word word", b" word"]
    together = quality.score_texts(texts, weights, 0.1)
    assert together == pytest.approx([quality.score_texts([t], weights, 0.1)[0] for t in texts], rel=1e-9)


def test_symbols_with_marks_have_no_language(spark):
    docs = spark.createDataFrame([("❤️ 5",), ("ja",)], "text string")
    found = language_id.identify_languages(docs, {"de": "ja nein", "en": "yes no"}).collect()
    assert [r.lang_pred for r in found] == ["und", "de"]


def test_repeated_and_shorter_vectors_find_their_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)] * 2 + [(i, [float(i)]) for i in range(100, 103)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, lambda key: key % 20 == 0, k=5).collect()
    nearest = lambda q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
    assert nearest(20) == [29, 28, 27, 26, 25] and nearest(100) == [102, 101] and len(found) == 7
