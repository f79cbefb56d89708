"""The corpus pipeline's stages on small inputs."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stratum.llm.wordpieces import tokenizer_path
from stratum.session import work_path


def test_sequences_hold_the_tokens_of_all_documents(spark):
    texts = {1: "The cat sat on the mat.", 2: "one two three " * 2000, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    sequences, found = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.packed_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect():
        tokens = np.frombuffer(r.ids, "<u4").tolist()
        assert r.offset == len(sequences[r.sequence_id]) and r.length == len(tokens)
        sequences[r.sequence_id] += tokens
        found[r.doc_id].append((r.piece, tokens))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for key, text in texts.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert sum((tokens for _, tokens in sorted(found[key])), []) == expected
    assert max(map(len, sequences.values())) <= 4096


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.distinct_fingerprints])
def test_one_row_of_each_text_stays(spark, stage):
    """Rows loaded twice, rows without an id, and an id with two texts."""
    cat, dog, sun = "the cat sat on the mat", "a dog ran over two hills", "every morning brings new light"
    docs = spark.createDataFrame([(2, cat), (2, cat), (1, dog), (2, dog), (None, dog), (None, sun), (None, sun)],
                                 "doc_id bigint, text string")
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, dog), (2, cat), (None, sun)]


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.distinct_fingerprints])
def test_stored_texts_are_not_stored_again(spark, tmp_path, stage):
    """A stage that finds a few copies writes less than the table that it reads."""
    def written(folder):
        return sum(p.stat().st_size for p in Path(folder).rglob("*.parquet"))

    # Made-up words that hardly compress; every 50th text comes twice.
    words = F.concat_ws(" ", *[F.sha2(F.concat_ws("-", F.col("id") % 980, F.lit(i)), 256) for i in range(60)])
    spark.range(1000).select(F.col("id").alias("doc_id"), words.alias("text")).write.parquet(f"{tmp_path}/docs")
    work = Path(work_path(spark, "any").removeprefix("file:")).parent
    before = written(work)
    kept = stage(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert kept.agg(F.count("*"), F.max("doc_id")).first() == (980, 979)
    assert written(work) - before < written(f"{tmp_path}/docs") / 2


def test_rows_that_share_a_place_in_a_file(spark, tmp_path):
    """Each stored row comes twice, so its place doesn't tell the copies apart."""
    spark.createDataFrame([(1, "one text"), (2, "another")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_texts(spark, docs, "").collect()) == [1, 2]


ENGLISH, GERMAN = "the cat sat on the mat and looked at the dog", "die katze sitzt auf der matte und sieht den hund"


def test_further_columns_keep_their_values(spark):
    """Also those named like columns that the stages use themselves."""
    further = ["score", "target", "whole", "below", "copies", "lang_pred", "size"]
    rows = [(i, (ENGLISH, GERMAN)[i % 2], ("en", "de")[i % 2], "ab"[i % 3 % 2], *[f"{c}{i}" for c in further])
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                 + ", ".join(f"{c} string" for c in further))
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.weighted_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = set(map(tuple, kept.collect()))
        assert found <= set(rows) and len(found) > 20


def test_languages_of_odd_documents(spark):
    schema = "doc_id bigint, text string, lang string, source string"
    rows = [(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "a"), (3, ENGLISH, None, "a"), (4, None, "en", "a"),
            (5, "", None, "a"), (6, "12 + 3", "de", "a"), (7, GERMAN + " " + GERMAN * 2000, None, None)]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, schema), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 7: "de"}
    unlabelled = spark.createDataFrame([(*r[:2], None, r[3]) for r in rows], schema)
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == len(rows)


def test_each_language_is_told_once(spark, capsys):
    """Telling it again for the filter takes twice the time, and twice the Python workers."""
    docs = spark.createDataFrame([(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "a")],
                                 "doc_id bigint, text string, lang string, source string")
    kept = corpus_pipeline.known_languages(spark, docs, "")
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_all_stages(spark, tmp_path):
    texts = [f"{ENGLISH} {i} times {i * i} over {i * 7919} hills" for i in range(30)] + [ENGLISH, f" {ENGLISH}", None]
    rows = [(i, text, "en", "ab"[i % 2]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    for name, part in (("full", docs), ("empty", docs.limit(0))):
        part.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert found and all(r.doc_id < 32 for r in found) and {"ids", "sequence_id", "offset"} <= set(found[0].asDict())
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
