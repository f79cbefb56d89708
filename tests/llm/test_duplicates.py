"""Exact and near duplicates against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from stratum.operators.components import connected_components
from stratum.llm.exact_dedup import exact_duplicates, seen_digests
from stratum.llm.simhash import near_duplicates, near_links
from stratum.session import work_path

from .conftest import TEXTS


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def check_exact(rows, texts):
    groups = defaultdict(list)
    for key, text in texts:
        groups[normal(text)].append(key)
    order = lambda k: (k is None, k or 0)
    expected = sorted((order(k), order(min(v, key=order)), len(v)) for t, v in groups.items() for k in v)
    assert sorted((order(r[0]), order(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_exact_duplicates(odd_docs):
    rows = exact_duplicates(odd_docs).collect()
    check_exact(rows, [r[:2] for r in TEXTS])
    digests = {r.doc_id: r.digest for r in rows}
    assert digests[2] == hashlib.sha256(normal(TEXTS[1][1]).encode()).hexdigest()


def test_equal_digests_of_different_texts_are_told_apart(odd_docs):
    check_exact(exact_duplicates(odd_docs, digest=lambda body: F.lit("same")).collect(), [r[:2] for r in TEXTS])


def test_exact_duplicates_of_no_rows(no_docs):
    assert exact_duplicates(no_docs).count() == 0


def test_digest_state_goes_on_with_new_files(spark):
    state, schema = work_path(spark, "state"), "id bigint, locator bigint, digest string"
    for new in ([(5, 50, "a"), (6, 60, "b")], [(2, 20, "a"), (9, 90, "b"), (7, 70, "c")]):
        spark.createDataFrame(new, schema).write.mode("append").parquet(f"{state}/in")
        groups = seen_digests(spark.readStream.schema(schema).parquet(f"{state}/in"), state)
    assert sorted(map(tuple, groups.collect())) == [("a", 2, 20, 2), ("b", 6, 60, 2), ("c", 7, 70, 1)]


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    root = {k: k for k in prints}
    def top(k):
        while root[k] != k:
            k = root[k]
        return k
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if bin(prints[a] ^ prints[b]).count("1") <= 3:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: top(k) for k in keys}


def test_near_duplicates(spark, documents):
    texts = {r.doc_id: r.text for r in documents.where("length(text) < 1500").limit(250).collect()}
    texts |= {k + 10**6: t for k, t, *_ in TEXTS if k and len(t or "") < 1000}
    texts |= {k + 10**7: t + " end" for k, t in list(texts.items())[:50] if t}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id bigint, text string, fingerprint int")
    rows = near_duplicates(docs).collect()
    prints = {k: slow_fingerprint(t) for k, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == slow_components(prints)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(TEXTS)
    roots = {r.doc_id: r.component_id for r in rows}
    assert roots[4] == roots[5] == roots[3] == 3 and roots[10] == 9 and roots[2] == 1
    assert near_duplicates(no_docs).count() == 0


def test_rows_without_key_link_others(spark, monkeypatch):
    """Fingerprints 0, 7 and 63 form a chain whose middle has no key."""
    monkeypatch.setattr("stratum.llm.simhash.simhash", lambda text, words: text.cast("long"))
    docs = spark.createDataFrame([(5, "0"), (None, "7"), (4, "63"), (None, str(2**40 - 1))],
                                 "doc_id bigint, text string")
    found = {r.fingerprint: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {0: 4, 7: 4, 63: 4, 2**40 - 1: None}


def test_split_bands_lose_no_link(spark):
    """Fingerprints that share most bits fill a few band values, which are split."""
    random = np.random.default_rng(3)
    prints = {int(p): i for i, p in enumerate(
        sum(1 << int(b) for b in random.choice(40, random.integers(0, 6), replace=False)) for _ in range(400))}
    table = spark.createDataFrame([(i, p) for p, i in prints.items()], "id bigint, fingerprint bigint")
    expected = slow_components({i: p for p, i in prints.items()})
    for tile_rows in (20, 10**6):
        found = dict(map(tuple, connected_components(near_links(table, 3, tile_rows)).collect()))
        assert {i: found.get(i, i) for i in expected} == expected


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (101, 102), (102, 101)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, 102: 101}
