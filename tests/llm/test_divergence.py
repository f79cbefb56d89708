"""Source divergence against brute force in exact arithmetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stratum.llm import source_divergence as sd

from .conftest import TEXTS

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def slow_divergence(docs, min_docs, top=10):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, terms = lang or "", TERM.findall((text or "").translate(LOW))
        counts[lang, source or ""].update(terms)
        held[lang].update(set(terms))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        sources = {s: c for (x, s), c in counts.items() if x == lang}
        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        usual = shares(sum(sources.values(), Counter()))
        mine = {s: shares(c) for s, c in sources.items()}
        gap = lambda p, q: (p - q)**2 // (p + q)
        for s, c in sources.items():
            pairs = [(-sum(gap(mine[s][t], mine[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(mine[s][t], usual[t]), t.encode()) for t in kept if c[t] and mine[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(items, 1)]
    return sorted(out)


def check(spark, docs, min_docs):
    frame = spark.createDataFrame([(*r, 1, 2) for r in docs], "lang string, source string, text string, term int, n int")
    found = sorted(map(tuple, sd.source_divergence(frame, min_docs=min_docs).collect()))
    assert found == slow_divergence(docs, min_docs)
    return found


@pytest.mark.parametrize("small", [False, True])
def test_divergence(spark, small, monkeypatch):
    """Made-up terms that share long beginnings, also over many tiles, blocks and partial counts."""
    if small:
        monkeypatch.setattr(sd, "TILE_SOURCES", 2)
        monkeypatch.setattr(sd, "BLOCK_TERMS", 5)
        monkeypatch.setattr(sd, "TEXT_BYTES", 200)
    random = np.random.default_rng(4)
    stems = ["a", "abcd", "abcde", "abcdefgh", "abcdefghi", "Éa", "éa", "漢字漢字", "漢字", "x" * 40, "X" * 41, "of"]
    words = [s + e for s in stems for e in ("", "s", "B", "2c", "-z")]
    docs = [(random.choice(["en", "fr"]), f"s{random.integers(7)}", " ".join(random.choice(words, random.integers(30))))
            for _ in range(150)]
    docs += [("en", None, None), (None, "b", "lonely"), (None, None, ""), ("xx", "only", "one two"), *docs[:5]]
    docs += [(r[2], r[3], r[1]) for r in TEXTS]
    found = check(spark, docs, 4)
    assert {r[2] for r in found} == {"pair", "term"}


def test_divergence_of_real_documents(spark, documents):
    check(spark, [tuple(r) for r in documents.select("lang", "source", "text").collect()], 10)


def test_divergence_without_documents_or_frequent_terms(spark, no_docs):
    assert sd.source_divergence(no_docs).count() == 0
    assert check(spark, [("en", "a", "x"), ("en", "b", None)], 10) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
