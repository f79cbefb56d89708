"""Line deduplication against brute force, and the perfect hash behind it."""

from collections import defaultdict

import numpy as np
import pytest

from stratum.llm import line_dedup, perfect_hash
from stratum.llm.line_dedup import drop_repeated_lines, index_lines

from .conftest import TEXTS

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_lines(docs, min_chars=20, min_docs=3):
    """(id, text left, lines before, lines dropped) of every document, null ids first."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOW)
    order = lambda i: -2**63 if i is None else i
    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(order(i))
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == order(i)]
        out.append((order(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def found_lines(frame):
    return sorted((-2**63 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped)
                  for r in frame.collect())


def test_perfect_hash_gives_each_key_its_own_slot():
    random = np.random.default_rng(1)
    first, second = random.integers(0, 2**64, (2, 5000), np.uint64)
    first[:50] = first[0]
    sizes, bits = perfect_hash.build(first, second)
    assert sorted(perfect_hash.slots(first, second, sizes, bits)) == list(range(5000))
    assert len(bits) < 5 * 5000
    assert perfect_hash.build(first[:0], second[:0])[0] == []


# Made-up lines: shared by two, three and many documents, in other case, with blanks, accents and line ends.
SHARED = ["all rights reserved by the owner", "  All Rights RESERVED by the owner\t", "short line", "",
          "Écrit par les éditeurs du journal", "écrit par les éditeurs du journal", "x" * 20, "X" * 19,
          "only two documents hold this one", "ends with a carriage return here\r"]


@pytest.fixture(scope="module")
def lined():
    random = np.random.default_rng(2)
    docs = [(i, "\n".join(random.choice(SHARED[:-2], random.integers(0, 9)))) for i in range(60)]
    docs += [(100, SHARED[8]), (101, SHARED[8] + "\n\n"), (None, SHARED[0]), (None, None), (7, docs[7][1]),
             (102, "\n".join([SHARED[9]] * 4)), (103, SHARED[9][:-1]), (104, SHARED[9])]
    return docs + [r[:2] for r in TEXTS]


@pytest.mark.parametrize("small", [False, True])
def test_repeated_lines(spark, lined, small, monkeypatch):
    """Also with several shards, and with shards copied to several tasks."""
    if small:
        monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
        monkeypatch.setattr(line_dedup, "TASK_PROBES", 10)
    docs = spark.createDataFrame([(*r, 1, "x") for r in lined], "doc_id bigint, text string, id int, line string")
    assert found_lines(drop_repeated_lines(docs)) == slow_lines(lined)


def test_repeated_lines_of_real_documents(documents):
    docs = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    expected = slow_lines(docs)
    assert sum(r[3] for r in expected) > 0
    assert found_lines(drop_repeated_lines(documents)) == expected


def test_new_documents_probe_an_older_index(spark, lined):
    index = index_lines(spark.createDataFrame(lined, "doc_id bigint, text string"))
    new = spark.createDataFrame([(1, SHARED[0] + "\nthis line was never seen before")], "doc_id bigint, text string")
    assert drop_repeated_lines(new, index).first().text == "this line was never seen before"


def test_no_documents_and_no_long_lines(spark, no_docs):
    assert drop_repeated_lines(no_docs).count() == 0
    short = spark.createDataFrame([(1, "a\nb"), (2, None)], "doc_id bigint, text string")
    assert found_lines(drop_repeated_lines(short)) == [(1, "a\nb", 2, 0), (2, "", 1, 0)]
