"""Token counts and packing against the tokenizer itself."""

import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm.packing import best_fit_steps, pack, token_pieces
from stratum.llm.token_counts import token_counts
from stratum.llm.wordpieces import encoder, tokenizer_path

from .conftest import TEXTS


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_tokenizer(ids, documents):
    texts = [r[1] or "" for r in TEXTS] + [r[0] for r in documents.select("text").limit(150).collect()]
    encode = encoder(tokenizer_path())
    for text in texts:
        found = encode.text(text)
        assert list(struct.unpack(f"<{len(found) // 4}I", found)) == ids(text)


def test_token_counts_equal_tokenizer(odd_docs, ids):
    found = token_counts(odd_docs, limit=100).collect()
    expected = [(k, len((t or "").encode()), len(ids(t)), len(ids(t)) > 100) for k, t, *_ in TEXTS]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_token_counts_of_no_rows(no_docs):
    assert token_counts(no_docs).count() == 0


def test_pieces_hold_all_tokens(odd_docs, ids):
    rows = token_pieces(odd_docs.where("doc_id is not null and doc_id != 10"), capacity=1000).collect()
    whole = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) // 4 == r.piece * 1000
        assert r.length == len(r.ids) // 4 <= 1000
        whole[r.doc_id] += r.ids
    for key, text, *_ in TEXTS:
        if key not in (None, 10):
            assert np.frombuffer(whole[key], "<u4").tolist() == [*ids(text), 1]


def check_layout(rows, capacity):
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= capacity
    return len(ends)


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - length)
        else:
            gaps.append(capacity - length)
    return len(gaps)


def test_packing_is_as_tight_as_one_by_one(spark):
    lengths = [int(x) for x in np.random.default_rng(1).integers(1, 101, 700)] + [100] * 30 + [7] * 300
    pieces = spark.createDataFrame([(i % 900, 0, n, "kept") for i, n in enumerate(lengths)],
                                   "doc_id bigint, piece int, length bigint, extra string")
    rows = pack(pieces, capacity=100).collect()
    assert len(rows) == len(lengths) and rows[0].extra == "kept"
    assert check_layout(rows, 100) == best_fit_decreasing(lengths, 100)


def test_packing_steps_do_not_grow_with_rows():
    counts = {n: 1 + n % 7 for n in range(1, 400)}
    few = best_fit_steps(counts, 400)
    many = best_fit_steps({n: c * 10**6 for n, c in counts.items()}, 400)
    assert len(many) < 4 * len(few) + 400


def test_packing_no_rows_and_bad_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert pack(spark.createDataFrame([], schema), 10).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 11)], schema), 10)
