"""Personal data: base spans against plain regular expressions, and added spans."""

import re

import pytest

from stratum.llm.personal_data import KINDS, find_personal_data

from .conftest import TEXTS

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Made-up data of persons who don't exist.
MADE_UP = [
    "a@b.cd@e.f x.y@z a@b.c_d@e.f %@-.- é@é.de 漢字 me@home.example.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1 01.02.03.0004 1.2.3 999999999999999999999.1.1.1 10.0.0.1",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111111111 4111  1111 1 2 3 4 5 6 7 8 9 0 1 2 3 4",
    "+1 (212) 555-0100 +12 +49 30 1234567890123456 +1.2.3.4.5.6.7.8.9.0+33 1 23 45 67 89) ++44 20 7946 0000",
    "\x01a@b.cd\x02 \x01+1 212 555 0100\x01", "7" * 20000, "a" * 20000 + "@", "1 " * 9000, "+1 " + "(" * 9000,
]


def plain_spans(text):
    spans = []
    for order, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), order, m.end(), kind, m[0]))
    return [(s, e, k, v) for s, _, e, k, v in sorted(spans)]


@pytest.fixture(scope="module")
def found(spark, documents):
    texts = dict(enumerate([*MADE_UP, *(t for _, t, *_ in TEXTS)]))
    texts |= {r.doc_id + 1000: r.text for r in documents.collect()}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id bigint, text string, base string")
    return texts, {r.doc_id: r for r in find_personal_data(docs).collect()}


def test_base_spans_equal_plain_search(found):
    texts, rows = found
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        spans = [(s.start, s.end, s.kind, s.value) for s in rows[key].base]
        expected = [(a, b, k, v.replace("\x01", "\x04")) for a, b, k, v in plain_spans(text)]
        assert spans == expected, (text or "")[:80]


def test_base_spans_stay(found):
    for row in found[1].values():
        assert {(s.start, s.kind) for s in row.base} <= {(s.start, s.kind) for s in row.spans}


def test_added_spans_need_support(spark, documents):
    """Loose candidates count where the words around them speak for them."""
    texts = [f"Please call my phone (212) 555-01{i:02d} today." for i in range(50)]
    texts += [f"Order no {i}: part #212-555-01{i:02d}" for i in range(50)]
    texts += [f"Call me, phone: +1 (212) 555-01{i:02d}" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = {r.doc_id: len(r.spans) for r in find_personal_data(docs).collect()}
    assert [sum(counts[i] for i in range(a, a + 50)) for a in (0, 50, 100)] == [50, 0, 50]


def test_no_rows(no_docs):
    assert find_personal_data(no_docs).count() == 0
