"""CSV records with line breaks in quotes, read in splits, against Python's own reader."""

import csv
import io

import numpy as np
import pytest

from stratum.plans import hotel
from stratum.sources import read_records

from .conftest import rows

HEADER = ",".join(hotel.COLUMNS)


def written(records, end="\n"):
    """The records as CSV text, and (line number, raw text, fields) of each."""
    text, line, expected = "", 1, []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        expected.append((line, out.getvalue(), len(fields)))
        text += out.getvalue() + end
        line += out.getvalue().count("\n") + 1
    return text, expected


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_records_keep_their_lines(spark, tmp_path, split_bytes):
    """Made-up fields with quotes, commas and line breaks, also split amid a record."""
    random = np.random.default_rng(6)
    values = ["a", " b ", "", 'say "hi"', "x,y", "two\nlines", '"\n\n,"\n', "é", "NULL", "a\r\nb"]
    expected = []
    for name, end in (("one.csv", "\n"), ("two.csv", "\r\n")):
        text, records = written([random.choice(values, random.integers(2, 5)) for _ in range(60)], end)
        (tmp_path / name).write_bytes(text.encode())
        expected += [(name, *r) for r in records]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = [(r.file.rsplit("/", 1)[1], r.line_number, r.raw_text, r.field_count)
                 for r in read_records(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == sorted(expected)


def test_malformed_bookings_are_kept_aside(spark, tmp_path):
    """Three made-up bookings: a note with a line break, one field too few, one too many."""
    good = ["B1", "H1", "pune\ncity", "C1", "NULL", "", "2024-01-01", "null", "suite", "2", " 10 ", "INR", 'so "so"']
    text, _ = written([hotel.COLUMNS, good, good[:12], good + ["more"], good])
    (tmp_path / "bookings.csv").write_text(text)
    bronze, rejects = hotel.load_bronze(spark, str(tmp_path / "bookings.csv"))
    values = tuple(None if v in ("NULL", "null", "") else v for v in good)
    assert [tuple(r) for r in bronze.collect()] == [values, values]
    short = 'B1,H1,"pune\ncity",C1,NULL,,2024-01-01,null,suite,2, 10 ,INR'
    assert rows(rejects) == [(4, short, 12), (6, short + ',"so ""so""",more', 14)]


def test_a_file_without_records(spark, tmp_path):
    (tmp_path / "bookings.csv").write_text(HEADER + "\n\n")
    bronze, rejects = hotel.load_bronze(spark, str(tmp_path / "bookings.csv"))
    assert bronze.count() == rejects.count() == 0
