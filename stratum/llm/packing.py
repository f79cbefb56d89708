"""Packing of tokenized documents into sequences of fixed capacity."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.numbering import number_rows
from stratum.llm.wordpieces import encoder, tokenizer_path

END_ID = 1
BATCH_BYTES = 4 << 20


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None,
                 key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those above ``capacity``.

    Returns a row per piece: the key, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers). Null texts count as empty and hold the end id alone.
    """
    tokenizer = tokenizer_path(tokenizer)
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    end, step = int(end_id).to_bytes(4, "little"), capacity * 4

    def cut(batches):
        encode = encoder(tokenizer)
        for batch in batches:
            owner, number, pieces, held = [], [], [], 0

            def rows_so_far():
                lengths = np.array([len(p) // 4 for p in pieces], np.int64)
                numbers = np.array(number, np.int32)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(numbers),
                     pa.array(numbers.astype(np.int64) * capacity), pa.array(lengths),
                     pa.array(pieces, pa.binary())], [key, "piece", "start", "length", "ids"])

            for i, body in enumerate(batch.column(1)):
                ids = encode.text(body.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    owner.append(i)
                    number.append(k)
                    pieces.append(ids[at:at + step])
                held += len(ids)
                if held > BATCH_BYTES:
                    yield rows_so_far()
                    owner, number, pieces, held = [], [], [], 0
            if pieces:
                yield rows_so_far()

    schema = T.StructType([rows.schema[0], *T._parse_datatype_string(
        "piece int, start bigint, length bigint, ids binary").fields])
    return rows.mapInArrow(cut, schema)


def best_fit_steps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for classes of equally long pieces.

    Pieces of one length are interchangeable, and so are gaps of one size, so a
    step matches a whole class at once: its pieces, in order of rank, fill the
    smallest gaps that hold them, and new sequences when none is left. The gaps
    then shrink, and the next shorter class follows. Work and result depend on
    the capacity, not on the number of pieces.

    Returns rows (length, first rank, first sequence, pieces per sequence, offset).
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    steps, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = gap // length
            full, rest = divmod(min(left, n * each), each)
            steps.append((length, rank, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(steps, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length",
         order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence that holds each piece,
    and its place there. Sequences are filled from 0 without gaps.

    Pieces are ranked within their length, across all tasks; the steps of
    :func:`best_fit_steps` then say for every (length, rank) where it goes.
    Lengths must lie between 1 and ``capacity``. ``pieces`` is read three times,
    so it should be a stored table. Its columns are kept.
    """
    counts = {n: c for n, c in pieces.groupBy(length).count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError("each piece needs a length from 1 to the capacity")
    steps = pieces.sparkSession.sparkContext.broadcast(best_fit_steps(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = steps.value
        starts = table[:, 0] * -(1 << 48) + table[:, 1]
        size, rank = size.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = table[np.searchsorted(starts, size * -(1 << 48) + rank, side="right") - 1]
        sequence, turn = np.divmod(rank - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 2] + sequence,
                             "offset": row[:, 4] + turn * size})

    ranked = number_rows(pieces, length, list(order), "_rank")
    return (ranked.withColumn("_place", place(F.col(length), F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
