"""Text quality scores from supervised subword embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is learned from: the whole texts of about so many labelled documents.
SAMPLE_DOCS = 4000
# Rows and width of the embedding table, and lengths of character n-grams in bytes.
BUCKETS = 1 << 17
DIM = 8
GRAMS = (2, 4)
EPOCHS = 3
RATE = 20.0
SEED = 5
AT_ONCE = 4 << 20

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(64 - (BUCKETS - 1).bit_length())
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
PAD = b" " * 8


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values * FACTOR) >> SHIFT).astype(np.int64)


def features(text: bytes, begins=()) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and buckets of a text's features, ordered by place: one pair of
    arrays for each length of character n-gram and one for words.

    ``text`` begins and ends with 8 spaces. Upper and lower case differ. A word
    is known by its length and its first and last 8 bytes. A word that equals the
    one before it has bucket 0, shared by all repeats. If ``text`` joins several
    texts that begin at ``begins``, words are not compared across their borders.
    """
    data = np.frombuffer(text, np.uint8)
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    found = [(np.arange(len(eight)), _bucket((eight & MASKS[n]) + np.uint64(n))) for n in GRAMS]
    space = data <= 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    words = ((eight[starts] & MASKS[np.minimum(length, 8)]) * FACTOR
             ^ (eight[ends - 8] >> np.uint64(3)) * (length > 8)) + length.astype(np.uint64)
    buckets = _bucket(words)
    repeats = np.flatnonzero(words[1:] == words[:-1]) + 1
    buckets[np.setdiff1d(repeats, np.searchsorted(starts, begins))] = 0
    return [*found, (starts, buckets)]


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE,
          seed: int = SEED) -> tuple[np.ndarray, float]:
    """Fit bucket vectors and a softmax over two classes by stochastic gradient
    descent, each document being the mean of its features' vectors.

    Returns what each bucket adds to the log-odds of label 1, and the bias; with
    two classes that is all that scoring needs. Without both labels among the
    rows, only the bias is fitted.
    """
    share = (np.sum(labels) + 1) / (len(labels) + 2)
    bias = np.array([0.0, np.log(share / (1 - share))])
    if len(np.unique(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), float(bias[1])
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIM)).astype(np.float32) / DIM
    output = random.uniform(-1, 1, (2, DIM)).astype(np.float32) / DIM
    docs = []
    for text in texts:
        buckets, counts = np.unique(np.concatenate([b for _, b in features(PAD + text + PAD)]),
                                    return_counts=True)
        docs.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
    steps = epochs * len(docs)
    order = np.concatenate([random.permutation(len(docs)) for _ in range(epochs)])
    for step, i in enumerate(order):
        buckets, weights = docs[i]
        mean = weights @ vectors[buckets]
        odds = output @ mean + bias
        miss = np.exp(odds - odds.max())
        miss /= miss.sum()
        miss[labels[i]] -= 1
        now = rate * (1 - step / steps)
        vectors[buckets] -= now * weights[:, None] * (miss @ output).astype(np.float32)
        output -= (now / 100 * miss[:, None] * mean).astype(np.float32)
        bias -= now / 1000 * miss
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def score_texts(texts: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text. Texts are scored side by side."""
    lengths = np.array([len(t) for t in texts], np.int64) + len(PAD)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for places, buckets in features(PAD + PAD.join(texts) + PAD, begins):
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        edge = np.searchsorted(places, begins)
        total += np.diff(sums[edge])
        count += np.diff(edge)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))


def learn(docs: DataFrame, labels: DataFrame, chosen: Column, label: str = "quality",
          key: str = "doc_id", text: str = "text") -> tuple[np.ndarray, float]:
    """Train on the rows ``chosen`` by a condition on the key, of which a hash of
    the key draws about SAMPLE_DOCS; their whole texts are learned from. Rows
    without a label or text are left out. If keys are repeated so often that twice
    as many rows are drawn, a hash of key and text chooses among them."""
    marked = labels.where(chosen & F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, label)
    share = SAMPLE_DOCS / max(1, marked.count())
    drawn = lambda rows: rows.where(F.pmod(F.xxhash64(F.lit("train"), key), F.lit(1 << 30))
                                    < int(min(1.0, share) * (1 << 30)))
    rows = (drawn(docs.select(key, F.col(text).alias("_text")))
            .join(drawn(marked), key).where("_text is not null")
            .select(key, "_text", label).orderBy(F.xxhash64(key, "_text"), label).limit(2 * SAMPLE_DOCS).collect())
    rows.sort()
    return train([r[1].encode() for r in rows], np.array([r[2] for r in rows], np.int64))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (1 from
    ``threshold`` on) to each row, from its whole text alone.

    Null texts count as empty; an empty text gets the score of the bias and of
    blanks. All columns are kept; existing ones of these names are replaced.
    """
    kept = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found, held, size = [np.zeros(0)], [], 0
        for text in texts.to_pylist():
            held.append((text or "").encode())
            size += len(held[-1])
            if size > AT_ONCE:
                found.append(score_texts(held, *shared.value))
                held, size = [], 0
        if held:
            found.append(score_texts(held, *shared.value))
        return pa.array(np.concatenate(found))

    return (kept.withColumn("score", score(F.col(text)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
