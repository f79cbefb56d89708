"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Characters that are learned from: for each language, and for all together.
SAMPLE_CHARS = 30_000
ALL_CHARS = 6_000_000
# Lengths of the excerpts taken from documents. Where they are few, longer ones are taken.
EXCERPTS = [150 << i for i in range(9)]
# Texts are parsed in blocks of so many bytes, all blocks side by side.
BLOCK = 256
LANES = 4096
# Texts taken from a batch at once, so that few copies are in memory.
AT_ONCE = 500
PHRASE_BEGINS = np.int32(1 << 30)


def letters_only(text: Column) -> Column:
    """Lower-case text with one space for each run of anything but letters and the
    marks on them; empty without letters, as some symbols hold marks alone."""
    return F.when(text.rlike(r"\p{L}"), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))).otherwise("")


def learn(docs: DataFrame, chosen: Column, text: str = "text", lang: str = "lang",
          key: str = "doc_id") -> dict[str, str]:
    """Sample text for each language, from the rows ``chosen``.

    Every language gets about SAMPLE_CHARS characters, or an equal part of
    ALL_CHARS if there are very many languages, so what reaches the driver is
    bounded. They come from the middle of documents drawn by a hash of the key. A
    language with few documents gives longer excerpts of all of them.
    """
    known = docs.where(chosen & F.col(lang).isNotNull() & F.col(text).isNotNull())
    held = known.groupBy(lang).agg(*[F.sum(F.least(F.length(text), F.lit(n))) for n in EXCERPTS]).collect()
    if not held:
        return {}
    total = min(SAMPLE_CHARS, ALL_CHARS // len(held))
    plan = F.element_at(F.create_map(*[F.lit(x) if isinstance(x, str) else F.struct(
        F.lit(min(1.0, total / max(1, x[0]))).alias("share"),
        F.lit(int(np.ceil(np.interp(total, x, EXCERPTS)))).alias("chars"))
        for language, *sums in held for x in (language, sums)]), F.col(lang))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - plan["chars"]) / 2)).cast("int")
    drawn = (known.where(draw < plan["share"])
             .select(lang, letters_only(F.substring(F.col(text), middle, plan["chars"])))
             .collect())
    texts: dict[str, list[str]] = {}
    for language, excerpt in drawn:
        texts.setdefault(language, []).append(excerpt)
    return {k: "\n".join(sorted(v))[:2 * total] for k, v in sorted(texts.items())}


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that follows every substring of ``text``."""
    steps, links, longest, last = [{}], [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        links.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = links[at]
        if at >= 0:
            to = steps[at][c]
            if longest[to] == longest[at] + 1:
                links[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                links.append(links[to])
                longest.append(longest[at] + 1)
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = links[at]
                links[to] = links[new] = copy
        last = new
    return steps


class CrossParser:
    """Counts the phrases into which each language's sample cuts a text.

    A phrase is the longest match from where the last one ended. The automaton's
    steps are stored in a table with a column per byte value that the samples
    hold; a byte without a step begins a new phrase, and its entry leads to the state
    after that byte alone.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = list(samples)
        bodies = [s.encode() for s in samples.values()]
        used = sorted(set(b"".join(bodies)))
        self.column = np.zeros(256, np.int32)
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        self.tables = [self._table(suffix_automaton(b)) for b in bodies]
        # What it takes to name a phrase: its place in the sample, or a byte by itself.
        self.cost = np.log2([len(b) + 256 for b in bodies])

    def _table(self, steps: list[dict[int, int]]) -> np.ndarray:
        # The last row stands for no phrase: where a text begins, and after an unknown byte.
        first = np.full(self.width, len(steps) * self.width, np.int32)
        for c, to in steps[0].items():
            first[self.column[c]] = to * self.width
        table = np.tile(first | PHRASE_BEGINS, (len(steps) + 1, 1))
        for state, out in enumerate(steps):
            if out:
                table[state, self.column[list(out)]] = np.fromiter(out.values(), np.int32) * self.width
        return table.ravel()

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns). Long texts are
        parsed in blocks, where a phrase ends with its block."""
        owner, blocks = [], []
        for i, text in enumerate(texts):
            for at in range(0, len(text), BLOCK):
                owner.append(i)
                blocks.append(text[at:at + BLOCK])
        total = np.zeros((len(texts), len(self.tables)))
        order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
        for at in range(0, len(order), LANES):
            part = [blocks[i] for i in order[at:at + LANES]]
            lengths = np.array(list(map(len, part)))
            packed = np.frombuffer(b"".join(b.ljust(lengths[0], b"\0") for b in part), np.uint8)
            columns = self.column[packed.reshape(len(part), -1).T]
            live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
            owners = np.array([owner[i] for i in order[at:at + LANES]])
            for k, table in enumerate(self.tables):
                np.add.at(total[:, k], owners, self._count(table, self.width, columns, live))
        return total

    @staticmethod
    def _count(table: np.ndarray, width: int, columns: np.ndarray, live: np.ndarray) -> np.ndarray:
        state = np.full(columns.shape[1], len(table) - width, np.int32)
        phrases = np.zeros(columns.shape[1], np.int32)
        for row, n in zip(columns, live):
            step = table.take(state[:n] + row[:n])
            phrases[:n] += step >> 30
            state[:n] = step & (PHRASE_BEGINS - 1)
        return phrases


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def _predict(parser: CrossParser, texts: pa.Array) -> pa.Array:
    names = np.array([*parser.languages, UNKNOWN], object)
    bodies = [(x or "").encode() for x in texts.to_pylist()]
    best, score = np.full(len(bodies), len(names) - 1), np.zeros(len(bodies))
    if len(names) > 1:
        costs = parser.phrases(bodies) * parser.cost
        full = np.array([len(b) > 0 for b in bodies], bool)
        best = np.where(full, costs.argmin(1), best)
        rival = np.partition(costs, 1, axis=1)[:, 1] if len(names) > 2 else np.inf
        score = np.where(full, 1 - costs.min(1) / np.maximum(rival, 1), 0.0)
    return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                                      ["lang_pred", "score"])


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its whole text alone.

    ``samples`` holds text for each language, see :func:`learn`. The language
    whose sample describes the text in the fewest bits wins: the number of phrases
    into which it cuts the text, times the bits that name a place in the sample. So
    small samples, which give short phrases, compete with large ones. Ties go to
    the first name. ``score`` is 1 minus the winner's bits over the runner-up's (1
    if there is none). Texts that are null or have no letters get ``und`` and score
    0, as do all texts without samples.

    All columns are kept; existing ones named ``lang_pred`` or ``score`` are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(samples.items()))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parser = _parser(shared.value)
        found = pa.concat_arrays([_predict(parser, texts.slice(at, AT_ONCE))
                                  for at in range(0, max(len(texts), 1), AT_ONCE)])
        # Idle workers stay, so what they no longer need goes back to the system.
        pa.default_memory_pool().release_unused()
        return found

    # Spark would work out a deterministic function once more for a filter on its result.
    return (kept.withColumn("_guess", predict.asNondeterministic()(letters_only(F.col(text))))
            .select(*kept.columns, "_guess.lang_pred", "_guess.score"))
