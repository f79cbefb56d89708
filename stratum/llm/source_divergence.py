"""How the vocabularies of a language's sources differ, over its frequent terms."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.sources import materialize

# Bytes of terms, with A-Z in lower case; all others separate terms.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
# Bytes of the shortest prefixes that are counted; each level doubles the length.
FIRST_PREFIX = 4
# Bytes of text whose terms are held in memory at once, unless one text is longer.
TEXT_BYTES = 1 << 24
# Sources and terms that are compared in one task.
TILE_SOURCES = 64
BLOCK_TERMS = 2048
SHARES = 1_000_000_000
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                    ("opens", pa.int32()), ("docs", pa.int64()), ("n", pa.int64())])
PARTIAL = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])


def _slices(batch: pa.RecordBatch, most: int):
    """The batch in runs of rows with about ``most`` bytes of text each."""
    part = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)) // most
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    return [batch.slice(i, j - i) for i, j in zip(edges, edges[1:])]


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """Sum up the terms of (lang, source, text) rows."""
    texts = batch.column(2)
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = texts.buffers()[2][edges[0]:edges[-1]].to_pybytes().translate(LETTERS)
    words = pc.split_pattern(pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer(edges - edges[0]), pa.py_buffer(letters)]), b" ")
    coded = words.flatten().dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    terms, rank = coded.dictionary.take(order), np.argsort(order)
    keys = np.sort(pc.list_parent_indices(words).to_numpy() * len(terms) + rank[coded.indices.to_numpy()])
    starts = _runs(keys)
    n = np.diff(starts, append=len(keys))
    doc, term = np.divmod(keys[starts], len(terms))
    if not terms[0].as_py():
        n, doc, term = n[term > 0], doc[term > 0], term[term > 0]
    if not len(n):
        return None
    opens, same, length = np.zeros(len(n), np.int64), np.diff(doc, prepend=-1) == 0, FIRST_PREFIX
    while same.any():
        prefix = pc.binary_slice(terms, 0, length)
        change = pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)
        same &= np.diff(np.concatenate([[0], np.cumsum(change)])[term], prepend=-1) == 0
        opens[same] += 1
        length *= 2
    lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    keys = (group[doc] * len(terms) + term) * 64 + opens
    order = np.argsort(keys, kind="stable")
    starts = _runs(keys[order])
    first = order[starts]
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(doc[first]), batch.column(1).take(doc[first]), terms.take(term[first]),
         pa.array(opens[first], pa.int32()), pa.array(np.diff(starts, append=len(n))),
         pa.array(np.add.reduceat(n[order], starts))], schema=COUNTS)


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts of all terms: ``docs`` documents and ``n`` occurrences.

    Terms are runs of ASCII letters and all characters beyond ASCII, with A-Z in
    lower case. With a document's terms in order, ``opens`` is the first level on
    which a term's prefix differs from that of the term before. So documents that
    hold a prefix of level k are the sum of ``docs`` over ``opens`` <= k.

    Documents are range-sorted by language and source first, so that few partial
    counts are left of each source, and large sources still fill many tasks.
    """
    most = TEXT_BYTES

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                yield from filter(None, map(_count, _slices(batch, most)))
    near = docs.repartitionByRange("lang", "source", F.xxhash64("text"))
    return materialize(near.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term binary, opens int, docs bigint, n bigint"), "term-counts")


def frequent_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """The (lang, term) pairs that at least ``min_docs`` documents hold.

    Prefixes grow level by level. Of each level, only prefixes that enough
    documents hold go on, and only terms that begin with one of them are counted
    on the next, until all that is left are whole terms. The rare terms of a
    corpus, which are most of them, thus drop out after a few bytes.
    """
    rows, kept, level = counts, [], 0
    while True:
        length = FIRST_PREFIX << level
        longer = F.octet_length("term") > length
        found = materialize(
            rows.groupBy("lang", F.substring("term", 1, length).alias("prefix"))
            .agg(F.sum(F.when(F.col("opens") <= level, F.col("docs"))).alias("holders"),
                 F.sum(F.when(~longer, F.col("docs"))).alias("whole"), F.max(longer).alias("longer"))
            .where(F.col("holders") >= min_docs), "prefixes")
        kept.append(found.where(F.col("whole") >= min_docs).select("lang", F.col("prefix").alias("term")))
        alive = found.where("longer").select("lang", "prefix")
        if alive.isEmpty():
            return reduce(DataFrame.unionAll, kept)
        rows = (counts.where(longer).withColumn("prefix", F.substring("term", 1, length))
                .join(alive, ["lang", "prefix"], "left_semi").drop("prefix"))
        level += 1


def _share(count: Column | str) -> Column:
    """A count's smoothed share of all ``total`` counts over ``terms`` terms, in billionths."""
    return F.when(F.col("terms") > 0, F.lit(1).cast("long") + F.call_function(
        "div", (F.col(count) + 2).cast("decimal(20,0)") * F.lit(SHARES).cast("decimal(10,0)"),
        (F.col("total") + 2 * F.col("terms")).cast("decimal(20,0)")))


def _gap(p: str, q: str) -> Column:
    """How far two shares are apart: their squared difference over their sum."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Gaps between the sources of two tiles, summed over the terms of a block.

    A source lacks most terms and has the same share ``base`` of each of them.
    What two sources would differ by on a term that both lack is taken off here,
    so that only terms of the block that some source has need to be looked at.
    """
    if not terms.num_rows:
        return PARTIAL.empty_table()
    order = np.argsort(sources["place"].to_numpy())
    places, tiles, base = (sources[c].to_numpy()[order] for c in ("place", "tile", "base"))
    row = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    shares = np.tile(base, (row.max() + 1, 1))
    shares[row, np.searchsorted(places, terms["place"].to_numpy())] = terms["share"].to_numpy()
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    low, high = terms["low"][0].as_py(), terms["high"][0].as_py()
    right = np.flatnonzero(tiles == high)
    out = []
    for i in np.flatnonzero(tiles == low):
        js = right[right > i]
        value = (gap(shares[:, i, None], shares[:, js]) - gap(base[i], base[js])).sum(0)
        out.append((np.full(len(js), places[i]), places[js], value))
    a, b, value = map(np.concatenate, zip(*out))
    return pa.table([pa.array([sources["lang"][0].as_py()] * len(a), pa.string()),
                     *[pa.array(x, f.type) for x, f in zip((a, b, value), list(PARTIAL)[1:])]], schema=PARTIAL)


def _pair_gaps(used: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """The value of every two sources of a language, by ``place`` a < b.

    Sources are dealt into tiles and terms into blocks. Each two tiles meet once
    for each block, in a task of bounded size.
    """
    tile = F.floor(F.col("place") / TILE_SOURCES).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / TILE_SOURCES).cast("int")))
    meet = lambda rows: rows.withColumn("other", other).withColumns(
        {"low": F.least(tile, "other"), "high": F.greatest(tile, "other")}).drop("other")
    left = meet(used.select("lang", "place", "sources", "share", "term",
                            F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")))
    right = meet(groups.where("terms > 0")).select(
        "lang", "place", tile.alias("tile"), "base", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))
                                                         .cast("array<bigint>")).alias("block"))
    keys = ["lang", "low", "high", "block"]
    return (left.groupBy(keys).cogroup(right.groupBy(keys))
            .applyInArrow(_compare, "lang string, a int, b int, value bigint")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("apart")))


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms of at least ``min_docs`` of its documents.

    A source gives each of those terms a share, in billionths, of all their
    occurrences; two are added to every count. Two shares p and q are
    (p - q)^2 / (p + q) apart, rounded down. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, and how far the two are
      apart over all terms, farthest first;
    * part ``term``: the ``top`` terms that the source has more of than its
      language as a whole, by how far it is apart from that.

    Ties go to the item that comes first in UTF-8. Null languages, sources and
    texts count as empty strings. Every row is a document. A source without
    frequent terms gets pairs only, of value 0 if its language has none either.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = term_counts(plain)
    kept = materialize(frequent_terms(counts, min_docs), "frequent-terms")
    found = materialize(counts.join(kept, ["lang", "term"], "left_semi")
                        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "source-terms")

    size = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialize(
        plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(size, "lang", "left")
        .fillna(0, ["total", "terms"]).withColumn("none", F.lit(0)).withColumn("base", _share("none"))
        .withColumns({"place": place, "sources": F.count(F.lit(1)).over(Window.partitionBy("lang"))}), "sources")
    used = materialize(found.join(groups, ["lang", "source"]).withColumn("share", _share("n")), "shares")

    whole = (found.groupBy("lang", "term").agg(F.sum("n").alias("all"))
             .join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
             .select("lang", "term", _share("all").alias("usual")))
    more = used.join(whole, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        _gap("share", "usual").alias("value"))

    apart = _pair_gaps(used, groups, max(1, -(-kept.count() // BLOCK_TERMS)))
    one = groups.select("lang", "terms", "source", F.col("place").alias("a"), F.col("base").alias("p"))
    two = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"), F.col("base").alias("q"))
    value = F.coalesce("apart", F.lit(0)) + F.coalesce(F.col("terms") * _gap("p", "q"), F.lit(0))
    pairs = one.join(two, "lang").where("a < b").join(apart, ["lang", "a", "b"], "left").select(
        "lang", "source", "item", value.alias("value"))
    both = pairs.unionAll(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (both.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
            .unionAll(more.withColumn("rank", rank).where(F.col("rank") <= top).select(columns)))
