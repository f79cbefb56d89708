"""Near-duplicates by SimHash fingerprints within a small bit distance."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.components import connected_components
from stratum.sources import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
# Hashes whose bits are counted at once, and fingerprints that make up a tile.
AT_ONCE = 1 << 16
TILE_ROWS = 1024


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``words`` words, repeats included; of all words if
    there are fewer; nothing for a text without words. A-Z count as a-z, and
    words stand between blanks (tab to carriage return, and space)."""
    found = text.lower().split()
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found] if found else []
    return [xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs]


def fingerprints(texts: Iterable[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint per text: a bit is 1 if over half of the text's shingle
    hashes have it. Texts without words get 0."""
    found = []
    for text in texts:
        hashes = np.array(shingle_hashes(text, words), np.uint64)
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), AT_ONCE):
            part = hashes[at:at + AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
        found.append(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])
    return np.array(found, np.uint64)


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as a signed integer; null texts count as empty."""
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(((t.as_py() or "").encode() for t in texts), words).view(np.int64))

    return fingerprint(text)


def tile_links(group: np.ndarray, prints: np.ndarray, ids: np.ndarray,
               distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smaller id) that connect what lies within ``distance`` bits in a
    group. Rows of a group are adjacent.

    Row i is compared with row i + 1, then i + 2 and so on, for all groups at
    once, by exclusive-or and bit count. Links between rows that earlier links
    already connect are left out, so a group has fewer links than rows.
    """
    root = np.arange(len(ids))
    at, step = np.arange(len(ids) - 1), 1
    while len(at):
        at = at[at + step < len(ids)]
        at = at[group[at] == group[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        near = near[root[near] != root[near + step]]
        for a, b in zip(near.tolist(), (near + step).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                a, b = (a, b) if ids[a] < ids[b] else (b, a)
                root[b] = a
        if len(near):
            while (root != root[root]).any():
                root = root[root]
        step += 1
    tied = np.flatnonzero(root != np.arange(len(ids)))
    return ids[tied], ids[root[tied]]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has a row for each distinct ``fingerprint`` with an ``id``. Cut
    into distance + 1 bands of bits, two such fingerprints agree in a band, so
    only rows that share one are compared. A band value with more than
    ``tile_rows`` rows is split into tiles by population count, and large tiles
    again by a hash. Pairs of tiles meet in tasks of their own, except those
    whose population counts differ by more than ``distance``: they can't match.
    """
    bands, width = distance + 1, BITS // (distance + 1)
    edges = [(i * width, BITS if i == bands - 1 else (i + 1) * width) for i in range(bands)]
    values = F.array(*[F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - end), BITS - end + start)
                       for start, end in edges])
    rows = prints.select("id", "fingerprint", F.bit_count("fingerprint").alias("ones"),
                         F.posexplode(values).alias("band", "value"))
    sizes = rows.groupBy("band", "value", "ones").count().groupBy("band", "value").agg(
        F.sum("count").alias("n"), F.max("count").alias("most"))
    large = materialize(sizes.where(F.col("n") > tile_rows).select(
        "band", "value", F.ceil(F.col("most") / tile_rows).cast("int").alias("salts")), "large-bands")
    split = rows.join(large, ["band", "value"], "left")
    # A tile is (ones, salt); a row joins every pair of tiles that its own is in.
    salt = F.pmod(F.xxhash64("id"), F.col("salts")).cast("int")
    others = F.sequence(F.lit(0), F.col("salts") - 1)
    own = F.struct(F.col("ones").alias("ones"), salt.alias("salt"))
    partners = F.flatten(F.transform(
        F.sequence(F.col("ones") - distance, F.col("ones") + distance),
        lambda ones: F.transform(others, lambda s: F.struct(ones.cast("int").alias("ones"), s.alias("salt")))))
    pairs = F.transform(partners, lambda other: F.xxhash64(F.least(own, other), F.greatest(own, other)))
    tiles = F.when(F.col("salts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)
    keyed = split.select("id", "fingerprint", "band", "value", F.explode(tiles).alias("tile")).select(
        F.xxhash64("band", "value", "tile").alias("group"), "fingerprint", "id")

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            group = held["group"].to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield links(held.slice(0, whole))
                held = held.slice(whole)
        if held and held.num_rows:
            yield links(held)

    def links(table):
        found = tile_links(table["group"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64),
                           table["id"].to_numpy(), distance)
        return pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["a", "b"])

    # Groups are told apart by hash; a clash only adds comparisons.
    return (keyed.repartition("group").sortWithinPartitions("group")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``fingerprint`` of each document and its ``component_id``: the smallest
    key that is reachable over fingerprints within ``distance`` bits.

    Documents with equal fingerprints are compared once. Texts that are null,
    empty or blank have fingerprint 0 and are linked like any other. Keys can have
    any type with an order; rows with a null key link others and get a component
    like them but never name one, unless all rows of a component have none: then
    it is null. Other columns are ignored.
    """
    marked = materialize(docs.select(key, simhash(F.col(text), words).alias("fingerprint")), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "prints")
    links = near_links(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), distance)
    roots = connected_components(links)
    tied = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # Stored, so that the next join can split a component of very many fingerprints.
    names = materialize(tied.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    named = tied.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
