"""Source mixes and shards."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from stratum.llm.mixing import copies_taken, mix_thresholds
from stratum.llm.sharding import assign_shards, shard_tree, weight

from .conftest import TEXTS


def slow_targets(sizes):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, excess, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while excess > 1e-9 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            targets[s] += excess * weights[s] / total
        excess = sum(max(0.0, targets[s] - 3 * sizes[s]) for s in free)
        targets = {s: min(t, 3.0 * sizes[s]) for s, t in targets.items()}
        free = {s for s in free if targets[s] < 3 * sizes[s]}
    return targets


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_mix(table, request):
    docs = request.getfixturevalue(table)
    sized, edges = mix_thresholds(docs)
    rows = copies_taken(sized, edges).collect()
    texts = Counter((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r["size"]) for r in rows) == texts
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    targets = slow_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    again = copies_taken(*mix_thresholds(docs)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_mix_of_no_rows(no_docs):
    assert copies_taken(*mix_thresholds(no_docs)).count() == 0


def test_shards(documents):
    rows = assign_shards(documents, 40).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40)) and all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert 5 < sum(r.grown_shard == 40 for r in rows) < 60


def descend(key, tree):
    """The path of regions, racks and shards that a key takes, one draw after the other."""
    path = []
    for level in ("region", "rack", "shard"):
        draws = []
        for name, node in tree.items():
            if (total := weight(node)) > 0:
                h = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
                h = xxhash.xxh64_intdigest(struct.pack("<i", name), xxhash.xxh64_intdigest(level.encode(), h))
                draws.append((-math.log(((h >> 11) + 0.5) / 2 ** 53) / total, name))
        path.append(min(draws)[1])
        tree = tree[path[-1]]
    return path


def test_weights_move_only_what_they_must(documents):
    """Every key follows its own draws. A heavier shard only draws keys into its own
    region and rack, one of weight 0 loses all, and other subtrees stay as they are."""
    heavier, empty = shard_tree(12), shard_tree(12)
    heavier[0][1][5] = 3.0
    empty[1][2][9] = 0.0
    for changed, path, gains in ((heavier, [0, 1, 5], True), (empty, [1, 2, 9], False)):
        moved = 0
        for r in assign_shards(documents, 12, grown=changed).collect():
            old, new = descend(r.doc_id, shard_tree(12)), descend(r.doc_id, changed)
            assert (r.shard, r.grown_shard) == (old[2], new[2])
            if old != new:
                moved += 1
                level = next(i for i in range(3) if old[i] != new[i])
                assert (new if gains else old)[:level + 1] == path[:level + 1]
        assert moved
    assert r.grown_shard != 9


@pytest.mark.parametrize("shards", [1, 3, 13])
def test_one_more_shard_takes_rows_only_into_itself(documents, shards):
    rows = assign_shards(documents, shards).collect()
    assert all(r.grown_shard in (r.shard, shards) for r in rows)
    assert 0.5 < sum(r.grown_shard == shards for r in rows) * (shards + 1) / len(rows) < 1.5


def test_shards_of_odd_rows(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 3).collect()
    expected = Counter((k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t, *_ in TEXTS)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert assign_shards(no_docs).count() == 0
