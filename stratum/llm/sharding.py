"""Shards from a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.numbering import number_rows

RACKS_IN_REGION = 2
SHARDS_IN_RACK = 4
LEVELS = ("region", "rack", "shard")


def shard_tree(shards: int) -> dict:
    """Regions of two racks of four shards each, numbered in order, of weight 1."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // SHARDS_IN_RACK
        tree.setdefault(rack // RACKS_IN_REGION, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_new_shard(tree: dict, shard: int) -> dict:
    """The tree with one shard more, alone in a rack and region of its own. So no
    older region changes its weight, and keys move into the new shard only."""
    return {**tree, max(tree, default=-1) + 1: {max((r for racks in tree.values() for r in racks), default=-1) + 1:
                                                {shard: 1.0}}}


def weight(node) -> float:
    """The weight of a shard, or the total weight below a rack or region."""
    return sum(map(weight, node.values())) if isinstance(node, dict) else max(0.0, float(node))


def find_shard(key: Column, tree: dict) -> Column:
    """The shard that ``key`` reaches by descending the tree from its regions.

    At each level, every child of the node reached draws an exponential variate
    from the hash of key, level and child, divided by the child's total weight. The
    smallest draw wins, so children win in proportion to their weights. A changed
    weight changes the draws of the shard, its rack and its region alone: keys move
    into or out of these, and stay where they are in all others. Names are unique
    within a level. Shards of weight 0 get nothing.
    """
    at, parents = F.lit(0), {0: tree}
    for level in LEVELS:
        children = F.create_map(*[x for parent, nodes in parents.items() if weight(nodes) > 0 for x in (
            F.lit(parent), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(weight(node)).alias("weight"))
                                     for name, node in nodes.items() if weight(node) > 0]))])
        at = F.array_min(F.transform(children[at], lambda c: F.struct(
            _exponential(key, F.lit(level), c["name"]) / c["weight"], c["name"].alias("name"))))["name"]
        parents = {name: node for nodes in parents.values() for name, node in nodes.items()}
    return at


def _exponential(*parts: Column) -> Column:
    return -F.log((F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / float(1 << 53))


def assign_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                  tree: dict | None = None, grown: dict | None = None) -> DataFrame:
    """Put each document into a shard by its key alone.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (its place in the shard, gap-free from 0) and
    ``grown_shard``, its shard in the tree ``grown``, by default the same
    with one shard more. Null texts count as empty. Rows with equal keys share a shard
    and have slots of their own; null keys count as one key. Other columns are
    ignored.
    """
    tree = tree or shard_tree(shards)
    grown = grown or with_new_shard(tree, shards)
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        key, (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        find_shard(F.col(key), tree).alias("shard"),
        find_shard(F.col(key), grown).alias("grown_shard"))
    return number_rows(placed, "shard", [key, "text_crc32"], "slot")
