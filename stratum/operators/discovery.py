"""Keys and references of tables, found from their rows alone."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.quality import quality_report
from stratum.sources.tables import materialize

# Rows of each table in which sets of columns are first searched for repeated values.
# A repetition found there rules a set out.
FIRST_ROWS = 20_000
# What is left is searched in one part of all combinations, chosen by their hash, and only
# then in all of them. The parts hold whole groups of equal rows, so near-keys drop out.
KEY_PARTS = 64
# References are first tried on one part of all values. A column that already misses too
# many there can't reach its share.
VALUE_PARTS = 8


def find_keys(tables: dict[str, DataFrame], largest: int = 3) -> dict[str, list[tuple[str, ...]]]:
    """The smallest sets of up to ``largest`` columns whose values are never null and never repeat.

    Sets are tried by size, over all tables at once. One that contains a key is no
    smallest key. Tables without rows have no keys.
    """
    return _smallest_keys(tables, _filled(tables), largest)


def _smallest_keys(tables: dict[str, DataFrame], filled: dict[str, tuple[int, dict[str, int]]],
                   largest: int) -> dict[str, list[tuple[str, ...]]]:
    columns = {name: [c for c, n in counts.items() if n == size] for name, (size, counts) in filled.items()}
    keys: dict[str, list[tuple[str, ...]]] = {name: [] for name in columns}
    first = {name: materialize(tables[name].select(*cols).limit(FIRST_ROWS), "first-rows")
             for name, cols in columns.items() if cols}
    longer = {name: tables[name] for name in first if filled[name][0] > FIRST_ROWS}
    for size in range(1, largest + 1):
        left = [(name, group) for name, cols in columns.items() for group in combinations(cols, size)
                if not any(set(key) <= set(group) for key in keys[name])]
        for searched, parts in ((first, 1), (longer, KEY_PARTS), (longer, 1)):
            repeated = _repeated(searched, [x for x in left if x[0] in searched], parts)
            left = [x for x in left if x not in repeated]
        for name, group in left:
            keys[name].append(group)
    return keys


def _filled(tables: dict[str, DataFrame]) -> dict[str, tuple[int, dict[str, int]]]:
    """Number of rows, and of values that are not null by column, of tables that have rows."""
    counts = quality_report([df.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.count(F.col(c)) for c in df.columns])
                                    .alias("filled")).select(F.lit(name).alias("name"), "n", "filled")
                             for name, df in tables.items()]).collect()
    return {r["name"]: (r.n, dict(zip(tables[r["name"]].columns, r.filled))) for r in counts if r.n}


def _digest(i: int, *values: Column | str) -> Column:
    """128 bits of hash of the values, with the number ``i``."""
    return F.struct(F.lit(i).alias("i"), F.xxhash64(*values).alias("a"),
                    F.xxhash64(F.lit("second"), *values).alias("b"))


def _part(parts: int) -> Column:
    return F.pmod("a", F.lit(parts)) == 0


def _repeated(tables: dict[str, DataFrame], groups: list, parts: int) -> set:
    """Those of the (table, columns), all of one size, that hold a combination twice in one of ``parts`` parts."""
    digests = []
    for name, df in tables.items():
        mine = [(i, group) for i, (table, group) in enumerate(groups) if table == name]
        if mine:
            # Columns are hashed once. A set is a row of their places, so that hundreds of
            # sets need no more code than one.
            columns = sorted({c for _, group in mine for c in group})
            longest = max(len(group) for _, group in mine)
            sets = F.array(*[F.struct(F.lit(i).alias("i"), *[F.lit(columns.index(group[k])).alias(f"c{k}")
                                                             for k in range(longest)]) for i, group in mine])
            hashed = df.select(F.array(*[F.xxhash64(c) for c in columns]).alias("a"),
                               F.array(*[F.xxhash64(F.lit("second"), c) for c in columns]).alias("b"))
            digests.append(hashed.select("a", "b", F.explode(sets).alias("_s")).select(
                "_s.i", *[F.xxhash64(*[F.col(h)[F.col(f"_s.c{k}")] for k in range(longest)]).alias(h) for h in "ab"])
                .where(_part(parts)))
    if not digests:
        return set()
    twice = quality_report(digests).groupBy("i", "a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return {groups[r.i] for r in twice.select("i").distinct().collect()}


def find_references(tables: dict[str, DataFrame], keys: dict[str, list[tuple[str, ...]]],
                    share: float = 0.95) -> DataFrame:
    """Columns of which at least ``share`` of the non-null values occur in another table's key.

    Only keys of one column and equal type are looked at.
    """
    return _references(tables, _filled(tables), keys, share)


def _references(tables: dict[str, DataFrame], filled: dict[str, tuple[int, dict[str, int]]],
                keys: dict[str, list[tuple[str, ...]]], share: float) -> DataFrame:
    types = {(name, c): t for name, df in tables.items() for c, t in df.dtypes}
    totals = {(name, c): n for name, (_, counts) in filled.items() for c, n in counts.items() if n}
    single = [(name, key[0]) for name in keys for key in keys[name] if len(key) == 1]
    pairs = [(c, key) for c in totals for key in single if c[0] != key[0] and types[c] == types[key]]
    met = _matches(tables, types, pairs, VALUE_PARTS)
    pairs = [(c, key) for c, key in pairs if met[c, None] - met[c, key] <= (1 - share) * totals[c] + 1]
    met = _matches(tables, types, pairs, 1)
    rows = [(*c, *key, met[c, key] / totals[c]) for c, key in pairs if met[c, key] / totals[c] >= share]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "hub string, column_names string, parent_hub string, parent_column string, matched_share double")


def _matches(tables: dict[str, DataFrame], types: dict, pairs: list, parts: int) -> dict[tuple, int]:
    """In one of ``parts`` parts of all values: how many of each column's occur in each key,
    and how many it holds, under the key None.

    Columns are first counted by value, so a frequent value is one row for each column
    when it meets the keys.
    """
    if not pairs:
        return {}
    columns, parents = list(dict.fromkeys(c for c, _ in pairs)), list(dict.fromkeys(key for _, key in pairs))

    def values(wanted: list) -> DataFrame:
        digests = []
        for name, df in tables.items():
            mine = [F.when(F.col(c).isNotNull(), _digest(i, F.lit(types[table, c]), c))
                    for i, (table, c) in enumerate(wanted) if table == name]
            if mine:
                digests.append(df.select(F.explode(F.array(*mine)).alias("_d")).select("_d.*").where(_part(parts)))
        return quality_report(digests)

    counted = values(columns).groupBy("i", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    found = counted.join(values(parents).withColumnRenamed("i", "parent"), ["a", "b"]).select("i", "parent", "n")
    found = found.unionByName(counted.select("i", F.lit(None).cast("int").alias("parent"), "n"))
    sums = found.groupBy("i", "parent").agg(F.sum("n").alias("n")).collect()
    return defaultdict(int, {(columns[r.i], None if r.parent is None else parents[r.parent]): r.n for r in sums})


def describe_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each key and each reference between the tables."""
    spark = next(iter(tables.values())).sparkSession
    filled = _filled(tables)
    keys = _smallest_keys(tables, filled, 3)
    rows = [("key", name, ",".join(key), None, None, 1.0) for name in keys for key in keys[name]]
    found = spark.createDataFrame(rows, "kind string, hub string, column_names string, parent_hub string, "
                                        "parent_column string, matched_share double")
    return found.unionByName(_references(tables, filled, keys, 0.95).withColumn("kind", F.lit("reference")))
