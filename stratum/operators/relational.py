"""Relational building blocks: projections, lookups, joins, KPIs, top-k.

Where Spark has the operation in one call it is used directly; these helpers
only add the rules the reports depend on (null order, tie-breaks, gaps).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import safe_ratio

# Bits that tell which keys a table may hold. All tasks get them, however many keys there are.
KEY_BITS = 1 << 24


def project(df: DataFrame, columns) -> DataFrame:
    """Select columns given as a list of names or as a ``{new: old-or-Column}`` mapping."""
    if isinstance(columns, dict):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k)
                           for k, v in columns.items()])
    return df.select(*columns)


def filter_by_flag(df: DataFrame, flag, column: str = "nights_booked") -> DataFrame:
    """Flag 1 keeps rows with ``column > 1``; any other flag keeps ``column = 1``."""
    return df.where(F.col(column) > 1) if flag == 1 else df.where(F.col(column) == 1)


def lookup(df: DataFrame, mapping: DataFrame, left_on: Column, key: str, value: str,
           out: str, default=None) -> DataFrame:
    """Left join to a small code list (broadcast) with a fallback value."""
    m = F.broadcast(mapping.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_val")))
    joined = df.join(m, left_on == F.col("_lk_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lk_val"), F.lit(default))).drop(
        "_lk_key", "_lk_val")


def wide_join(base: DataFrame, specs) -> DataFrame:
    """Left-join a list of ``(table, on, columns)`` onto ``base`` in order.

    ``on`` is a list of shared key names or a function of the joined-so-far
    frame and the table returning a join condition; ``columns`` maps output
    names to the table's columns.
    """
    def step(acc, spec):
        table, on, columns = spec
        picked = table.select(*[F.col(src).alias(dst) for dst, src in columns.items()],
                              *([k for k in on if k not in columns] if isinstance(on, list) else []))
        if isinstance(on, list):
            return acc.join(picked, on, "left")
        return acc.join(picked, on(acc, picked), "left")
    return reduce(step, specs, base)


def join_current(df: DataFrame, dim: DataFrame, on, how: str = "inner", extra=None,
                 current: str = "is_current_row") -> DataFrame:
    """Join only the open version of a type-2 dimension, with an optional extra predicate."""
    d = dim.where(F.col(current))
    if extra is not None:
        d = d.where(extra)
    return df.join(d, on, how)


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference has no parent (anti-join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return (child.where(F.col(child_col).isNotNull())
            .join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti"))


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the one column of ``keys``, and the others.

    Each key sets a bit by its hash, so the others surely have no match. Only the
    first part needs a join with ``keys``, which spares a shuffle of wide rows
    where few match. The more keys, the more rows without a match are in it.
    """
    def word_and_bit(column):
        spot = F.pmod(F.xxhash64(column), F.lit(KEY_BITS))
        return F.shiftright(spot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))

    word, bit = word_and_bit(keys.columns[0])
    bits = keys.select(word.alias("_word"), bit.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    word, bit = word_and_bit(key)
    marked = rows.join(F.broadcast(bits), word == bits["_word"], "left")
    found = F.coalesce(bits["_bits"].bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(found).select(rows["*"]), marked.where(~found).select(rows["*"])


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union by column name."""
    return a.unionByName(b).distinct()


def period_delta(df: DataFrame, period: str, measures, prefix: str = "delta_") -> DataFrame:
    """Each measure minus its value in period - 1; null when that period has no row.
    A self-join on ``period - 1`` never bridges a gap the way ``lag`` would."""
    prev = df.select((F.col(period) + 1).alias(period),
                     *[F.col(m).alias(f"_prev_{m}") for m in measures])
    joined = df.join(prev, period, "left")
    deltas = [(F.col(m) - F.col(f"_prev_{m}")).cast(df.schema[m].dataType).alias(prefix + m)
              for m in measures]
    return joined.select(*df.columns, *deltas)


def top_k(df: DataFrame, order, k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in a total ``order``, optionally numbered 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of k rows per partition, never a full sort."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # At most k rows remain, so numbering them in one window is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_kpis(fact: DataFrame, grain, amount: str = "line_subtotal",
                 order_id: str = "order_id") -> DataFrame:
    """Five revenue measures per ``grain``: total revenue, distinct orders,
    revenue per order and per line (rounded half up to 2 places, null for a
    zero divisor) and the largest line."""
    return _measures(revenue_parts(fact, grain, amount, order_id), grain)


def revenue_parts(fact: DataFrame, grain, amount: str = "line_subtotal", order_id: str = "order_id") -> DataFrame:
    """What the revenue measures of a ``grain`` are made of."""
    return fact.groupBy(*grain).agg(
        F.sum(amount).alias("total_revenue"),
        F.count_distinct(order_id).alias("total_orders"),
        F.count(F.lit(1)).alias("_lines"),
        F.max(amount).alias("max_order_value"),
    )


def roll_up_revenue(parts: DataFrame, grain) -> DataFrame:
    """The revenue measures of a coarser ``grain`` from stored parts. No order may
    have lines in two of the parts."""
    sums = [F.sum(c).alias(c) for c in ("total_revenue", "total_orders", "_lines")]
    return _measures(parts.groupBy(*grain).agg(*sums, F.max("max_order_value").alias("max_order_value")), grain)


def _measures(agg: DataFrame, grain) -> DataFrame:
    money = "decimal(38,2)"
    return agg.select(
        *grain,
        F.col("total_revenue").cast(money).alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        safe_ratio("total_revenue", "total_orders", 2).cast(money).alias("avg_revenue_per_order"),
        safe_ratio("total_revenue", "_lines", 2).cast(money).alias("avg_revenue_per_item"),
        F.col("max_order_value").cast("decimal(14,2)").alias("max_order_value"),
    )
