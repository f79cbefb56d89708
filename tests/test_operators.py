"""Merge, history, relational and quality operators on small hand-made tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.operators.governance import mask_columns, tag_columns
from stratum.operators.history import date_spine, restore_before, scd2_apply, snapshot, \
    snapshot_hard_deletes
from stratum.operators.merge import (ORDER, append_new, apply_changes, assign_sequence,
                                     delete_where, table_changes, upsert, upsert_partial)
from stratum.operators.quality import check_relationship, check_unique
from stratum.operators.relational import period_delta, revenue_kpis, split_by_keys
from tests.conftest import rows

def T(d):
    return dt.datetime(2024, 1, d)


def test_upsert_latest_wins_and_keeps_update_to_null(spark):
    tgt = spark.createDataFrame([(1, "a", (T(1),))], f"k int, v string, {ORDER} struct<t:timestamp_ntz>")
    src = spark.createDataFrame([(1, "b", (T(2),)), (1, None, (T(3),)), (2, "c", (T(2),)),
                                 (None, "z", (T(9),))],
                                f"k int, v string, {ORDER} struct<t:timestamp_ntz>")
    out = rows(upsert(tgt, src, ["k"]), ["k", "v"])
    assert out == [(1, None), (2, "c")]


def test_upsert_partial_changes_only_listed_columns(spark):
    schema = f"k int, customer string, status string, {ORDER} struct<t:timestamp_ntz>"
    src = spark.createDataFrame([(1, "c1", "Placed", (T(1),)), (1, "c2", "Delivered", (T(2),))],
                                schema)
    out = upsert_partial(None, src, ["k"], ["status"])
    assert rows(out, ["k", "customer", "status"]) == [(1, "c1", "Delivered")]
    again = upsert_partial(out, spark.createDataFrame([(1, "c3", "Refunded", (T(3),))], schema),
                           ["k"], ["status"])
    assert rows(again, ["k", "customer", "status"]) == [(1, "c1", "Refunded")]


def test_apply_changes_update_pair_and_delete(spark):
    ch = spark.createDataFrame(
        [(1, "a", "INSERT", 1), (1, "a", "DELETE", 2), (1, "b", "INSERT", 2), (2, "x", "INSERT", 1),
         (2, "x", "DELETE", 3)], "k int, v string, _action string, seq int")
    out = apply_changes(None, ch, ["k"], ["seq"], ["k", "v"])
    assert rows(out) == [(1, "b")]


def test_restore_before_keeps_rows_deleted_later(spark):
    ch = spark.createDataFrame([(1, "a", "INSERT", 1), (1, "a", "DELETE", 2)],
                               "k int, v string, _action string, seq int")
    assert rows(restore_before(ch, ["k"], ["seq"], F.col("seq") < 2, ["k", "v"])) == [(1, "a")]


def test_delete_where_keeps_null_condition(spark):
    df = spark.createDataFrame([(1, 50), (2, None), (3, 500)], "k int, amount int")
    assert rows(delete_where(df, F.col("amount") < 100)) == [(2, None), (3, 500)]


def test_append_new_strictly_after_mark(spark):
    tgt = spark.createDataFrame([(10,)], "ts int")
    src = spark.createDataFrame([(9,), (10,), (11,)], "ts int")
    assert rows(append_new(tgt, src, "ts")) == [(11,)]
    assert rows(append_new(None, src, "ts")) == [(9,), (10,), (11,)]


def test_table_changes_round_trip(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "k int, v string")
    ch = table_changes(before, after, ["k"])
    got = rows(ch, ["k", "v", "_action", "_is_update"])
    assert got == [(2, "B", "INSERT", True), (2, "b", "DELETE", True), (4, "d", "INSERT", False)]
    seq = ch.withColumn("seq", F.when(F.col("_action") == "DELETE", 0).otherwise(1))
    base = before.withColumn("_action", F.lit("INSERT")).withColumn("seq", F.lit(-1))
    applied = apply_changes(None, base.unionByName(seq.select(*base.columns)), ["k"], ["seq"],
                            ["k", "v"])
    assert rows(applied) == rows(after)


def test_scd2_a_b_a_then_replay(spark):
    def batch(v, d):
        return spark.createDataFrame([(1, v, T(d))], "k int, v string, ts timestamp_ntz")
    dim = None
    for v, d in [("A", 1), ("B", 2), ("A", 3)]:
        dim = scd2_apply(dim, batch(v, d), ["k"], ["v"], "ts", "hk")
    replay = scd2_apply(dim, batch("A", 3), ["k"], ["v"], "ts", "hk")
    again = scd2_apply(replay, batch("A", 4), ["k"], ["v"], "ts", "hk")
    got = sorted(again.collect(), key=lambda r: r.eff_start_ts)
    assert [r.v for r in got] == ["A", "B", "A"]
    assert [r.is_current_row for r in got] == [False, False, True]
    assert got[0].eff_end_ts == got[1].eff_start_ts and got[2].eff_end_ts is None
    assert len({r.hk for r in got}) == 3


def test_scd2_many_batches_at_once_equals_one_by_one(spark):
    data = [(1, "A", T(1)), (1, "A", T(2)), (1, "B", T(3)), (2, None, T(2)), (2, None, T(4)),
            (1, "A", T(5))]
    df = spark.createDataFrame(data, "k int, v string, ts timestamp_ntz")
    bulk = scd2_apply(None, df, ["k"], ["v"], "ts", "hk")
    step = None
    for d in sorted({r[2] for r in data}):
        step = scd2_apply(step, df.where(F.col("ts") == F.lit(d)), ["k"], ["v"], "ts", "hk")
    assert rows(bulk) == rows(step)


def test_snapshot_needs_updated_at_to_advance(spark):
    s1 = spark.createDataFrame([(1, "a", T(1))], "k int, v string, u timestamp_ntz")
    h = snapshot(None, s1, ["k"], "u")
    s2 = spark.createDataFrame([(1, "b", T(1))], "k int, v string, u timestamp_ntz")
    assert snapshot(h, s2, ["k"], "u").count() == 1
    s3 = spark.createDataFrame([(1, "c", T(2))], "k int, v string, u timestamp_ntz")
    assert snapshot(h, s3, ["k"], "u").count() == 2


def test_snapshot_hard_delete_closes_and_reopens(spark):
    s1 = spark.createDataFrame([(1, "a", T(1)), (2, "x", T(1))], "k int, v string, u timestamp_ntz")
    h = snapshot_hard_deletes(None, s1, ["k"], "u", T(5))
    gone = spark.createDataFrame([(2, "x", T(1))], "k int, v string, u timestamp_ntz")
    h2 = snapshot_hard_deletes(h, gone, ["k"], "u", T(5))
    closed = h2.where("k = 1").collect()[0]
    assert closed.snap_valid_to == T(5)
    back = spark.createDataFrame([(1, "a", T(6)), (2, "x", T(1))], "k int, v string, u timestamp_ntz")
    h3 = snapshot_hard_deletes(h2, back, ["k"], "u", T(7))
    versions = sorted(h3.where("k = 1").collect(), key=lambda r: r.snap_valid_from)
    assert len(versions) == 2 and versions[1].snap_valid_from >= closed.snap_valid_to


def test_date_spine_without_orders_goes_back_five_years(spark):
    empty = spark.createDataFrame([], "d date")
    cal = date_spine(empty, "d", dt.date(2024, 3, 1))
    assert cal.count() == 1828
    first = cal.orderBy("calendar_date").first()
    assert first.calendar_date == dt.date(2019, 3, 1)
    sunday = cal.where(F.col("calendar_date") == dt.date(2024, 2, 25)).first()
    assert (sunday.day_of_week, sunday.weekday_name) == (0, "Sun")


def test_revenue_kpis(spark):
    f = spark.createDataFrame([(1, Decimal("10.00")), (1, Decimal("30.00")), (2, Decimal("20.00"))],
                              "order_id int, line_subtotal decimal(14,2)")
    r = revenue_kpis(f.withColumn("g", F.lit(1)), ["g"]).first()
    assert (r.total_revenue, r.total_orders, r.avg_revenue_per_order, r.avg_revenue_per_item,
            r.max_order_value) == (Decimal("60.00"), 2, Decimal("30.00"), Decimal("20.00"),
                                   Decimal("30.00"))


def test_period_delta_does_not_bridge_gaps(spark):
    y = spark.createDataFrame([(2020, 1), (2021, 3), (2023, 10)], "year int, m bigint")
    out = {r.year: r.delta_m for r in period_delta(y, "year", ["m"]).collect()}
    assert out == {2020: None, 2021: 2, 2023: None}


def test_assign_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = assign_sequence(df, [F.col("k")], "sk", start=5, partitions=4)
    got = sorted((r.k, r.sk) for r in out.collect())
    assert [sk for _, sk in got] == list(range(6, 1006))


def test_quality_checks_ignore_null_keys(spark):
    child = spark.createDataFrame([(1, None), (2, 7), (3, 9)], "id int, ref int")
    parent = spark.createDataFrame([(7,), (None,)], "pid int")
    assert rows(check_relationship(child, "ref", parent, "pid")) == [(3, 9)]
    dup = spark.createDataFrame([(None,), (None,), (1,), (1,), (2,)], "k int")
    assert rows(check_unique(dup, "k")) == [(1, 2)]


def test_masking_replaces_nulls_and_tags_travel(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("b", "123")], "name string, phone string")
    masked = mask_columns(tag_columns(df, {"phone": "PII"}), {"phone": "phone"})
    assert [r.phone for r in masked.collect()] == ["[phone redacted]"] * 2
    tagged = tag_columns(df, {"phone": "PII"})
    tagged.write.parquet(str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).schema["phone"].metadata["sensitivity"] == "PII"


def test_split_by_keys_leaves_few_rows_to_join(spark):
    """Null keys match too, and columns keep their values whatever they are called."""
    table = spark.range(20000).select(F.expr("nullif(id, 7)").alias("k"), F.lit("x").alias("_word"), F.lit("y").alias("_bits"))
    keys = spark.createDataFrame([(i * 100,) for i in range(100)] + [(None,)], "id bigint")
    doubtful, others = split_by_keys(table, keys, "k")
    assert {r.id for r in keys.collect()} <= {r.k for r in doubtful.collect()}
    assert doubtful.count() < 150 and doubtful.count() + others.count() == 20000
    assert others.select("_word", "_bits").distinct().collect() == [("x", "y")]
