"""Laws of the food flows on the small tables: incremental runs equal one
batch run, streams equal batch merges, change sets replay to the new state."""

import os

from pyspark.sql import functions as F

from stratum.operators.merge import apply_changes
from stratum.operators.merge import table_changes
from stratum.plans import food, food_refresh
from stratum.plans.food_entities import ENTITIES
from stratum.plans.food_refresh import FoodRefresh
from stratum.session import work_path
from tests.conftest import rows


def test_incremental_refresh_equals_batch(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    job = FoodRefresh(spark, root, work_path(spark, "refresh-test"))
    assert job.run(1)
    assert job.run(4)
    while job.run(None):
        pass
    assert not job.run(None)
    assert rows(job.result()) == rows(food.yearly_kpis(spark, root))
    fact_cols = list(food.FACT_COLUMNS)
    assert rows(job.table("fact"), fact_cols) == rows(food.order_fact(spark, root), fact_cols)
    hub = ENTITIES["orders"].hub_columns
    assert rows(job.table("hub_orders"), hub) == rows(food.order_header(spark, root), hub)
    seq = job.table("seq_restaurant")
    assert rows(seq) == rows(food.restaurant_sequence(spark, root))
    for name in ("customer", "address"):
        e = ENTITIES[name]
        cur = job.table(f"dim_{name}").where("is_current_row")
        cols = [*e.keys, *e.tracked]
        assert rows(cur, cols) == rows(food.hub_table(spark, root, name), cols)


def test_refresh_writes_only_what_changed(spark, data_root, tmp_path):
    """A made-up late correction of one order line touches one month of the fact."""
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "landing")
    for e in ENTITIES.values():
        spark.read.parquet(f"{source}/{e.table}.parquet").write.parquet(f"{root}/{e.table}.parquet")
    job = FoodRefresh(spark, root, str(tmp_path / "state"))
    assert job.run()
    before, first = job.committed()[1], job.restatements().collect()
    line = food.delivered(job.table("fact")).orderBy("order_line_id").first()
    landed = spark.read.parquet(f"{source}/food_order_lines.parquet")
    landed.where(F.trim("orderitemid").cast("long") == line.order_line_id).limit(1).withColumns({
        "subtotal": F.lit("9999.00"), "modifieddate": F.lit("2030-01-01 00:00:00"),
        "_src_file_ts": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")}).write.mode("append").parquet(
        f"{root}/food_order_lines.parquet")
    assert job.run() and not job.run()
    after = job.committed()[1]
    month = f"{line.order_date:%Y-%m}"
    assert {t for t in after if after[t] != before.get(t)} == {
        "hub_order_lines", "kpi_parts", f"fact/order_month={month}"}
    assert rows(food_refresh.monthly(job.table("kpi_parts"))) == rows(food.monthly_kpis(spark, root))
    assert rows(food_refresh.daily(job.table("kpi_parts"))) == rows(food.daily_kpis(spark, root))
    (change,) = [r for r in job.restatements().collect() if r not in first]
    (reported,) = [r for r in first if (r.year, r.month) == (change.year, change.month)]
    assert f"{change.year}-{change.month:02}" == month and change.old_revenue == reported.new_revenue
    assert change.new_revenue - change.old_revenue == 9999 - line.line_subtotal
    assert change.new_orders == change.old_orders == reported.new_orders


def test_hub_changes_replay_to_after(spark, sf01):
    e = ENTITIES["restaurant"]
    before = food.hub_output(food.hub_state(spark, sf01, e,
                                            F.col("_src_file").startswith("initial/")), e)
    after = food.hub_output(food.hub_state(spark, sf01, e), e)
    ch = table_changes(before, after, ["restaurant_id"])
    seq = ch.withColumn("seq", F.when(F.col("_action") == "DELETE", 0).otherwise(1))
    base = before.withColumn("_action", F.lit("INSERT")).withColumn("seq", F.lit(-1))
    applied = apply_changes(None, base.unionByName(seq.select(*base.columns)), ["restaurant_id"],
                            ["seq"], e.hub_columns)
    assert rows(applied) == rows(after)


def test_history_laws(spark, sf01):
    for name in ("restaurant", "address"):
        e = ENTITIES[name]
        dim = food.history_table(spark, sf01, name)
        key = e.keys[0]
        assert dim.where("is_current_row").groupBy(key).count().where("count > 1").count() == 0
        assert dim.groupBy(key).agg(F.sum(F.col("is_current_row").cast("int")).alias("c")) \
            .where("c != 1").count() == 0
        assert dim.select(e.hk).distinct().count() == dim.count()
        nxt = dim.alias("a").join(dim.alias("b"), (F.col(f"a.{key}") == F.col(f"b.{key}"))
                                  & (F.col("a.eff_end_ts") == F.col("b.eff_start_ts")))
        assert nxt.count() == dim.where("not is_current_row").count()


def test_restaurant_sequence_is_stable_across_runs(spark, sf01):
    once = food.restaurant_sequence(spark, sf01)
    part = once.where(F.col("restaurant_sk") <= 50)
    twice = food.restaurant_sequence(spark, sf01, existing=part)
    assert rows(once) == rows(twice)
