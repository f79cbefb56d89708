"""No input row is lost: old and late files, tables stored as folders, failed reads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratum.operators.history import snapshot_hard_deletes
from stratum.plans import movies
from stratum.plans.food_refresh import FoodRefresh
from stratum.session import work_path
from stratum.sources.tables import read_if_exists
from stratum.streaming.ingest import auto_ingest

from .conftest import rows


def test_old_files_are_still_ingested(spark, tmp_path):
    stage, out, checkpoint = tmp_path / "stage", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    stage.mkdir()
    for name, age in (("new", 0), ("old", 30 * 86400)):
        (stage / f"{name}.csv").write_text(f"a,b\n{name},1\n")
        then = os.stat(stage / f"{name}.csv").st_mtime - age
        os.utime(stage / f"{name}.csv", (then, then))
        auto_ingest(spark, str(stage), ["a", "b"], out, checkpoint)
    assert rows(spark.read.parquet(out), ["a"]) == [("new",), ("old",)]


def test_only_a_missing_path_is_an_empty_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception) as failure:
        read_if_exists(spark, str(tmp_path / "broken")).count()
    assert not isinstance(failure.value, AttributeError)


def test_late_food_files_count(spark, data_root, tmp_path):
    source, early = f"{data_root}/sf0.001", tmp_path / "early"
    names = [f for f in os.listdir(source) if f.startswith("food_")]
    times = spark.read.parquet(f"{source}/food_orders.parquet").select("_src_file_ts").distinct().collect()
    late = sorted(t[0] for t in times)[1]
    for name in names:
        table = spark.read.parquet(f"{source}/{name}")
        table.where(F.col("_src_file_ts") != F.lit(late)).write.parquet(str(early / name))
    job = FoodRefresh(spark, str(early), str(tmp_path / "state"))
    assert job.run()
    job.root = source
    assert job.run() and not job.run()
    whole = FoodRefresh(spark, source, str(tmp_path / "whole"))
    whole.run()
    assert rows(job.result()) == rows(whole.result())
    assert job.table("fact").count() == whole.table("fact").count()


def test_returning_keys_do_not_overlap(spark):
    schema, day = "k int, v string, updated_at timestamp_ntz", lambda n: dt.datetime(2024, 1, n)
    both = spark.createDataFrame([(1, "a", day(1)), (2, "b", day(1))], schema)
    history = snapshot_hard_deletes(None, both, ["k"], "updated_at", day(2))
    history = snapshot_hard_deletes(history, both.where("k = 2"), ["k"], "updated_at", day(5))
    history = snapshot_hard_deletes(history, both, ["k"], "updated_at", day(9))
    assert rows(history.where("k = 1"), ["snap_valid_from", "snap_valid_to"]) == [
        (day(1), day(5)), (day(5), None)]


def test_tag_history_by_hand(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    history = spark.createDataFrame([], movies.TAG_HISTORY)
    exports = [(10, [("a", 1), ("a", 2), ("b", 3)]), (12, [("b", 3)]), (14, [("a", 2), ("b", 13)]), (14, [("a", 2), ("b", 13)])]
    for at, tags in exports:
        export = spark.createDataFrame([(1, 7, t, day(s)) for t, s in tags],
                                       "user_id bigint, movie_id bigint, tag string, tag_timestamp timestamp_ntz")
        history = movies.apply_tag_export(history, export, day(at))
    assert rows(history, ["tag", "tag_timestamp", "seen_at", "valid_from", "valid_to"]) == [
        ("a", day(2), day(10), day(2), day(12)), ("a", day(2), day(14), day(12), None),
        ("b", day(3), day(10), day(3), day(13)), ("b", day(13), day(14), day(13), None)]


def test_tag_history_of_all_exports(spark, sf01):
    found = movies.tag_history(spark, sf01)
    newest = movies.stage_tags(spark.read.parquet(f"{sf01}/tags.parquet"))
    last = newest.agg(F.max("seen_at")).first()[0]
    keys = list(movies.TAG_KEY)
    assert rows(found.where("valid_to is null"), keys) == rows(newest.where(F.col("seen_at") == F.lit(last)).select(keys).distinct())
    assert found.where("valid_to < valid_from").count() == 0
