"""Column functions on small hand-made rows, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.functions import (clean_email, hash_key, is_truthy, parse_bool, parse_timestamp,
                               price_band, split_list, title_case, try_date, try_id, try_number)
from stratum.plans.food_entities import ENTITIES, refine


def one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {type_}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_title_case_breaks_after_punctuation_but_not_apostrophe(spark):
    out = one(spark, [" sci-FI (the) o'neil ", "déjà ember", None], title_case)
    assert out == ["Sci-Fi (The) O'neil", "Déjà Ember", None]


def test_clean_email(spark):
    assert one(spark, [" A@B.com ", "a@b", None], clean_email) == ["a@b.com", None, None]


def test_numbers_round_half_away_from_zero(spark):
    out = one(spark, ["99.5", "-2.5", " 12 ", "abc"], lambda c: try_number(c, 38, 0))
    assert out == [Decimal(100), Decimal(-3), Decimal(12), None]
    assert one(spark, ["12.5", " 7 ", "x", "12.4999999", "9" * 20], try_id) == [13, 7, None, 12, None]


def test_parse_bool_is_three_valued(spark):
    assert one(spark, [" TRUE ", "false", "1", None], parse_bool) == [True, False, None, None]


def test_truthy_flags(spark):
    assert one(spark, ["Y", " yes", "1", " TRUE", "N", None], is_truthy) == [
        True, True, True, True, False, False]


def test_dates_reject_impossible_days(spark):
    out = one(spark, ["2001-02-30", "12/05/1990", "2024-01-05"],
              lambda c: try_date(c, ("yyyy-MM-dd", "MM/dd/yyyy")))
    assert out == [None, dt.date(1990, 12, 5), dt.date(2024, 1, 5)]


def test_nine_digit_fractions_truncate_to_micros(spark):
    out = one(spark, ["2022-12-31 12:58:17.460164743", "2022-10-20 00:00:00", "bad"],
              lambda c: parse_timestamp(c, "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))
    assert out == [dt.datetime(2022, 12, 31, 12, 58, 17, 460164), dt.datetime(2022, 10, 20), None]


def test_split_on_literal_pipe_keeps_empty_pieces(spark):
    out = one(spark, ["A|B", "(no genres listed)", "A||B"], lambda c: split_list(c, "|"))
    assert out == [["A", "B"], ["(no genres listed)"], ["A", "", "B"]]


def test_hash_keys_separate_boundaries_and_nulls(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(hash_key(["x", "y"])).collect()]
    assert len(set(keys)) == 4


def test_price_bands(spark):
    out = one(spark, [99.4, 99.5, 199.5, None], lambda c: price_band(F.round(c, 0)), "double")
    assert out == ["low", "medium", "high", "high"]


def test_location_rules(spark):
    raw = spark.createDataFrame(
        [("1", "New Delhi", "Delhi", "1", "Active", "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         ("2", "Pune", "Atlantis", "2", "Active", "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         ("3", " Mumbai ", " Maharashtra ", "3", "Active", "2024-01-01 00:00:00",
          "2024-01-01 00:00:00")],
        ",".join(f"{c} string" for c in ENTITIES["location"].columns))
    raw = raw.withColumn("_src_file", F.lit("initial/x.csv")).withColumn(
        "_src_file_ts", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")).withColumn(
        "_ingested_at", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    out = {r["location_id"]: r for r in refine(raw, ENTITIES["location"]).collect()}
    assert (out[1].state, out[1].state_iso, out[1].is_union_territory,
            out[1].is_state_capital_city, out[1].market_tier) == (
        "New Delhi", "DL", True, True, "TIER_3_OR_BELOW")
    assert (out[2].state_iso, out[2].is_union_territory, out[2].is_state_capital_city,
            out[2].market_tier) == ("UN", False, False, "TIER_1")
    assert (out[3].state_iso, out[3].is_state_capital_city, out[3].market_tier) == (
        "MH", True, "TIER_1")
