"""Spark jobs against DuckDB statements of what they return, on the sf0.01 tables."""

import glob
import math
import os

import duckdb
import pytest

from stratum.plans import food, hotel, movies


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(values):
    out = []
    for v in values:
        if isinstance(v, float):
            out.append(round(v, 6) if not math.isnan(v) else "nan")
        elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            out.append(v.replace(tzinfo=None))
        else:
            out.append(v)
    return tuple(out)


def same(spark_df, duck):
    def key(t):
        return [(v is None, str(v)) for v in t]
    a = sorted((norm(r) for r in spark_df.collect()), key=key)
    b = sorted((norm(r) for r in duck), key=key)
    return a == b


CASES = [
    ("hotel_by_status", hotel.status_count_report, hotel.BOOKINGS_PER_STATUS_SQL),
    ("hotel_by_room_type", hotel.room_type_report, hotel.BOOKINGS_PER_ROOM_TYPE_SQL),
    ("hotel_kpis", hotel.kpi_report, hotel.BOOKING_KPIS_SQL),
    ("hotel_daily", hotel.daily_report, hotel.DAILY_BOOKINGS_SQL),
    ("hotel_status_values", hotel.status_report, hotel.RAW_STATUS_VALUES_SQL),
    ("hotel_audit", hotel.audit_report, hotel.AUDIT_COUNTS_SQL),
    ("movies_user_engagement", movies.user_engagement_report, movies.MOST_ACTIVE_USERS_SQL),
    ("movies_rating_orphans", movies.rating_orphans_report, movies.ORPHAN_RATINGS_SQL),
    ("movies_genre_pairs", movies.genre_pairs_report, movies.GENRE_PAIRS_SQL),
    ("movies_genre_ratings", movies.genre_ratings_report, movies.GENRE_RATINGS_SQL),
    ("food_date_spine", food.date_spine_table, food.CALENDAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, sf01, name, job, sql):
    assert same(job(spark, sf01), duck_rows(sf01, sql))


def test_staged_ratings(spark, sf01):
    assert same(movies.staging_report(spark, sf01), duck_rows(sf01, movies.STAGED_RATINGS_SQL))


def test_food_yearly_kpis_end_to_end(spark, sf01):
    assert same(food.yearly_kpis(spark, sf01), duck_rows(sf01, food.YEARLY_KPIS_SQL))
