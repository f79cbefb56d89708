"""Analyses over small tables whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.operators.history import SNAP_FROM, SNAP_TO, snapshot
from stratum.plans import food_analyses, food_constraints, hotel, movies, sales
from tests.conftest import rows


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_delivery_times(spark):
    deliveries = spark.createDataFrame([
        (1, 7, "Delivered", "23 min", 1, at(1, 12, 30)),       # 30 minutes: late
        (2, 7, "Delivered", "45MINUTES", 1, at(1, 12, 30)),    # in time
        (3, 7, "Delivered", "soon", 1, at(1, 12, 30)),         # no estimate
        (4, 7, "Delivered", "20 mins", 2, at(1, 12, 30)),      # blank city
        (5, 7, "Delivered", "20 mins", None, None),            # unknown address, no time
        (6, 7, "delivered", "20 mins", 1, at(1, 12, 30))],     # another status
        "order_id long, rider_id long, delivery_status string, estimated_time string, address_id_fk long, "
        "delivered_at timestamp_ntz")
    orders = spark.createDataFrame([(i, at(1, 12)) for i in range(1, 7)], "order_id long, ordered_at timestamp_ntz")
    addresses = spark.createDataFrame([(1, " Pune "), (2, "  ")], "address_id long, city_name string")
    assert rows(food_analyses.delivery_times(deliveries, orders, addresses)) == [
        (7, "Pune", 3, 2, 34.0, 30.0, 1), (7, None, 2, 1, 20.0, 30.0, 1)]


def test_customer_retention(spark):
    orders = spark.createDataFrame([
        ("a", dt.datetime(2023, 12, 31, 23), "Delivered"), ("a", at(5), "Delivered"), ("a", at(6), "Delivered"),
        ("b", dt.datetime(2023, 12, 1), "Delivered"), ("b", at(7), "Cancelled"),
        ("c", at(1), "Delivered"), (None, at(1), "Delivered"), ("d", None, "Delivered")],
        "customer_uid_fk string, ordered_at timestamp_ntz, lifecycle_status string")
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert rows(food_analyses.customer_retention(orders)) == [
        (december, 0, 2, 2, 1.0), (december, 1, 1, 2, 0.5), (january, 0, 1, 1, 1.0)]


def test_price_audit_uses_the_version_in_force(spark):
    menu = spark.createDataFrame([(1, Decimal(100), at(2), at(5)), (1, Decimal(120), at(5), None)],
                                 "menu_id long, list_price_inr decimal(12,2), eff_start_ts timestamp_ntz, "
                                 "eff_end_ts timestamp_ntz")
    orders = spark.createDataFrame([(1, at(1), 9), (2, at(4), 9), (3, at(5), 9)],
                                   "order_id long, ordered_at timestamp_ntz, restaurant_id_fk long")
    lines = spark.createDataFrame([
        (1, 1, Decimal(1), Decimal(100)),       # before the first version
        (2, 1, Decimal(2), Decimal(110)),       # 10 above, twice
        (3, 1, Decimal(1), Decimal(110)),       # 10 below the new price
        (3, 1, None, Decimal(130)),             # above, but no quantity
        (3, 2, Decimal(1), Decimal(5)),         # not on the menu
        (8, 1, Decimal(1), Decimal(5))],        # no such order
        "order_id_fk long, menu_id_fk long, quantity decimal(12,2), unit_price decimal(12,2)")
    assert rows(food_analyses.price_audit(lines, orders, menu)) == [(9, 3, 2, 2, 1, Decimal("10.0000"))]


def test_dish_pairs_count_a_dish_once_per_order(spark):
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (4, 7), (4, None), (None, 5)],
                                  "order_id_fk long, menu_id_fk long")
    assert rows(food_analyses.dish_pairs(lines)) == [(5, 6, 2, 3, 2, 2 * 4 / 6)]


def test_address_changes(spark):
    def version(customer, address, start, end, city="Pune", primary="Y"):
        return (customer, address, city, primary, at(start), end and at(end))

    parts = [c for c in food_analyses.ADDRESS_PARTS if c != "city_name"]
    versions = spark.createDataFrame([
        version("a", 5, 1, None), version("a", 3, 2, 4), version("a", 3, 4, None, primary="N"),  # 5, 3, 5
        version("b", 1, 1, 3), version("b", 1, 3, 6, city="Agra"), version("b", 1, 6, 8, "Agra", "N"),
        version("b", 1, 8, None, "Agra"),                                # moves, loses it, has it again
        version("c", 8, 1, None), version("c", 9, 2, None),              # a higher id changes nothing
        version(None, 1, 1, 3)],
        "customer_uid_fk string, address_id long, city_name string, is_primary string, eff_start_ts timestamp_ntz, "
        "eff_end_ts timestamp_ntz").select("*", *[F.lit(None).cast("string").alias(c) for c in parts])
    assert rows(food_analyses.address_changes(versions)) == [
        ("a", at(2), 5, "Pune", 3, "Pune"), ("a", at(4), 3, "Pune", 5, "Pune"),
        ("b", at(3), 1, "Pune", 1, "Agra"), ("b", at(6), 1, "Agra", None, None),
        ("b", at(8), None, None, 1, "Agra")]


def test_occupancy(spark):
    first, second = dt.date(2024, 1, 30), dt.date(2024, 1, 31)
    stays = spark.createDataFrame([
        ("h", first, dt.date(2024, 2, 1), 2, 100.0, "Confirmed"), ("h", first, dt.date(2024, 2, 1), 2, 100.0, "Confirmed"),
        ("h", second, dt.date(2024, 2, 1), 1, None, " confirmed "), ("h", first, first, 9, 9.0, "Confirmed"),
        ("h", first, second, 9, 9.0, "Cancelled")],
        "hotel_id string, check_in_date date, check_out_date date, num_guests int, total_amount double, "
        "booking_status string")
    assert rows(hotel.occupancy(stays)) == [("h", first, 1, 2, 50.0), ("h", second, 2, 3, 50.0)]


def test_merged_films_follow_chains(spark):
    films = spark.createDataFrame([(i,) for i in range(1, 7)], "movieId long")
    links = spark.createDataFrame([(1, 10, None), (2, 10, 20), (3, None, 20), (4, 20, None), (9, 20, None)],
                                  "movie_id long, imdb_id long, tmdb_id long")
    ratings = spark.createDataFrame([(1, 4.0), (3, 1.0), (3, 1.0), (4, 5.0), (9, 1.0)], "movie_id long, rating double")
    assert rows(movies.merged_films(films, links, ratings)) == [
        (1, 1, 3, 3, 2.0), (2, 1, 3, 3, 2.0), (3, 1, 3, 3, 2.0), (4, 4, 1, 1, 5.0), (5, 5, 1, 0, None), (6, 6, 1, 0, None)]


def test_change_record_restores_every_state(spark):
    steps = [("INSERT", "x", "1"), ("INSERT", "x", "1"), ("DELETE", "x", None), ("DELETE", "x", None),
             ("INSERT", "y", None), ("INSERT", "x", "2"), ("DELETE", "y", None)]
    changes = spark.createDataFrame([(d, v, a, (at(1), i)) for i, (a, d, v) in enumerate(steps)], sales.CHANGE_SCHEMA)
    record = sales.change_record(changes)
    assert [tuple(r) for r in record.orderBy("event_id", "action").select(
        "event_id", "action", "is_update", "date_text", "sales_text").collect()] == [
        (0, "INSERT", False, "x", "1"), (1, "DELETE", True, "x", "1"), (1, "INSERT", True, "x", "1"),
        (2, "DELETE", False, "x", "1"), (4, "INSERT", False, "y", None), (5, "INSERT", False, "x", "2"),
        (6, "DELETE", False, "y", None)]
    table = {}
    for i, (action, date, value) in enumerate(steps):
        assert dict(map(tuple, sales.restore_from_record(record, F.col("event_id") < i).collect())) == table
        table.pop(date, None)
        if action == "INSERT":
            table[date] = value


def test_snapshot_keeps_one_version_per_key_and_time(spark):
    source = spark.createDataFrame([(1, "a", at(1))] * 50 + [(1, "b", at(2)), (2, "c", None)],
                                   "id long, name string, updated timestamp_ntz")
    once = snapshot(None, source, ["id"], "updated")
    assert rows(once, ["id", "name", SNAP_FROM, SNAP_TO]) == [(1, "b", at(2), None), (2, "c", None, None)]
    later = spark.createDataFrame([(1, "z", at(2)), (1, "d", at(3))], source.schema)
    twice = snapshot(once.where("id = 1"), later, ["id"], "updated")
    assert rows(twice, ["name", SNAP_FROM, SNAP_TO]) == [("b", at(2), at(3)), ("d", at(3), None)]


def test_violations_name_each_broken_limit(spark):
    hub = spark.createDataFrame([(1, "äöü", 5), (2, "äöüß", None), (3, None, 5)], "id long, name string, price int")
    checked = food_constraints.with_violations(hub, ["name", "price"], {"name": 3})
    found = checked.select("id", F.inline("violations"))
    assert rows(found) == [(2, "name", "too long"), (2, "price", "null"), (3, "name", "null")]


def test_clean_bookings(spark):
    """Amounts are rounded once, stays that end before they begin go, odd guest counts are set aside."""
    def booking(i, **values):
        row = dict.fromkeys(hotel.COLUMNS) | {"booking_id": str(i), "check_in_date": "2024-01-02",
                                              "check_out_date": " 01/03/2024 ", "num_guests": "2"} | values
        return tuple(row[c] for c in hotel.COLUMNS)
    raw = spark.createDataFrame([
        booking(1, total_amount="120.4999999", hotel_city=" new DELHI", booking_status="Confirmd"),
        booking(2, total_amount="-120.60", customer_email=" A@b.com", booking_status="Cancelled"),
        booking(3, total_amount="much", num_guests=None, check_out_date="2024-01-02"),
        booking(4, check_out_date="2024-01-01"), booking(5, check_in_date="2024-02-30"),
        booking(6, num_guests="two")], ", ".join(f"{c} string" for c in hotel.COLUMNS))
    silver, aside = hotel.clean(hotel.to_bronze(raw))
    assert rows(silver, ["booking_id", "hotel_city", "customer_email", "num_guests", "total_amount", "booking_status"]) == [
        ("1", "New Delhi", None, 2, 120.0, "Confirmed"), ("2", None, "a@b.com", 2, 121.0, "Cancelled"),
        ("3", None, None, None, None, None)]
    assert [(r.booking_id, r.raw_num_guests) for r in aside.collect()] == [("6", "two")]
