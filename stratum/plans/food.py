"""Food delivery warehouse: landing tables to hubs, type-2 dimensions, calendar,
order-line fact and revenue reports.

Every function takes the folder holding the landing tables (``root``) and
returns a DataFrame. Functions whose output is a stored layer (hubs,
dimensions, calendar, fact) write it to the shared work folder and return
the written table, so later reads start from files rather than lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import any_null, is_truthy, month_label, parse_timestamp
from stratum.operators.governance import mask_columns, tag_columns, tag_report
from stratum.operators.history import date_spine, scd2_apply
from stratum.operators.merge import (latest_per_key, table_changes, upsert, upsert_if_changed,
                                     upsert_partial, assign_sequence)
from stratum.operators.quality import check_relationship, check_unique, count_failures, quality_report
from stratum.operators.relational import orphans, period_delta, revenue_kpis, top_k
from stratum.plans.food_entities import DIMENSIONS, ENTITIES, Entity, clean_landing, refine
from stratum.session import configure
from stratum.sources.tables import materialize, read_source

AS_OF = dt.date(2025, 1, 1)
KPI_MEASURES = ("total_revenue", "total_orders", "avg_revenue_per_order",
                "avg_revenue_per_item", "max_order_value")
HUB_NAMES = {
    "location": "food_location_hub", "restaurant": "food_restaurant_hub",
    "customer": "food_customer_hub", "address": "food_address_hub", "menu": "food_menu_hub",
    "rider": "food_rider_hub", "delivery": "food_delivery_hub", "orders": "food_order_header",
    "order_lines": "food_order_line_hub",
}


# ---------------------------------------------------------------- hubs

def landing(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return read_source(configure(spark), root, entity.table)


def merge_hub(target: DataFrame | None, images: DataFrame, entity: Entity) -> DataFrame:
    """Merge refined images into a hub state (hidden order columns kept)."""
    rows = images.drop("_batch_ts")
    keys = list(entity.keys)
    if entity.merge == "partial":
        return upsert_partial(target, rows, keys, list(entity.update_cols))
    if entity.merge == "if_changed":
        compare = [c for c in entity.hub_columns if c not in keys]
        return upsert_if_changed(target, rows, keys, compare)
    return upsert(target, rows, keys)


def hub_state(spark: SparkSession, root: str, entity: Entity, where=None) -> DataFrame:
    """The hub after consuming every landing row (optionally only those matching ``where``)."""
    raw = landing(spark, root, entity)
    if where is not None:
        raw = raw.where(where)
    return merge_hub(None, refine(raw, entity), entity)


def hub_output(hub: DataFrame, entity: Entity) -> DataFrame:
    return tag_columns(hub.select(*entity.hub_columns), entity.hub_tags)


# Hubs that carry a sequence key numbered in order of first arrival.
SEQUENCED = {"location": "location_sk", "restaurant": "restaurant_sk"}


def sequence_keys(images: DataFrame, entity: Entity, name: str,
                  existing: DataFrame | None = None) -> DataFrame:
    """Sequence keys in order of first arrival (file time, load time, key); keys
    already numbered in ``existing`` keep their number and new keys continue
    after its maximum, so several runs give the same numbers as one."""
    keys = list(entity.keys)
    first = first_arrivals(images.where(F.col(keys[0]).isNotNull()), keys)
    start = F.lit(0)
    if existing is not None:
        first = first.join(existing.select(*keys), keys, "left_anti")
        start = F.coalesce(existing.agg(F.max(name)).scalar(), F.lit(0))
    numbered = assign_sequence(first, [F.col("_first.ts"), F.col("_first.ing"),
                                       *[F.col(k) for k in keys]], name, start)
    new = numbered.select(*keys, name)
    return new if existing is None else existing.select(*new.columns).unionByName(new)


def hub_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write the hub (with its sequence key where it has one) and return its columns."""
    entity = ENTITIES[name]
    out = hub_output(hub_state(spark, root, entity), entity)
    if name in SEQUENCED:
        images = refine(landing(spark, root, entity), entity)
        out = out.join(sequence_keys(images, entity, SEQUENCED[name]), list(entity.keys), "left")
    return materialize(out, HUB_NAMES[name]).select(*entity.hub_columns)


def location_hub(spark, root): return hub_table(spark, root, "location")
def restaurant_hub(spark, root): return hub_table(spark, root, "restaurant")
def customer_hub(spark, root): return hub_table(spark, root, "customer")
def address_hub(spark, root): return hub_table(spark, root, "address")
def menu_hub(spark, root): return hub_table(spark, root, "menu")
def rider_hub(spark, root): return hub_table(spark, root, "rider")
def delivery_hub(spark, root): return hub_table(spark, root, "delivery")
def order_header(spark, root): return hub_table(spark, root, "orders")
def order_line_hub(spark, root): return hub_table(spark, root, "order_lines")


# ---------------------------------------------------------------- history

def batch_images(images: DataFrame, entity: Entity) -> DataFrame:
    """The hub's state of each key after every batch in which it had rows.

    Later batches have later file times, so the best image inside a batch is
    the hub's value after that batch."""
    cols = [*entity.keys, *entity.tracked, "_batch_ts", "_order"]
    best = latest_per_key(images.select(*cols), [*entity.keys, "_batch_ts"], "_order")
    return best.drop("_order")


def apply_history(dim: DataFrame | None, images: DataFrame, entity: Entity) -> DataFrame:
    """Close and open versions for every batch in ``images``."""
    return scd2_apply(dim, batch_images(images, entity), list(entity.keys),
                      list(entity.tracked), "_batch_ts", entity.hk)


def history_state(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    images = refine(landing(spark, root, entity), entity)
    dim = apply_history(None, images, entity)
    return tag_columns(dim.select(*entity.history_columns), entity.hub_tags)


def history_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return materialize(history_state(spark, root, ENTITIES[name]), f"food_{name}_history")


def location_history(spark, root): return history_table(spark, root, "location")
def restaurant_history(spark, root): return history_table(spark, root, "restaurant")
def customer_history(spark, root): return history_table(spark, root, "customer")
def address_history(spark, root): return history_table(spark, root, "address")
def menu_history(spark, root): return history_table(spark, root, "menu")
def rider_history(spark, root): return history_table(spark, root, "rider")


# ---------------------------------------------------------------- calendar

def order_dates(orders_landing: DataFrame) -> DataFrame:
    ts = parse_timestamp(F.trim(F.col("orderdate")), "yyyy-MM-dd HH:mm:ss")
    return orders_landing.select(F.to_date(ts).alias("order_date"))


def calendar(orders_landing: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return date_spine(order_dates(clean_landing(orders_landing, ENTITIES["orders"])),
                      "order_date", as_of)


def date_spine_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return materialize(calendar(landing(spark, root, ENTITIES["orders"]), as_of),
                       "food_date_spine")


# ---------------------------------------------------------------- fact

FACT_COLUMNS = ("order_line_id", "order_id", "customer_id", "address_id", "restaurant_id",
                "location_id", "menu_id", "rider_id", "order_date", "quantity", "unit_price",
                "line_subtotal", "delivery_status", "estimated_time")


def latest_delivery(deliveries: DataFrame, **more: str) -> DataFrame:
    """Per order, the delivery row with the latest landing image
    (ties: lowest delivery id, then rider id). ``more`` names further columns."""
    columns = {"rider_id": "rider_id_fk", "delivery_status": "ship_status", "estimated_time": "eta_text", **more}
    rank = F.struct(F.col("_order"), -F.col("delivery_id"), -F.col("rider_id_fk"))
    chosen = F.max_by(F.struct(*[F.col(c).alias(name) for name, c in columns.items()]), rank)
    return (deliveries.groupBy(F.col("order_id_fk").alias("order_id")).agg(chosen.alias("_d"))
            .select("order_id", "_d.*"))


def primary_address(addresses: DataFrame) -> DataFrame:
    """Per customer, the lowest id among current addresses flagged primary."""
    return (addresses.where(is_truthy("is_primary"))
            .groupBy(F.col("customer_uid_fk").alias("customer_id"))
            .agg(F.min("address_id").alias("address_id")))


def build_fact(lines: DataFrame, orders: DataFrame, deliveries: DataFrame, dims: dict,
               dates: DataFrame) -> DataFrame:
    """Resolve every order line to its customer, primary address, restaurant,
    location, menu item, rider and calendar date; lines missing any are left out.

    ``dims`` maps dimension names to their current rows. Lines, orders and the
    chosen delivery all join on the order id, so they share one shuffle; the
    dimension key sets are far smaller and Spark broadcasts them when their
    estimated size is under its broadcast threshold. The calendar is bounded
    by its date range and is always broadcast.
    """
    ln = lines.select("order_line_id", F.col("order_id_fk").alias("order_id"),
                      F.col("menu_id_fk").alias("menu_id"), "quantity", "unit_price",
                      "line_subtotal")
    od = orders.select("order_id", F.col("customer_uid_fk").alias("customer_id"),
                       F.col("restaurant_id_fk").alias("restaurant_id"),
                       F.to_date("ordered_at").alias("order_date"))
    f = ln.join(od, "order_id").join(latest_delivery(deliveries), "order_id")
    cust = dims["customer"].select("customer_id")
    addr = primary_address(dims["address"])
    rest = dims["restaurant"].select("restaurant_id", F.col("location_id_fk").alias("location_id"),
                                     *(["restaurant_hk"] if "restaurant_hk" in
                                       dims["restaurant"].columns else []))
    loc = dims["location"].select("location_id")
    menu = dims["menu"].select("menu_id")
    rider = dims["rider"].select("rider_id")
    cal = F.broadcast(dates.select(F.col("calendar_date").alias("order_date")))
    f = (f.join(cust, "customer_id").join(addr, "customer_id").join(rest, "restaurant_id")
         .join(loc, "location_id").join(menu, "menu_id").join(rider, "rider_id")
         .join(cal, "order_date"))
    extra = ["restaurant_hk"] if "restaurant_hk" in f.columns else []
    return f.select(*FACT_COLUMNS, *extra)


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current_row"))


class FoodModel:
    """The hubs, current dimension rows, calendar and fact over all landing rows.

    Built lazily and shared inside one plan. The current version of a
    dimension has exactly the hub's values (the hub keeps the latest image,
    which is also the image of the key's last batch), so the fact resolves
    against the hubs plus the restaurant version key.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = AS_OF):
        self.spark, self.root, self.as_of = configure(spark), root, as_of
        self._cache: dict[str, DataFrame] = {}

    def hub(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = hub_state(self.spark, self.root, ENTITIES[name])
        return self._cache[name]

    def images(self, name: str) -> DataFrame:
        return refine(landing(self.spark, self.root, ENTITIES[name]), ENTITIES[name])

    def narrow_hub(self, name: str, columns) -> DataFrame:
        """The hub restricted to its keys and ``columns``: the merge aggregates
        only what the caller reads, since Spark cannot prune fields inside an
        aggregate's struct."""
        entity = ENTITIES[name]
        keys = list(entity.keys)
        extra = ["_order"] + [c for c in columns if c not in keys]
        rows = self.images(name).select(*keys, *extra, "_batch_ts")
        if entity.merge == "partial":
            update = [c for c in entity.update_cols if c in columns]
            return upsert_partial(None, rows.drop("_batch_ts"), keys, update)
        return upsert(None, rows.drop("_batch_ts"), keys)

    def key_set(self, name: str) -> DataFrame:
        """Keys present in the hub: existence is all the fact needs from some dimensions."""
        keys = list(ENTITIES[name].keys)
        return self.images(name).select(*keys).where(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct()

    def delivery_images(self) -> DataFrame:
        """Images with a full key. The latest over an order's images is the latest of
        its hub rows, so an order's delivery can be chosen without the hub."""
        keys = ENTITIES["delivery"].keys
        return self.images("delivery").where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))

    def restaurant_versions(self) -> DataFrame:
        if "restaurant_dim" not in self._cache:
            self._cache["restaurant_dim"] = history_state(self.spark, self.root,
                                                          ENTITIES["restaurant"])
        return self._cache["restaurant_dim"]

    def dates(self) -> DataFrame:
        if "dates" not in self._cache:
            self._cache["dates"] = calendar(landing(self.spark, self.root, ENTITIES["orders"]),
                                            self.as_of)
        return self._cache["dates"]

    def fact(self, with_version: bool = False) -> DataFrame:
        key = f"fact{with_version}"
        if key not in self._cache:
            dims = {n: self.key_set(n) for n in ("customer", "location", "menu", "rider")}
            dims["address"] = self.narrow_hub("address", ["customer_uid_fk", "is_primary"])
            dims["restaurant"] = (current_rows(self.restaurant_versions()) if with_version
                                  else self.narrow_hub("restaurant", ["location_id_fk"]))
            lines = self.narrow_hub("order_lines", ["order_id_fk", "menu_id_fk", "quantity",
                                                    "unit_price", "line_subtotal"])
            orders = self.narrow_hub("orders", ["customer_uid_fk", "restaurant_id_fk",
                                                "ordered_at"])
            self._cache[key] = build_fact(lines, orders, self.delivery_images(), dims, self.dates())
        return self._cache[key]


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    return materialize(FoodModel(spark, root).fact(), "food_order_fact")


# ---------------------------------------------------------------- reports

def delivered(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("delivery_status") == "Delivered")


def _year(c="order_date"):
    return F.year(c).cast("int").alias("year")


def _month(c="order_date"):
    return F.month(c).cast("int").alias("month")


def date_grain(*parts: str) -> list[Column]:
    """Year, month and day of the order date, as named."""
    read = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return [read[part]("order_date").cast("int").alias(part) for part in parts]


def yearly(fact: DataFrame) -> DataFrame:
    return revenue_kpis(delivered(fact).withColumn("year", _year()), ["year"])


def monthly(fact: DataFrame) -> DataFrame:
    f = delivered(fact).withColumn("year", _year()).withColumn("month", _month())
    return revenue_kpis(f, ["year", "month"])


def daily(fact: DataFrame) -> DataFrame:
    f = (delivered(fact).withColumn("year", _year()).withColumn("month", _month())
         .withColumn("day", F.dayofmonth("order_date").cast("int")))
    return revenue_kpis(f, ["year", "month", "day"])


def by_restaurant(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """All statuses, grouped by year, month, status and the brand name of the
    restaurant version each line resolved to."""
    names = versions.select("restaurant_hk", F.col("brand_name").alias("restaurant_name"))
    f = (fact.join(names, "restaurant_hk", "left").withColumn("year", _year())
         .withColumn("month", _month()))
    return revenue_kpis(f, ["year", "month", "delivery_status", "restaurant_name"])


def yearly_kpis(spark, root): return yearly(FoodModel(spark, root).fact())
def monthly_kpis(spark, root): return monthly(FoodModel(spark, root).fact())
def daily_kpis(spark, root): return daily(FoodModel(spark, root).fact())


def restaurant_kpis(spark: SparkSession, root: str) -> DataFrame:
    model = FoodModel(spark, root)
    return by_restaurant(model.fact(with_version=True), model.restaurant_versions())


def lifetime(yearly_rows: DataFrame) -> DataFrame:
    return yearly_rows.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.max("max_order_value").cast("decimal(14,2)").alias("max_order_value"))


def lifetime_kpis(spark, root): return lifetime(yearly_kpis(spark, root))


# Reports that read a KPI table several times read it from storage, so that the
# fact below it is built once.


def _pick_year(df: DataFrame, year):
    return F.lit(year) if year is not None else df.agg(F.max("year")).scalar()


def year_over_year(yearly_rows: DataFrame, year=None) -> DataFrame:
    chosen = _pick_year(yearly_rows, year)
    return period_delta(yearly_rows, "year", list(KPI_MEASURES)).where(F.col("year") == chosen)


def year_over_year_report(spark, root, year=None):
    return year_over_year(materialize(yearly_kpis(spark, root), "food_yearly_kpis"), year)


def monthly_trend(monthly_rows: DataFrame, year=None) -> DataFrame:
    chosen = _pick_year(monthly_rows, year)
    return (monthly_rows.where(F.col("year") == chosen)
            .select("month", month_label("month").alias("month_name"),
                    F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue"))
            .orderBy("month"))


def monthly_trend_report(spark, root, year=None):
    return monthly_trend(materialize(monthly_kpis(spark, root), "food_monthly_kpis"), year)


def active_months(restaurant_rows: DataFrame, year=None) -> DataFrame:
    chosen = _pick_year(restaurant_rows, year)
    return (restaurant_rows.where(F.col("year") == chosen).select("month").distinct()
            .orderBy("month"))


def active_months_report(spark, root, year=None):
    return active_months(materialize(restaurant_kpis(spark, root), "food_restaurant_kpis"), year)


def top_restaurants(restaurant_rows: DataFrame, year=None, month=None, k: int = 10) -> DataFrame:
    y = _pick_year(restaurant_rows, year)
    in_year = restaurant_rows.where(F.col("year") == y)
    m = F.lit(month) if month is not None else in_year.agg(F.max("month")).scalar()
    rows = in_year.where(F.col("month") == m)
    order = [F.col("total_revenue").desc_nulls_last(), F.col("restaurant_name").asc_nulls_last(),
             F.col("delivery_status").asc_nulls_last()]
    top = top_k(rows, order, k, rank_col="rank_no")
    return top.select("rank_no", "restaurant_name", "delivery_status", *KPI_MEASURES)


def top_restaurants_report(spark, root, year=None, month=None):
    return top_restaurants(materialize(restaurant_kpis(spark, root), "food_restaurant_kpis"), year, month)


# ---------------------------------------------------------------- governance

def customer_masked(spark: SparkSession, root: str) -> DataFrame:
    entity = ENTITIES["customer"]
    cur = current_rows(history_state(spark, root, entity))
    return mask_columns(cur.select(*entity.keys, *entity.tracked),
                        {"phone": "phone", "email_addr": "email"})


def restaurant_masked(spark: SparkSession, root: str) -> DataFrame:
    cur = current_rows(history_state(spark, root, ENTITIES["restaurant"]))
    return mask_columns(cur.select("restaurant_id", "brand_name", "contact_phone",
                                   "location_id_fk"), {"contact_phone": "phone"})


def column_tags(spark: SparkSession, root: str) -> DataFrame:
    """Write the tagged customer and restaurant tables, then report the labels
    their written schemas carry."""
    written = {}
    for name, table in (("customer", "food_customers"), ("restaurant", "food_restaurants")):
        entity = ENTITIES[name]
        raw = tag_columns(clean_landing(landing(spark, root, entity), entity),
                          entity.landing_tags)
        written[table] = materialize(raw, table)
        written[HUB_NAMES[name]] = hub_table(spark, root, name)
        written[f"food_{name}_history"] = history_table(spark, root, name)
    return tag_report(spark, written)


# ---------------------------------------------------------------- change data and keys

def hub_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net changes of the restaurant hub from the initial load to all files."""
    entity = ENTITIES["restaurant"]
    before = hub_output(hub_state(spark, root, entity, F.col("_src_file").startswith("initial/")),
                        entity)
    after = hub_output(hub_state(spark, root, entity), entity)
    changes = table_changes(before, after, ["restaurant_id"])
    return changes.select("restaurant_id", "brand_name", "price_for_two_inr", "open_state",
                          "updated_ts", F.col("_action").alias("action"),
                          F.col("_is_update").alias("is_update"))


def first_arrivals(images: DataFrame, keys) -> DataFrame:
    return images.groupBy(*keys).agg(
        F.min(F.struct(F.col("_order._src_file_ts").alias("ts"),
                       F.col("_order._ingested_at").alias("ing"))).alias("_first"))


def restaurant_sequence(spark: SparkSession, root: str, existing: DataFrame | None = None
                        ) -> DataFrame:
    """Restaurant sequence keys in order of first arrival, stable across runs."""
    entity = ENTITIES["restaurant"]
    images = refine(landing(spark, root, entity), entity)
    return sequence_keys(images, entity, "restaurant_sk", existing)


# ---------------------------------------------------------------- checks

def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    model = FoodModel(spark, root)
    lines, orders, menu = model.hub("order_lines"), model.hub("orders"), model.hub("menu")
    bad_order = orphans(lines, orders, "order_id_fk", "order_id").select(
        "order_line_id", F.lit("order").alias("check_name"),
        F.col("order_id_fk").alias("missing_id"))
    bad_menu = orphans(lines, menu, "menu_id_fk", "menu_id").select(
        "order_line_id", F.lit("menu").alias("check_name"),
        F.col("menu_id_fk").alias("missing_id"))
    return bad_order.unionByName(bad_menu)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of not-null, unique and relationship checks over hubs and fact."""
    model = FoodModel(spark, root)
    # Each is read by several checks.
    hubs = {name: materialize(model.hub(name), table) for name, table in HUB_NAMES.items()}
    keyed = [(table, hubs[name], list(ENTITIES[name].keys)) for name, table in HUB_NAMES.items()]
    keyed.append(("food_order_fact", order_fact(spark, root), ["order_line_id", "order_id"]))
    parts = []
    for table, rows, keys in keyed:
        key = f"{table}.{','.join(keys)}"
        parts.append(count_failures(rows.where(any_null(keys)), f"not_null:{key}"))
        parts.append(count_failures(check_unique(rows, keys), f"unique:{key}"))
    rels = [("order_lines", "order_id_fk", "orders", "order_id"),
            ("order_lines", "menu_id_fk", "menu", "menu_id"),
            ("delivery", "order_id_fk", "orders", "order_id"),
            ("restaurant", "location_id_fk", "location", "location_id")]
    for child, col, parent, field in rels:
        failing = check_relationship(hubs[child], col, hubs[parent], field)
        parts.append(count_failures(failing, f"relationship:{HUB_NAMES[child]}.{col}"))
    return quality_report(parts)



# DuckDB statement over the raw ``food_orders`` table stating the calendar
# rows; used to test the Spark job.
CALENDAR_SQL = """
WITH s AS (
  SELECT coalesce(min(CAST(try_strptime(trim(CASE WHEN orderdate IN ('', 'NULL', 'null', '\\N')
                              THEN NULL ELSE orderdate END), '%Y-%m-%d %H:%M:%S') AS DATE)),
                  DATE '2020-01-01') AS start_date
  FROM food_orders),
d AS (SELECT CAST(unnest(generate_series(start_date, DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE)
        AS calendar_date FROM s)
SELECT ('0x' || substr(sha1('["' || strftime(calendar_date, '%Y-%m-%d') || '"]'), 1, 15))::BIGINT
         AS date_dim_hk,
       calendar_date,
       year(calendar_date)::INTEGER AS year_nbr, quarter(calendar_date)::INTEGER AS quarter_nbr,
       month(calendar_date)::INTEGER AS month_nbr, weekofyear(calendar_date)::INTEGER AS week_of_year,
       dayofyear(calendar_date)::INTEGER AS day_of_year, dayofweek(calendar_date)::INTEGER AS day_of_week,
       day(calendar_date)::INTEGER AS day_of_month, strftime(calendar_date, '%a') AS weekday_name
FROM d
"""


# DuckDB statement over the raw food landing tables stating the yearly KPIs
# (hubs, current dimension keys, fact resolution and aggregation in SQL);
# used to test the Spark jobs end to end.
YEARLY_KPIS_SQL = r"""
WITH
ln AS (
  SELECT CAST(round(TRY_CAST(trim(CASE WHEN orderitemid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE orderitemid END) AS DECIMAL(38,6))) AS BIGINT) AS order_line_id,
         CAST(round(TRY_CAST(trim(CASE WHEN orderid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE orderid END) AS DECIMAL(38,6))) AS BIGINT) AS order_id,
         CAST(round(TRY_CAST(trim(CASE WHEN menuid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE menuid END) AS DECIMAL(38,6))) AS BIGINT) AS menu_id,
         TRY_CAST(trim(CASE WHEN subtotal IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE subtotal END) AS DECIMAL(14,2)) AS line_subtotal,
         _src_file_ts AS ts, _ingested_at AS ing,
         try_strptime(trim(modifieddate), '%Y-%m-%d %H:%M:%S') AS md
  FROM food_order_lines),
lines AS (
  SELECT f.order_line_id, f.order_id, f.menu_id, l.line_subtotal
  FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY ts, ing, md) AS r
        FROM ln WHERE order_line_id IS NOT NULL) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY ts DESC, ing DESC,
          md DESC) AS r FROM ln WHERE order_line_id IS NOT NULL) l
    ON f.order_line_id = l.order_line_id AND f.r = 1 AND l.r = 1),
od AS (
  SELECT CAST(round(TRY_CAST(trim(CASE WHEN orderid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE orderid END) AS DECIMAL(38,6))) AS BIGINT) AS order_id,
         trim(CASE WHEN customerid IN ('', 'NULL', 'null', '\N') THEN NULL ELSE customerid END)
           AS customer_id,
         CAST(round(TRY_CAST(trim(CASE WHEN restaurantid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE restaurantid END) AS DECIMAL(38,6))) AS BIGINT) AS restaurant_id,
         CAST(try_strptime(trim(orderdate), '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date,
         _src_file_ts AS ts, _ingested_at AS ing,
         try_strptime(trim(modifieddate), '%Y-%m-%d %H:%M:%S %z') AS md
  FROM food_orders),
orders AS (
  SELECT order_id, customer_id, restaurant_id, order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, ing, md) AS r
        FROM od WHERE order_id IS NOT NULL) WHERE r = 1),
dl AS (
  SELECT CAST(round(TRY_CAST(trim(CASE WHEN deliveryid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE deliveryid END) AS DECIMAL(38,6))) AS BIGINT) AS delivery_id,
         CAST(round(TRY_CAST(trim(CASE WHEN orderid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE orderid END) AS DECIMAL(38,6))) AS BIGINT) AS order_id,
         CAST(round(TRY_CAST(trim(CASE WHEN deliveryagentid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE deliveryagentid END) AS DECIMAL(38,6))) AS BIGINT) AS rider_id,
         trim(CASE WHEN deliverystatus IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE deliverystatus END) AS delivery_status,
         _src_file_ts AS ts, _ingested_at AS ing,
         try_strptime(trim(modifieddate), '%Y-%m-%d %H:%M:%S') AS md
  FROM food_deliveries),
dhub AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, order_id, rider_id
                   ORDER BY ts DESC, ing DESC, md DESC) AS r
                 FROM dl WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL
                   AND rider_id IS NOT NULL) WHERE r = 1),
deliv AS (
  SELECT order_id, rider_id, delivery_status
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, ing DESC, md DESC,
          delivery_id, rider_id) AS r2 FROM dhub) WHERE r2 = 1),
cust AS (
  SELECT DISTINCT trim(customerid) AS customer_id FROM food_customers
  WHERE customerid NOT IN ('', 'NULL', 'null', '\N') AND customerid IS NOT NULL),
ad AS (
  SELECT CAST(round(TRY_CAST(trim(CASE WHEN addressid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE addressid END) AS DECIMAL(38,6))) AS BIGINT) AS address_id,
         trim(CASE WHEN customerid IN ('', 'NULL', 'null', '\N') THEN NULL ELSE customerid END)
           AS customer_id,
         CASE WHEN primaryflag IN ('', 'NULL', 'null', '\N') THEN NULL ELSE primaryflag END
           AS is_primary,
         _src_file_ts AS ts, _ingested_at AS ing,
         try_strptime(trim(modifieddate), '%Y-%m-%dT%H:%M:%S') AS md
  FROM food_addresses),
addr AS (
  SELECT customer_id, min(address_id) AS address_id
  FROM (SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY ts DESC, ing DESC, md DESC)
          AS r FROM ad WHERE address_id IS NOT NULL)
  WHERE r = 1 AND coalesce(upper(trim(is_primary)) IN ('Y', 'YES', '1', 'TRUE'), false)
  GROUP BY customer_id),
rs AS (
  SELECT CAST(round(TRY_CAST(trim(CASE WHEN restaurantid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE restaurantid END) AS DECIMAL(38,6))) AS BIGINT) AS restaurant_id,
         CAST(round(TRY_CAST(trim(CASE WHEN locationid IN ('', 'NULL', 'null', '\N') THEN NULL
           ELSE locationid END) AS DECIMAL(38,6))) AS BIGINT) AS location_id,
         _src_file_ts AS ts, _ingested_at AS ing, trim(modifieddate) AS md
  FROM food_restaurants),
rest AS (
  SELECT restaurant_id, location_id
  FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY ts DESC, ing DESC,
          md DESC) AS r FROM rs WHERE restaurant_id IS NOT NULL) WHERE r = 1),
loc AS (
  SELECT DISTINCT CAST(round(TRY_CAST(trim(locationid) AS DECIMAL(38,6))) AS BIGINT) AS location_id
  FROM food_locations),
menu AS (
  SELECT DISTINCT CAST(round(TRY_CAST(trim(menuid) AS DECIMAL(38,6))) AS BIGINT) AS menu_id
  FROM food_menu),
rider AS (
  SELECT DISTINCT CAST(round(TRY_CAST(trim(deliveryagentid) AS DECIMAL(38,6))) AS BIGINT)
    AS rider_id FROM food_riders),
cal AS (
  SELECT CAST(unnest(generate_series(min(order_date), DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE)
    AS calendar_date FROM orders),
fact AS (
  SELECT l.order_line_id, l.order_id, l.line_subtotal, o.order_date, d.delivery_status
  FROM lines l
  JOIN orders o ON o.order_id = l.order_id
  JOIN deliv d ON d.order_id = l.order_id
  JOIN cust c ON c.customer_id = o.customer_id
  JOIN addr a ON a.customer_id = o.customer_id
  JOIN rest r ON r.restaurant_id = o.restaurant_id
  JOIN loc ON loc.location_id = r.location_id
  JOIN menu m ON m.menu_id = l.menu_id
  JOIN rider rd ON rd.rider_id = d.rider_id
  JOIN cal ON cal.calendar_date = o.order_date)
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(sum(line_subtotal) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT order_id)::BIGINT AS total_orders,
       CAST(round(sum(line_subtotal) / count(DISTINCT order_id), 2) AS DECIMAL(38,2))
         AS avg_revenue_per_order,
       CAST(round(sum(line_subtotal) / count(*), 2) AS DECIMAL(38,2)) AS avg_revenue_per_item,
       max(line_subtotal) AS max_order_value
FROM fact WHERE delivery_status = 'Delivered'
GROUP BY 1
"""
