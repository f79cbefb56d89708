"""Questions to the food delivery hubs: delivery times, customer retention, prices
charged against the menu, dishes ordered together, moves of primary addresses, and
which columns are keys or refer to one.

Every job takes the folder holding the landing tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stratum.functions import is_truthy
from stratum.operators.discovery import describe_keys
from stratum.plans.food import FoodModel, delivered, history_state, hub_output, hub_state, latest_delivery
from stratum.plans.food_entities import ENTITIES
from stratum.session import configure
from stratum.sources.tables import materialize

ESTIMATE = r"(?i)^([0-9]+) *(?:m|mins?|minutes?)\z"
# What makes up an address; a change in any of it is a change of address.
ADDRESS_PARTS = ("flat_no", "house_no", "floor_label", "tower_block", "near_landmark", "area_locality",
                 "city_name", "state_name", "postal_code", "geo_coords")


def estimated_minutes(text: str) -> Column:
    """Minutes of texts such as ``23 min``; null for any other text."""
    return F.nullif(F.regexp_extract(F.trim(F.col(text)), ESTIMATE, 1), F.lit("")).cast("double")


def delivery_times(deliveries: DataFrame, orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Estimated and actual minutes of delivered orders, per rider and city.

    ``deliveries`` has a row per order. An order counts as timed if it has both
    an estimate and the times at which it was placed and delivered.
    """
    cities = addresses.select(F.col("address_id").alias("address_id_fk"),
                              F.nullif(F.trim("city_name"), F.lit("")).alias("city"))
    took = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("delivered_at")) / 60e6
    rows = (delivered(deliveries).join(orders.select("order_id", "ordered_at"), "order_id", "left")
            .join(cities, "address_id_fk", "left")
            .select("rider_id", "city", estimated_minutes("estimated_time").alias("estimate"),
                    took.alias("actual")))
    timed = F.col("estimate").isNotNull() & F.col("actual").isNotNull()
    return rows.groupBy("rider_id", "city").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(timed).alias("timed_orders"),
        F.avg(F.when(timed, F.col("estimate"))).alias("avg_estimated_minutes"),
        F.avg(F.when(timed, F.col("actual"))).alias("avg_actual_minutes"),
        F.count_if(timed & (F.col("actual") > F.col("estimate"))).alias("late_orders"))


def delivery_times_report(spark: SparkSession, root: str) -> DataFrame:
    model = FoodModel(spark, root)
    chosen = latest_delivery(model.delivery_images(), address_id_fk="address_id_fk", delivered_at="delivered_at")
    return delivery_times(chosen, model.narrow_hub("orders", ["ordered_at"]),
                          model.narrow_hub("address", ["city_name"]))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers who first ordered in a month that order again later.

    Orders are reduced to one row per customer and month before anything is
    compared, so a busy customer weighs no more than the months they ordered in.
    """
    months = (orders.where((F.col("lifecycle_status") == "Delivered") & F.col("customer_uid_fk").isNotNull()
                           & F.col("ordered_at").isNotNull())
              .select("customer_uid_fk", F.trunc("ordered_at", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_uid_fk"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (months.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", everyone).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_customers"))


def customer_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(FoodModel(spark, root).narrow_hub(
        "orders", ["customer_uid_fk", "ordered_at", "lifecycle_status"]))


def price_audit(lines: DataFrame, orders: DataFrame, menu_versions: DataFrame) -> DataFrame:
    """Compare each line's price with the menu price in force when it was ordered.

    Versions of a menu item do not overlap, so a line meets at most one.
    """
    placed = lines.join(orders.select(F.col("order_id").alias("order_id_fk"), "ordered_at",
                                      F.col("restaurant_id_fk").alias("restaurant_id")), "order_id_fk")
    prices = menu_versions.select("menu_id", "list_price_inr", "eff_start_ts", "eff_end_ts")
    in_force = ((F.col("menu_id_fk") == F.col("menu_id")) & (F.col("eff_start_ts") <= F.col("ordered_at"))
                & (F.col("eff_end_ts").isNull() | (F.col("eff_end_ts") > F.col("ordered_at"))))
    over = F.col("unit_price") - F.col("list_price_inr")
    return placed.join(prices, in_force, "left").groupBy("restaurant_id").agg(
        F.count(over).alias("checked_lines"), F.count_if(over.isNull()).alias("unchecked_lines"),
        F.count_if(over > 0).alias("overcharged_lines"), F.count_if(over < 0).alias("undercharged_lines"),
        F.coalesce(F.sum(F.col("quantity") * over), F.lit(0)).cast("decimal(38,4)").alias("net_difference_inr"))


def price_audit_report(spark: SparkSession, root: str) -> DataFrame:
    model = FoodModel(spark, root)
    return price_audit(
        model.narrow_hub("order_lines", ["order_id_fk", "menu_id_fk", "quantity", "unit_price"]),
        model.narrow_hub("orders", ["restaurant_id_fk", "ordered_at"]),
        history_state(model.spark, root, ENTITIES["menu"]))


def dish_pairs(lines: DataFrame) -> DataFrame:
    """How often two dishes are ordered together, against what chance would give.

    An order holds each dish once. Pairs are formed within an order, which has
    few dishes, and are counted map-side before they are shuffled.
    """
    held = materialize(lines.where("order_id_fk is not null and menu_id_fk is not null")
                       .select("order_id_fk", "menu_id_fk").distinct(), "order-dishes")
    n_orders = held.agg(F.count_distinct("order_id_fk")).scalar()
    orders = held.groupBy("menu_id_fk").agg(F.count(F.lit(1)).alias("n"))
    a = held.withColumnRenamed("menu_id_fk", "menu_id_a")
    b = held.withColumnRenamed("menu_id_fk", "menu_id_b")
    together = (a.join(b, "order_id_fk").where("menu_id_a < menu_id_b").groupBy("menu_id_a", "menu_id_b")
                .agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("menu_id_fk").alias(f"menu_id_{side}"),
                                               F.col("n").alias(f"orders_{side}")), f"menu_id_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("menu_id_a", "menu_id_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together") * n_orders / expected).alias("lift"))


def dish_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    return dish_pairs(FoodModel(spark, root).narrow_hub("order_lines", ["order_id_fk", "menu_id_fk"]))


def address_changes(versions: DataFrame) -> DataFrame:
    """Each change of a customer's primary address, from the address history.

    At any time, the primary address is the one with the lowest id among the
    versions then open and flagged primary. It can only change when such a
    version starts or ends, so it is looked up at those times alone. Getting a
    first primary address is no change; losing it and having one again are.
    """
    primary = materialize(versions.where(is_truthy("is_primary") & F.col("customer_uid_fk").isNotNull()).select(
        F.col("customer_uid_fk").alias("customer_id"), F.struct("address_id", *ADDRESS_PARTS).alias("address"),
        "eff_start_ts", "eff_end_ts"), "primary-addresses")
    times = primary.select("customer_id", F.explode(F.array("eff_start_ts", "eff_end_ts")).alias("changed_at")
                           ).where("changed_at is not null").distinct()
    open_then = (F.col("eff_start_ts") <= F.col("changed_at")) & (
        F.col("eff_end_ts").isNull() | (F.col("eff_end_ts") > F.col("changed_at")))
    after = times.join(primary, "customer_id").groupBy("customer_id", "changed_at").agg(
        F.min_by(F.when(open_then, F.col("address")), F.when(open_then, F.col("address.address_id"))).alias("new"))
    by_time = Window.partitionBy("customer_id").orderBy("changed_at")
    moved = (after.withColumn("old", F.lag("new").over(by_time)).withColumn("turn", F.row_number().over(by_time))
             .where((F.col("turn") > 1) & ~F.col("old").eqNullSafe(F.col("new"))))
    return moved.select("customer_id", "changed_at", F.col("old.address_id").alias("old_address_id"),
                        F.col("old.city_name").alias("old_city"), F.col("new.address_id").alias("new_address_id"),
                        F.col("new.city_name").alias("new_city"))


def address_changes_report(spark: SparkSession, root: str) -> DataFrame:
    return address_changes(history_state(FoodModel(spark, root).spark, root, ENTITIES["address"]))


def key_discovery_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys and references of the nine hubs, without the declared ones being known."""
    names = {name: "order" if name == "orders" else "order_line" if name == "order_lines" else name
             for name in ENTITIES}
    return describe_keys({hub: materialize(hub_output(hub_state(configure(spark), root, ENTITIES[name]), ENTITIES[name]),
                                           f"food_{hub}_hub") for name, hub in names.items()})
