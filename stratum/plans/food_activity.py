"""How many different customers order, per restaurant, location and overall.

Different customers of several days can't be added up. So the job stores who ordered
where on each day, and counts any period from the stored days that it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans.food import FoodModel
from stratum.session import work_path

PERIODS = (1, 7, 30)
VISITS = "level string, area_id bigint, customer string, day date"


def daily_visits(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each customer once per day and area in which they ordered.

    Areas are the order's restaurant, that restaurant's location and, with a null id,
    everywhere. Orders without a customer or time are left out.
    """
    placed = (orders.where("customer_uid_fk is not null and ordered_at is not null")
              .select(F.col("restaurant_id_fk").alias("restaurant_id"), F.col("customer_uid_fk").alias("customer"),
                      F.to_date("ordered_at").alias("day")).distinct())
    areas = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), area.cast("bigint").alias("area_id"))
                                for level, area in (("restaurant", F.col("restaurant_id")),
                                                    ("location", F.col("location_id_fk")), ("all", F.lit(None)))]))
    return (placed.join(restaurants.select("restaurant_id", "location_id_fk"), "restaurant_id", "left")
            .select(areas.alias("_a"), "customer", "day").where("_a.level = 'all' or _a.area_id is not null")
            .select("_a.*", "customer", "day").distinct())


def store_visits(visits: DataFrame, path: str) -> None:
    """Write the days of ``visits``, each to a folder of its own; stored days stay.
    A day that is stored again is replaced, so a load can be repeated."""
    (visits.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def stored_visits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VISITS).parquet(path)


def active_customers(visits: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Different customers in the 1, 7 and 30 days up to each day, per area.

    A customer's order counts from its day until the period is over or the next order
    takes its place. So each day only needs how many customers begin and cease to
    count, and a running sum over the area's days. With ``since``, only days from then
    on are returned, and only the stored days that their periods cover are read.
    """
    if since is not None:
        visits = visits.where(F.col("day") > F.lit(since - dt.timedelta(days=max(PERIODS))))
    area = ["level", "area_id"]
    following = F.lead("day").over(Window.partitionBy(*area, "customer").orderBy("day"))
    names = [f"customers_{n}d" for n in PERIODS]

    def change(day, sign, counted):
        return F.struct(day.alias("day"), *[F.lit(sign if name in counted else 0).alias(name) for name in names])

    ends = [change(F.least(F.date_add("day", n), F.coalesce("_next", F.date_add("day", n))), -1, [name])
            for n, name in zip(PERIODS, names)]
    changes = (visits.withColumn("_next", following)
               .select(*area, F.explode(F.array(change(F.col("day"), 1, names), *ends)).alias("_c"))
               .select(*area, "_c.*").groupBy(*area, "day").agg(*[F.sum(name).alias(name) for name in names]))
    days = Window.partitionBy(*area).orderBy("day")
    last = visits.agg(F.max("day")).scalar()
    until = F.least(F.date_sub(F.lead("day").over(days), 1), last)
    spans = changes.select(*area, "day", until.alias("_until"), *[F.sum(name).over(days).alias(name) for name in names])
    out = spans.where(f"{names[-1]} > 0 and day <= _until").withColumn("day", F.explode(F.sequence("day", "_until")))
    return out if since is None else out.where(F.col("day") >= F.lit(since))


def active_customers_report(spark: SparkSession, root: str) -> DataFrame:
    model = FoodModel(spark, root)
    path = work_path(spark, "food_daily_visits")
    store_visits(daily_visits(model.narrow_hub("orders", ["customer_uid_fk", "restaurant_id_fk", "ordered_at"]),
                              model.narrow_hub("restaurant", ["location_id_fk"])), path)
    return active_customers(stored_visits(spark, path)).select(
        "level", "area_id", "day", *[f"customers_{n}d" for n in PERIODS])
