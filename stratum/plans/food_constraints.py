"""Load the food hubs under their declared limits: rows that break one are set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.food import FoodModel
from stratum.plans.food_entities import ENTITIES
from stratum.session import work_path
from stratum.sources.tables import materialize, write_table

# Columns that must not be null, per hub.
REQUIRED = {
    "location": ("city", "state", "postal_code", "is_active", "created_ts"),
    "restaurant": ("brand_name",),
    "customer": ("full_name",),
    "address": ("customer_uid_fk",),
    "menu": ("dish_title", "list_price_inr"),
    "rider": ("rider_name", "rider_phone", "vehicle_class"),
    "delivery": ("address_id_fk",),
    "orders": (),
    "order_lines": ("order_id_fk", "menu_id_fk"),
}
# Most characters of text columns, per hub.
MOST_CHARACTERS = {
    "location": {"city": 100, "state": 100, "postal_code": 12, "is_active": 10},
    "restaurant": {"brand_name": 120, "cuisine_family": 80, "contact_phone": 20, "hours_text": 200,
                   "is_active": 10, "open_state": 20, "neighborhood": 120, "full_address": 500},
    "customer": {"customer_id": 40, "full_name": 120, "phone": 20, "email_addr": 120, "auth_channel": 50,
                 "gender_code": 10},
    "address": {"customer_uid_fk": 40, "flat_no": 40, "house_no": 40, "floor_label": 40, "tower_block": 120,
                "near_landmark": 200, "area_locality": 120, "city_name": 100, "state_name": 100,
                "postal_code": 12, "geo_coords": 80, "is_primary": 5, "address_kind": 40},
    "menu": {"dish_title": 200, "dish_blurb": 1000, "menu_section": 80, "diet_tag": 40},
    "rider": {"rider_name": 120, "rider_phone": 20, "vehicle_class": 40, "rider_state": 40, "gender_code": 10},
    "delivery": {"ship_status": 40, "eta_text": 80},
    "orders": {"customer_uid_fk": 40, "lifecycle_status": 40, "pay_instrument": 40},
    "order_lines": {},
}
# Hubs whose reported name is not their own.
REPORTED = {"orders": "order", "order_lines": "order_line"}


def with_violations(rows: DataFrame, required, most_characters: dict[str, int]) -> DataFrame:
    """Add ``violations``: an entry (column_name, violation) for each limit a row breaks."""
    broken = lambda column, kind: F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("violation"))
    found = [F.when(F.col(c).isNull(), broken(c, "null")) for c in required]
    found += [F.when(F.char_length(c) > n, broken(c, "too long")) for c, n in most_characters.items()]
    return rows.withColumn("violations", F.filter(F.array(*found), lambda v: v.isNotNull()))


def constraint_load(spark: SparkSession, root: str) -> DataFrame:
    """Write each hub's valid rows, quarantine the others, and list every broken limit."""
    model, reports = FoodModel(spark, root), []
    for name, entity in ENTITIES.items():
        hub = model.hub(name).select(*entity.hub_columns)
        checked = materialize(with_violations(hub, REQUIRED[name], MOST_CHARACTERS[name]), f"{name}-checked")
        valid = F.size("violations") == 0
        write_table(checked.where(valid).drop("violations"), work_path(spark, f"{name}-loaded"))
        quarantine = materialize(checked.where(~valid), f"{name}-quarantine")
        key = F.concat_ws(",", *[F.col(k).cast("string") for k in entity.keys])
        reports.append(quarantine.select(F.lit(REPORTED.get(name, name)).alias("hub"), key.alias("row_key"),
                                         F.inline("violations")))
    return reduce(DataFrame.unionByName, reports)
