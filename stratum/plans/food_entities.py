"""The nine food entities: landing columns, refinement rules and hub keys.

Each landing row is refined into a typed image carrying ``_order`` (the
replay order: file time, load time, modified time) and ``_batch_ts`` (the
file time that groups rows into batches). Hubs keep the latest image per
key; the order and order-line hubs change only some columns after the first
image.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import (classify, null_tokens, parse_bool, parse_timestamp, try_date,
                               try_id, try_number)

# Text values that mean "no value" in the food landing files.
FOOD_NULLS = ("", "NULL", "null", r"\N")
LINEAGE = ("_src_file", "_src_file_ts", "_src_file_key", "_ingested_at")

PLAIN_TS = "yyyy-MM-dd HH:mm:ss"
FRACTION_TS = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
ISO_TS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"
ZONED_TS = "yyyy-MM-dd HH:mm:ss XXX"

# Official two-letter codes of the 25 states and territories recognised by name.
STATE_CODES = {
    "Andhra Pradesh": "AP", "Assam": "AS", "Bihar": "BR", "Chhattisgarh": "CG",
    "Chandigarh": "CH", "Delhi": "DL", "Goa": "GA", "Gujarat": "GJ",
    "Himachal Pradesh": "HP", "Jharkhand": "JH", "Jammu and Kashmir": "JK",
    "Karnataka": "KA", "Kerala": "KL", "Maharashtra": "MH", "Madhya Pradesh": "MP",
    "Odisha": "OR", "Punjab": "PB", "Puducherry": "PY", "Rajasthan": "RJ", "Sikkim": "SK",
    "Telangana": "TG", "Tamil Nadu": "TN", "Uttarakhand": "UK", "Uttar Pradesh": "UP",
    "West Bengal": "WB",
}
# Union territories, by state name.
UNION_TERRITORIES = ("Delhi", "Chandigarh", "Puducherry", "Jammu and Kashmir")
# State capitals recognised by (state, city).
CAPITALS = (("Delhi", "New Delhi"), ("Maharashtra", "Mumbai"))
# City tiers; any other city is TIER_3_OR_BELOW.
TIER_1 = ("Ahmedabad", "Bengaluru", "Chennai", "Delhi", "Hyderabad", "Kolkata", "Mumbai", "Pune")
TIER_2 = ("Agra", "Bhopal", "Chandigarh", "Coimbatore", "Guwahati", "Indore", "Jaipur", "Kanpur",
          "Lucknow", "Ludhiana", "Meerut", "Nagpur", "Nashik", "Patna", "Raipur", "Ranchi",
          "Vadodara")


def _t(c: str) -> Column:
    return F.trim(F.col(c))


def _ts(c: str, fmt: str, strict: bool = False, zoned: bool = False) -> Column:
    return parse_timestamp(F.trim(F.col(c)), fmt, strict=strict, zoned=zoned)


def _location(df: DataFrame) -> dict[str, Column]:
    state = _t("state")
    city = _t("city")
    codes = F.create_map(*[F.lit(x) for kv in STATE_CODES.items() for x in kv])
    capital = None
    for s, c in CAPITALS:
        cond = (state == s) & (city == c)
        capital = cond if capital is None else capital | cond
    return {
        "location_id": try_id("locationid"),
        "city": city,
        "state": F.when(state == "Delhi", F.lit("New Delhi")).otherwise(state),
        "state_iso": F.coalesce(codes[state], F.lit("UN")),
        "is_union_territory": F.coalesce(state.isin(list(UNION_TERRITORIES)), F.lit(False)),
        "is_state_capital_city": F.coalesce(capital, F.lit(False)),
        "market_tier": classify([(city.isin(list(TIER_1)), "TIER_1"),
                                 (city.isin(list(TIER_2)), "TIER_2")], "TIER_3_OR_BELOW"),
        "postal_code": _t("zipcode"),
        "is_active": _t("activeflag"),
        "created_ts": _ts("createddate", PLAIN_TS, strict=True),
        "updated_ts": _ts("modifieddate", PLAIN_TS, strict=True),
    }


def _restaurant(df: DataFrame) -> dict[str, Column]:
    return {
        "restaurant_id": try_id("restaurantid"),
        "brand_name": F.col("name"),
        "cuisine_family": F.col("cuisinetype"),
        "price_for_two_inr": try_number("pricing_for_2", 12, 2),
        "contact_phone": F.col("restaurant_phone"),
        "hours_text": F.col("operatinghours"),
        "location_id_fk": try_id("locationid"),
        "is_active": F.col("activeflag"),
        "open_state": F.col("openstatus"),
        "neighborhood": F.col("locality"),
        "full_address": F.col("restaurant_address"),
        "lat": try_number("latitude", 10, 6),
        "lon": try_number("longitude", 10, 6),
        "created_ts": _ts("createddate", FRACTION_TS),
        "updated_ts": _ts("modifieddate", FRACTION_TS),
    }


def _customer(df: DataFrame) -> dict[str, Column]:
    dates = ("yyyy-MM-dd", "MM/dd/yyyy")
    return {
        "customer_id": _t("customerid"),
        "full_name": _t("name"),
        "phone": _t("mobile"),
        "email_addr": _t("email"),
        "auth_channel": _t("loginbyusing"),
        "gender_code": _t("gender"),
        "birth_date": try_date("dob", dates),
        "anniversary_date": try_date("anniversary", dates),
        "prefs_text": _t("preferences"),
        "created_ts": _ts("createddate", ISO_TS),
        "updated_ts": _ts("modifieddate", ISO_TS),
    }


def _address(df: DataFrame) -> dict[str, Column]:
    return {
        "address_id": try_id("addressid"),
        "customer_uid_fk": _t("customerid"),
        "flat_no": F.col("flatno"),
        "house_no": F.col("houseno"),
        "floor_label": F.col("floor"),
        "tower_block": F.col("building"),
        "near_landmark": F.col("landmark"),
        "area_locality": F.col("locality"),
        "city_name": F.col("city"),
        "state_name": F.col("state"),
        "postal_code": F.col("pincode"),
        "geo_coords": F.col("coordinates"),
        "is_primary": F.col("primaryflag"),
        "address_kind": F.col("addresstype"),
        "created_ts": _ts("createddate", ISO_TS),
        "updated_ts": _ts("modifieddate", ISO_TS),
    }


def _menu(df: DataFrame) -> dict[str, Column]:
    return {
        "menu_id": try_id("menuid"),
        "restaurant_id_fk": try_id("restaurantid"),
        "dish_title": _t("itemname"),
        "dish_blurb": _t("description"),
        "list_price_inr": try_number("price", 12, 2),
        "menu_section": _t("category"),
        "is_offered": parse_bool("availability"),
        "diet_tag": _t("itemtype"),
        "created_ts": _ts("createddate", PLAIN_TS),
        "updated_ts": _ts("modifieddate", PLAIN_TS),
    }


def _rider(df: DataFrame) -> dict[str, Column]:
    return {
        "rider_id": try_id("deliveryagentid"),
        "rider_name": _t("name"),
        "rider_phone": _t("phone"),
        "vehicle_class": _t("vehicletype"),
        "location_id_fk": try_id("locationid"),
        "rider_state": _t("status"),
        "gender_code": _t("gender"),
        "avg_rating": try_number("rating", 4, 2),
        "created_ts": _ts("createddate", PLAIN_TS),
        "updated_ts": _ts("modifieddate", PLAIN_TS),
    }


def _delivery(df: DataFrame) -> dict[str, Column]:
    return {
        "delivery_id": try_id("deliveryid"),
        "order_id_fk": try_id("orderid"),
        "rider_id_fk": try_id("deliveryagentid"),
        "ship_status": _t("deliverystatus"),
        "eta_text": _t("estimatedtime"),
        "address_id_fk": try_id("addressid"),
        "delivered_at": _ts("deliverydate", PLAIN_TS),
    }


def _orders(df: DataFrame) -> dict[str, Column]:
    return {
        "order_id": try_id("orderid"),
        "customer_uid_fk": _t("customerid"),
        "restaurant_id_fk": try_id("restaurantid"),
        "ordered_at": _ts("orderdate", PLAIN_TS),
        "order_total_inr": try_number("totalamount", 14, 2),
        "lifecycle_status": _t("status"),
        "pay_instrument": _t("paymentmethod"),
        "created_ts": _ts("createddate", ZONED_TS, zoned=True),
        "updated_ts": _ts("modifieddate", ZONED_TS, zoned=True),
    }


def _order_lines(df: DataFrame) -> dict[str, Column]:
    return {
        "order_line_id": try_id("orderitemid"),
        "order_id_fk": try_id("orderid"),
        "menu_id_fk": try_id("menuid"),
        "quantity": try_number("quantity", 12, 2),
        "unit_price": try_number("price", 12, 2),
        "line_subtotal": try_number("subtotal", 14, 2),
        "created_ts": _ts("createddate", PLAIN_TS),
        "updated_ts": _ts("modifieddate", PLAIN_TS),
    }


@dataclass(frozen=True)
class Entity:
    """How one landing table becomes a hub (and, for dimensions, a history)."""
    name: str
    table: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    refine: Callable[[DataFrame], dict[str, Column]]
    merge: str = "latest"            # latest | if_changed | partial
    update_cols: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()    # type-2 history columns; empty for non-dimensions
    hk: str | None = None
    hub_tags: dict = field(default_factory=dict)
    landing_tags: dict = field(default_factory=dict)

    @property
    def hub_columns(self) -> list[str]:
        return list(self.refine(None).keys())

    @property
    def history_columns(self) -> list[str]:
        return [*self.keys, *self.tracked, "eff_start_ts", "eff_end_ts", "is_current_row", self.hk]


ENTITIES = {
    "location": Entity(
        "location", "food_locations",
        ("locationid", "city", "state", "zipcode", "activeflag", "createddate", "modifieddate"),
        ("location_id",), _location, merge="if_changed",
        tracked=("city", "state", "state_iso", "is_union_territory", "is_state_capital_city",
                 "market_tier", "postal_code", "is_active"),
        hk="location_hk"),
    "restaurant": Entity(
        "restaurant", "food_restaurants",
        ("restaurantid", "name", "cuisinetype", "pricing_for_2", "restaurant_phone",
         "operatinghours", "locationid", "activeflag", "openstatus", "locality",
         "restaurant_address", "latitude", "longitude", "createddate", "modifieddate"),
        ("restaurant_id",), _restaurant,
        tracked=("brand_name", "cuisine_family", "price_for_two_inr", "contact_phone",
                 "hours_text", "location_id_fk", "is_active", "open_state", "neighborhood",
                 "full_address", "lat", "lon"),
        hk="restaurant_hk",
        hub_tags={"contact_phone": "SENSITIVE"},
        landing_tags={"restaurant_phone": "SENSITIVE"}),
    "customer": Entity(
        "customer", "food_customers",
        ("customerid", "name", "mobile", "email", "loginbyusing", "gender", "dob",
         "anniversary", "preferences", "createddate", "modifieddate"),
        ("customer_id",), _customer,
        tracked=("full_name", "phone", "email_addr", "auth_channel", "gender_code",
                 "birth_date", "anniversary_date", "prefs_text"),
        hk="customer_hk",
        hub_tags={"phone": "PII", "email_addr": "EMAIL", "gender_code": "PII",
                  "birth_date": "PII"},
        landing_tags={"mobile": "PII", "email": "EMAIL", "gender": "PII", "dob": "PII"}),
    "address": Entity(
        "address", "food_addresses",
        ("addressid", "customerid", "flatno", "houseno", "floor", "building", "landmark",
         "locality", "city", "state", "pincode", "coordinates", "primaryflag", "addresstype",
         "createddate", "modifieddate"),
        ("address_id",), _address,
        tracked=("customer_uid_fk", "flat_no", "house_no", "floor_label", "tower_block",
                 "near_landmark", "area_locality", "city_name", "state_name", "postal_code",
                 "geo_coords", "is_primary", "address_kind"),
        hk="address_hk"),
    "menu": Entity(
        "menu", "food_menu",
        ("menuid", "restaurantid", "itemname", "description", "price", "category",
         "availability", "itemtype", "createddate", "modifieddate"),
        ("menu_id",), _menu,
        tracked=("restaurant_id_fk", "dish_title", "dish_blurb", "list_price_inr",
                 "menu_section", "is_offered", "diet_tag"),
        hk="menu_hk"),
    "rider": Entity(
        "rider", "food_riders",
        ("deliveryagentid", "name", "phone", "vehicletype", "locationid", "status", "gender",
         "rating", "createddate", "modifieddate"),
        ("rider_id",), _rider,
        tracked=("rider_name", "rider_phone", "vehicle_class", "location_id_fk", "rider_state",
                 "gender_code", "avg_rating"),
        hk="rider_hk"),
    "delivery": Entity(
        "delivery", "food_deliveries",
        ("deliveryid", "orderid", "deliveryagentid", "deliverystatus", "estimatedtime",
         "addressid", "deliverydate", "createddate", "modifieddate"),
        ("delivery_id", "order_id_fk", "rider_id_fk"), _delivery),
    "orders": Entity(
        "orders", "food_orders",
        ("orderid", "customerid", "restaurantid", "orderdate", "totalamount", "status",
         "paymentmethod", "createddate", "modifieddate"),
        ("order_id",), _orders, merge="partial",
        update_cols=("order_total_inr", "lifecycle_status", "pay_instrument", "updated_ts")),
    "order_lines": Entity(
        "order_lines", "food_order_lines",
        ("orderitemid", "orderid", "menuid", "quantity", "price", "subtotal", "createddate",
         "modifieddate"),
        ("order_line_id",), _order_lines, merge="partial",
        update_cols=("quantity", "unit_price", "line_subtotal", "updated_ts")),
}

DIMENSIONS = ("location", "restaurant", "customer", "address", "menu", "rider")


def clean_landing(landing: DataFrame, entity: Entity) -> DataFrame:
    """Null tokens to null on the business columns; lineage stays as landed."""
    return landing.select(*[null_tokens(c, FOOD_NULLS).alias(c) for c in entity.columns],
                          *[c for c in LINEAGE if c in landing.columns])


def refine(landing: DataFrame, entity: Entity) -> DataFrame:
    """Typed images of landing rows, with replay order and batch time."""
    clean = clean_landing(landing, entity)
    exprs = entity.refine(clean)
    order = F.struct(F.col("_src_file_ts"), F.col("_ingested_at"), exprs["updated_ts"]
                     if "updated_ts" in exprs else F.trim(F.col("modifieddate")),
                     F.trim(F.col("modifieddate"))).alias("_order")
    return clean.select(*[c.alias(n) for n, c in exprs.items()], order,
                        F.col("_src_file_ts").alias("_batch_ts"))
