"""Hotel bookings: dirty CSV to bronze, cleaned silver and gold, dashboard reports.

Bronze is all text with the null tokens mapped; silver fixes names, emails,
dates, amounts and statuses and drops impossible stays; gold is a copy of
silver that the reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import (clean_email, null_tokens, recode, title_case, try_date,
                               try_number, try_whole_number)
from stratum.operators.quality import check_rule, count_failures
from stratum.operators.relational import top_k
from stratum.operators.spelling import correct_spelling, count_spellings, misspellings
from stratum.session import configure
from stratum.sources.files import load_permissive
from stratum.sources.tables import materialize, read_source, write_table
from stratum.session import work_path

COLUMNS = ("booking_id", "hotel_id", "hotel_city", "customer_id", "customer_name",
           "customer_email", "check_in_date", "check_out_date", "room_type", "num_guests",
           "total_amount", "currency", "booking_status")
# Text values that mean "no value" in the booking file.
HOTEL_NULLS = ("", "NULL", "null")
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
# Known misspellings of the confirmed status, matched lower-cased.
STATUS_FIXES = {"confirmeeed": "Confirmed", "confirmd": "Confirmed"}


def to_bronze(raw: DataFrame) -> DataFrame:
    """All-text bronze rows: null tokens become null, spaces and case are kept."""
    return raw.select(*[null_tokens(F.col(c).cast("string"), HOTEL_NULLS).alias(c)
                        for c in COLUMNS])


def bronze_table(spark: SparkSession, root: str) -> DataFrame:
    return to_bronze(read_source(configure(spark), root, "hotel_bookings"))


def load_bronze(spark: SparkSession, csv_path: str) -> tuple[DataFrame, DataFrame]:
    """Load the booking CSV, skipping malformed records into a reject table.

    Returns the written bronze and reject tables; together they hold all records
    of the file.
    """
    rows, rejects = load_permissive(configure(spark), csv_path, COLUMNS, HOTEL_NULLS)
    return materialize(rows, "hotel_bronze"), materialize(rejects, "hotel_rejects")


def _amount(c: str):
    return try_number(c, 38, 6)


def audit(bronze: DataFrame) -> DataFrame:
    """Rows failing each audit: bad or missing email, negative amount, reversed dates."""
    cin = try_date("check_in_date", DATE_FORMATS)
    cout = try_date("check_out_date", DATE_FORMATS)
    checks = [
        ("bad_email", F.col("customer_email").isNull() | ~F.col("customer_email").like("%@%.%")),
        ("negative_amount", _amount("total_amount") < 0),
        ("reversed_dates", cin.isNotNull() & cout.isNotNull() & (cout < cin)),
    ]
    parts = [count_failures(check_rule(bronze, cond), name) for name, cond in checks]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("check_name", F.col("failures").alias("failing_rows"))


def status_values(bronze: DataFrame) -> DataFrame:
    return bronze.select("booking_status").distinct()


def clean(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver rows and the quarantine of kept rows with a non-numeric guest count."""
    cin = try_date("check_in_date", DATE_FORMATS)
    cout = try_date("check_out_date", DATE_FORMATS)
    guests = try_whole_number("num_guests", "int")
    typed = bronze.select(
        "booking_id", "hotel_id",
        title_case("hotel_city").alias("hotel_city"),
        "customer_id",
        title_case("customer_name").alias("customer_name"),
        clean_email("customer_email").alias("customer_email"),
        cin.alias("check_in_date"), cout.alias("check_out_date"),
        "room_type",
        guests.alias("num_guests"),
        F.abs(try_number("total_amount")).cast("double").alias("total_amount"),
        "currency",
        recode("booking_status", STATUS_FIXES, lower_match=True).alias("booking_status"),
        F.col("num_guests").alias("_raw_guests"),
    )
    kept = typed.where(F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull()
                       & (F.col("check_out_date") >= F.col("check_in_date")))
    bad_guests = F.col("_raw_guests").isNotNull() & F.col("num_guests").isNull()
    silver = kept.where(~bad_guests).drop("_raw_guests")
    quarantine = kept.where(bad_guests).withColumnRenamed("_raw_guests", "raw_num_guests")
    return silver, quarantine


def clean_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, quarantine and gold; return gold."""
    silver, quarantine = clean(bronze_table(spark, root))
    silver = materialize(silver, "hotel_silver")
    write_table(quarantine, work_path(spark, "hotel_quarantine"))
    return materialize(silver, "hotel_gold")


def gold(spark: SparkSession, root: str) -> DataFrame:
    return clean(bronze_table(spark, root))[0]


def daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("check_in_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_booking"), F.sum("total_amount").alias("total_revenue"))


def city_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hotel_city").agg(F.sum("total_amount").alias("total_revenue"))


def kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(F.avg("total_amount").alias("avg_booking_value"),
                    F.sum("num_guests").cast("bigint").alias("total_guests"),
                    F.count(F.lit(1)).alias("total_bookings"),
                    F.sum("total_amount").alias("total_revenue"))


def top_cities(revenue: DataFrame, k: int = 5) -> DataFrame:
    rows = revenue.where(F.col("total_revenue").isNotNull())
    order = [F.col("total_revenue").desc(), F.col("hotel_city").asc_nulls_last()]
    return top_k(rows, order, k, "rank_no").select("rank_no", "hotel_city", "total_revenue")


def by_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy("booking_status").agg(F.count(F.lit(1)).alias("total"))


def by_room_type(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("room_type").agg(F.count(F.lit(1)).alias("total_bookings"))
            .orderBy(F.col("total_bookings").desc(), F.col("room_type").asc_nulls_last()))


def occupancy(rows: DataFrame) -> DataFrame:
    """Rooms, guests and revenue of confirmed bookings per hotel and night.

    Exact repeats count once. A stay covers the nights before its check-out day,
    and its amount is spread evenly over them.
    """
    nights = F.datediff("check_out_date", "check_in_date")
    stays = (rows.where(F.lower(F.trim("booking_status")) == "confirmed").distinct()
             .withColumn("_nights", nights).where("_nights > 0"))
    each = F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("night")
    return (stays.select("hotel_id", each, "num_guests", (F.col("total_amount") / F.col("_nights")).alias("_share"))
            .groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("rooms"),
                                              F.sum("num_guests").alias("guests"), F.sum("_share").alias("revenue")))


def spelling_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the bookings with corrected cities and statuses; return the corrections."""
    bookings, columns = bronze_table(spark, root), ["hotel_city", "booking_status"]
    repairs = materialize(misspellings(count_spellings(bookings, columns)), "hotel_spelling")
    write_table(correct_spelling(bookings, repairs, columns), work_path(spark, "hotel_respelled"))
    return repairs


def audit_report(spark, root): return audit(bronze_table(spark, root))
def status_report(spark, root): return status_values(bronze_table(spark, root))
def occupancy_report(spark, root): return occupancy(gold(spark, root))
def daily_report(spark, root): return daily(gold(spark, root))
def city_revenue_report(spark, root): return city_revenue(gold(spark, root))
def kpi_report(spark, root): return kpis(gold(spark, root))
def top_cities_report(spark, root): return top_cities(city_revenue(gold(spark, root)))
def status_count_report(spark, root): return by_status(gold(spark, root))
def room_type_report(spark, root): return by_room_type(gold(spark, root))


# DuckDB statements over the raw ``hotel_bookings`` table stating what the
# reports return; used to test the Spark jobs.
CLEAN_BOOKINGS_CTE = """
WITH b AS (
  SELECT CASE WHEN booking_status IN ('', 'NULL', 'null') THEN NULL ELSE booking_status END
           AS booking_status,
         CASE WHEN room_type IN ('', 'NULL', 'null') THEN NULL ELSE room_type END AS room_type,
         CASE WHEN num_guests IN ('', 'NULL', 'null') THEN NULL ELSE num_guests END AS num_guests,
         CASE WHEN total_amount IN ('', 'NULL', 'null') THEN NULL ELSE total_amount END
           AS total_amount,
         CASE WHEN check_in_date IN ('', 'NULL', 'null') THEN NULL ELSE check_in_date END AS cin,
         CASE WHEN check_out_date IN ('', 'NULL', 'null') THEN NULL ELSE check_out_date END AS cout
  FROM hotel_bookings),
d AS (
  SELECT *,
         coalesce(try_strptime(trim(cin), '%Y-%m-%d'), try_strptime(trim(cin), '%m/%d/%Y'))::DATE
           AS check_in_date,
         coalesce(try_strptime(trim(cout), '%Y-%m-%d'), try_strptime(trim(cout), '%m/%d/%Y'))::DATE
           AS check_out_date
  FROM b),
clean AS (
  SELECT CASE WHEN lower(booking_status) IN ('confirmeeed', 'confirmd') THEN 'Confirmed'
              ELSE booking_status END AS booking_status,
         room_type, check_in_date,
         TRY_CAST(trim(num_guests) AS INTEGER) AS num_guests,
         abs(TRY_CAST(trim(total_amount) AS DECIMAL(38,0)))::DOUBLE AS total_amount
  FROM d
  WHERE check_in_date IS NOT NULL AND check_out_date IS NOT NULL
    AND check_out_date >= check_in_date
    AND (num_guests IS NULL OR regexp_full_match(trim(num_guests), '[+-]?[0-9]+')))
"""

BOOKINGS_PER_STATUS_SQL = CLEAN_BOOKINGS_CTE + """
SELECT booking_status, count(*)::BIGINT AS total FROM clean GROUP BY booking_status
"""

BOOKINGS_PER_ROOM_TYPE_SQL = CLEAN_BOOKINGS_CTE + """
SELECT room_type, count(*)::BIGINT AS total_bookings FROM clean GROUP BY room_type
"""

BOOKING_KPIS_SQL = CLEAN_BOOKINGS_CTE + """
SELECT avg(total_amount) AS avg_booking_value, sum(num_guests)::BIGINT AS total_guests,
       count(*)::BIGINT AS total_bookings, sum(total_amount) AS total_revenue FROM clean
"""

DAILY_BOOKINGS_SQL = CLEAN_BOOKINGS_CTE + """
SELECT check_in_date AS date, count(*)::BIGINT AS total_booking, sum(total_amount) AS total_revenue
FROM clean GROUP BY check_in_date
"""

RAW_STATUS_VALUES_SQL = """
SELECT DISTINCT CASE WHEN booking_status IN ('', 'NULL', 'null') THEN NULL ELSE booking_status END
  AS booking_status
FROM hotel_bookings
"""

AUDIT_COUNTS_SQL = """
WITH b AS (
  SELECT CASE WHEN customer_email IN ('', 'NULL', 'null') THEN NULL ELSE customer_email END AS email,
         CASE WHEN total_amount IN ('', 'NULL', 'null') THEN NULL ELSE total_amount END AS amount,
         coalesce(try_strptime(trim(CASE WHEN check_in_date IN ('', 'NULL', 'null') THEN NULL
                    ELSE check_in_date END), '%Y-%m-%d'),
                  try_strptime(trim(CASE WHEN check_in_date IN ('', 'NULL', 'null') THEN NULL
                    ELSE check_in_date END), '%m/%d/%Y'))::DATE AS cin,
         coalesce(try_strptime(trim(CASE WHEN check_out_date IN ('', 'NULL', 'null') THEN NULL
                    ELSE check_out_date END), '%Y-%m-%d'),
                  try_strptime(trim(CASE WHEN check_out_date IN ('', 'NULL', 'null') THEN NULL
                    ELSE check_out_date END), '%m/%d/%Y'))::DATE AS cout
  FROM hotel_bookings)
SELECT 'bad_email' AS check_name,
       count(*) FILTER (WHERE email IS NULL OR NOT email LIKE '%@%.%')::BIGINT AS failing_rows FROM b
UNION ALL
SELECT 'negative_amount', count(*) FILTER (WHERE TRY_CAST(trim(amount) AS DECIMAL(38,6)) < 0)::BIGINT
FROM b
UNION ALL
SELECT 'reversed_dates', count(*) FILTER (WHERE cin IS NOT NULL AND cout IS NOT NULL AND cout < cin)
  ::BIGINT FROM b
"""
