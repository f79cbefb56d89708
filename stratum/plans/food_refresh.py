"""Incremental refresh of the whole food warehouse as landing batches arrive.

A batch is the set of landing rows sharing one file time. Each run takes
the batches not yet consumed (optionally only the next few), merges them
into the hubs they have rows for, applies their history to the dimensions,
refreshes the calendar, upserts the fact lines they affect and updates the
revenue KPIs, noting every month whose reported figures change.

Tables are versioned and never changed in place. Run ``n`` writes only what its
batches change, under ``v=n``: single hubs and dimensions, and the months of the
fact that really differ. Everything else stays where an earlier run wrote it.
The commit is one append to the log: the batches consumed, and the version that
each table and month now has. A run that stops before its commit leaves the
previous state readable, and running again redoes the same work, so a replay
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.relational import revenue_parts, roll_up_revenue
from stratum.plans import food
from stratum.plans.food_entities import DIMENSIONS, ENTITIES, refine
from stratum.session import configure, work_path
from stratum.sources.tables import materialize, read_if_exists

TABLES = tuple(ENTITIES)
LOG = "run long, landing string, batch timestamp_ntz, versions map<string, long>"
MONTH = "order_month"
RESTATED = ("changed_at timestamp_ntz, year int, month int, old_revenue decimal(38,2), new_revenue decimal(38,2), "
            "old_orders bigint, new_orders bigint")


def fact_month() -> Column:
    return F.date_format("order_date", "yyyy-MM").alias(MONTH)


class FoodRefresh:
    def __init__(self, spark: SparkSession, root: str, state_dir: str, as_of: dt.date = food.AS_OF):
        self.spark, self.root, self.as_of = configure(spark), root, as_of
        self.state_dir = state_dir.rstrip("/")

    # ------------------------------------------------------------ log
    @property
    def log_path(self) -> str:
        return f"{self.state_dir}/_log"

    def committed(self) -> tuple[int, dict[str, int]]:
        """The last committed run, and the version of every table and fact month after it."""
        log = read_if_exists(self.spark, self.log_path)
        last = log.agg(F.max_by(F.struct("run", "versions"), "run")).first()[0] if log is not None else None
        return (last["run"], last["versions"]) if last else (0, {})

    def _landing(self, name: str) -> DataFrame:
        return food.landing(self.spark, self.root, ENTITIES[name])

    def pending_batches(self) -> list[tuple[dt.datetime, str]]:
        """(file time, landing table) of all files not yet consumed, oldest first, however
        late they arrive."""
        times = reduce(DataFrame.unionAll, [
            self._landing(name).select(F.col("_src_file_ts").alias("batch"), F.lit(name).alias("landing"))
            for name in TABLES]).distinct()
        log = read_if_exists(self.spark, self.log_path)
        if log is not None:
            times = times.join(log.select("batch", "landing"), ["batch", "landing"], "left_anti")
        return sorted(map(tuple, times.collect()))

    def _last_consumed(self) -> dt.datetime | None:
        log = read_if_exists(self.spark, self.log_path)
        return log.agg(F.max("batch")).first()[0] if log is not None else None

    # ------------------------------------------------------------ state
    def _path(self, run: int, table: str) -> str:
        return f"{self.state_dir}/v={run}/{table}"

    def _read(self, versions: dict, table: str) -> DataFrame | None:
        return self.spark.read.parquet(self._path(versions[table], table)) if table in versions else None

    def _write(self, df: DataFrame, run: int, versions: dict, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(run, table))
        versions[table] = run
        return self._read(versions, table)

    def _read_fact(self, versions: dict, months=None) -> DataFrame | None:
        """The fact, or some of its months, each from the run that last changed it."""
        paths = [self._path(run, table) for table, run in sorted(versions.items())
                 if table.startswith(f"fact/{MONTH}=") and (months is None or table.split("=")[1] in months)]
        return self.spark.read.parquet(*paths) if paths else None

    # ------------------------------------------------------------ one run
    def run(self, max_batches: int | None = None) -> bool:
        """Process pending batches (at most ``max_batches``); False when none were pending.

        A batch no newer than one already consumed would change history that later
        batches built on. A run that meets such batches takes all of them, and starts
        again from all rows so far."""
        last, before = self.committed()
        pending, newest = self.pending_batches(), self._last_consumed()
        if not pending:
            return False
        run, end, new = last + 1, newest, F.lit(True)
        if newest is None or pending[0][0] > newest:
            times = sorted({batch for batch, _ in pending})[:max_batches]
            end, new = times[-1], F.col("_src_file_ts") > F.lit(newest) if newest else F.lit(True)
            changed = {name for batch, name in pending if batch <= end}
            old = dict(before)
        else:
            old = {}
        if not old:
            changed = set(TABLES)
        taken = [(batch, name) for batch, name in pending if batch <= end]
        rows = lambda name: self._landing(name).where(F.col("_src_file_ts") <= F.lit(end))
        images = {name: refine(rows(name).where(new), ENTITIES[name]) for name in TABLES}
        now = dict(old)
        for name in TABLES:
            if name in changed:
                self._write(food.merge_hub(self._read(old, f"hub_{name}"), images[name], ENTITIES[name]),
                            run, now, f"hub_{name}")
        for name, sk in food.SEQUENCED.items():
            if name in changed:
                self._write(food.sequence_keys(images[name], ENTITIES[name], sk, self._read(old, f"seq_{name}")),
                            run, now, f"seq_{name}")
        for name in DIMENSIONS:
            if name in changed:
                self._write(food.apply_history(self._read(old, f"dim_{name}"), images[name], ENTITIES[name]),
                            run, now, f"dim_{name}")
        if "orders" in changed:
            self._write(food.calendar(rows("orders"), self.as_of), run, now, "calendar")
        months = self._refresh_fact(run, old, now, images, changed)
        self._refresh_kpis(run, before, old, now, months, end)
        self.spark.createDataFrame([(run, name, batch, now) for batch, name in taken], LOG) \
            .write.mode("append").parquet(self.log_path)
        return True

    def _refresh_kpis(self, run: int, before: dict, old: dict, now: dict, months: list[str], at: dt.datetime) -> None:
        """Replace the daily KPI parts of changed months, and note months whose figures differ.

        All lines of an order have one date, so monthly and yearly KPIs are sums of
        daily parts and never read the fact again."""
        reported = self._read(before, "kpi_parts")
        parts = self._read(old, "kpi_parts")
        if months or parts is None:
            fact = self._read_fact(now, months)
            new = None if fact is None else revenue_parts(food.delivered(fact), ["order_date"])
            kept = None if parts is None else parts.where(~fact_month().isin(months))
            both = [x for x in (kept, new) if x is not None]
            if both:
                parts = self._write(reduce(DataFrame.unionByName, both), run, now, "kpi_parts")
        if parts is None:
            return
        if reported is None:
            reported = parts.limit(0)
        figures = lambda rows, age: monthly(rows).select(
            "year", "month", F.col("total_revenue").alias(f"{age}_revenue"), F.col("total_orders").alias(f"{age}_orders"))
        differs = ~(F.col("old_revenue").eqNullSafe(F.col("new_revenue"))
                    & F.col("old_orders").eqNullSafe(F.col("new_orders")))
        restated = (figures(reported, "old").join(figures(parts, "new"), ["year", "month"], "full").where(differs)
                    .withColumn("changed_at", F.lit(at).cast("timestamp_ntz")))
        names = [column.split()[0] for column in RESTATED.split(", ")]
        restated.select(names).write.mode("overwrite").parquet(self._path(run, "restated"))

    def _refresh_fact(self, run: int, old: dict, now: dict, images: dict, changed: set) -> list[str]:
        """Rebuild the fact lines of every affected order, and write the months that differ.

        Affected: orders with new line, order or delivery images; orders of
        customers whose addresses changed (old or new owner) and of
        restaurants that changed; and, if a dimension changed, orders with lines
        the previous fact could not resolve, which may resolve now. Returns the
        months that were written or lost all their lines.
        """
        hubs = {n: self._read(now, f"hub_{n}") for n in TABLES}
        dims = {n: self._read(now, f"dim_{n}") for n in DIMENSIONS}
        dates = self._read(now, "calendar")
        old_fact = self._read_fact(old)
        current = {n: food.current_rows(dims[n]) for n in DIMENSIONS}
        orders = hubs["orders"]
        lines = hubs["order_lines"]
        touched = [
            lines.join(images["order_lines"].select("order_line_id").distinct(), "order_line_id")
            .select(F.col("order_id_fk").alias("order_id")),
            images["orders"].select("order_id"),
            images["delivery"].select(F.col("order_id_fk").alias("order_id")),
        ]
        addr_ids = images["address"].select("address_id").distinct()
        owners = images["address"].select(F.col("customer_uid_fk").alias("c"))
        old_addr = self._read(old, "hub_address")
        if old_addr is not None:
            owners = owners.unionByName(old_addr.join(addr_ids, "address_id")
                                        .select(F.col("customer_uid_fk").alias("c")))
        touched.append(orders.join(owners.distinct(), orders["customer_uid_fk"] == F.col("c"))
                       .select("order_id"))
        rest_ids = images["restaurant"].select(F.col("restaurant_id").alias("r")).distinct()
        touched.append(orders.join(rest_ids, orders["restaurant_id_fk"] == F.col("r"))
                       .select("order_id"))
        if old_fact is not None and changed & set(DIMENSIONS):
            done = old_fact.select(F.col("order_line_id").alias("order_line_id"))
            touched.append(lines.join(done, "order_line_id", "left_anti")
                           .select(F.col("order_id_fk").alias("order_id")))
        affected = touched[0]
        for t in touched[1:]:
            affected = affected.unionByName(t)
        affected = materialize(affected.where(F.col("order_id").isNotNull()).distinct(), "affected-orders")
        rebuilt = materialize(food.build_fact(
            lines.join(affected.withColumnRenamed("order_id", "order_id_fk"), "order_id_fk",
                       "left_semi"),
            orders.join(affected, "order_id", "left_semi"),
            hubs["delivery"].join(affected.withColumnRenamed("order_id", "order_id_fk"),
                                  "order_id_fk", "left_semi"),
            current, dates), "rebuilt-lines")
        columns = rebuilt.columns
        replaced = rebuilt.limit(0) if old_fact is None else old_fact.join(affected, "order_id", "left_semi").select(columns)
        differs = replaced.unionAll(rebuilt).groupBy(columns).count().where("count = 1")
        months = sorted(r[0] for r in differs.select(fact_month()).distinct().collect())
        if not months:
            return months
        kept = self._read_fact(old, months)
        if kept is not None:
            rebuilt = rebuilt.unionAll(kept.join(affected, "order_id", "left_anti").select(columns))
        path = self._path(run, "fact")
        rebuilt.where(fact_month().isin(months)).withColumn(MONTH, fact_month()).write.mode("overwrite").partitionBy(
            MONTH).parquet(path)
        left = {r[0] for r in self.spark.read.parquet(path).select(F.col(MONTH).cast("string")).distinct().collect()}
        for month in months:
            now.pop(f"fact/{MONTH}={month}", None)
            if month in left:
                now[f"fact/{MONTH}={month}"] = run
        return months

    # ------------------------------------------------------------ results
    def table(self, name: str) -> DataFrame:
        """A hub, dimension or other table, or the whole fact, after the last committed run."""
        versions = self.committed()[1]
        return self._read_fact(versions) if name == "fact" else self._read(versions, name)

    def result(self) -> DataFrame:
        """The yearly KPIs after the last committed run."""
        return yearly(self.table("kpi_parts"))

    def restatements(self) -> DataFrame:
        """Every month whose revenue or orders a run changed, with the figures before and after."""
        last, _ = self.committed()
        runs = [self._path(run, "restated") for run in range(1, last + 1)]
        return self.spark.read.schema(RESTATED).parquet(*runs)


def daily(parts: DataFrame) -> DataFrame:
    return roll_up_revenue(parts.select("*", *food.date_grain("year", "month", "day")), ["year", "month", "day"])


def monthly(parts: DataFrame) -> DataFrame:
    return roll_up_revenue(parts.select("*", *food.date_grain("year", "month")), ["year", "month"])


def yearly(parts: DataFrame) -> DataFrame:
    return roll_up_revenue(parts.select("*", *food.date_grain("year")), ["year"])


def incremental_refresh(spark: SparkSession, root: str, steps=(1, 3, None, None)) -> DataFrame:
    """Run the flow as separate runs (first one batch, then three, then the
    rest, then once more with nothing new) and return the yearly KPIs."""
    job = FoodRefresh(spark, root, work_path(configure(spark), "food-refresh"))
    for n in steps:
        job.run(n)
    return job.result()
