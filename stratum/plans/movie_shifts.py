"""The moment at which a movie's ratings changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import from_epoch
from stratum.session import configure
from stratum.sources.tables import materialize, read_source

DAY = 86_400


def rating_shifts(ratings: DataFrame) -> DataFrame:
    """For every movie, the split in time that sets its ratings apart most.

    The shift of a split is how much of the ratings' squared deviation it explains:
    ratings before times ratings after, over all, times the squared difference of their
    means. Null and non-finite ratings don't count. Ratings are first summed by second,
    then by day, so a window holds the days of a movie or the seconds of a day, however
    many ratings the movie has.
    """
    finite = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") < float("inf"))
    seconds = materialize(
        ratings.where(finite & F.col("timestamp").isNotNull())
        .groupBy(F.col("movieId").alias("movie_id"), F.floor(F.col("timestamp") / DAY).alias("day"), "timestamp")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), "ratings-by-second")
    movie = Window.partitionBy("movie_id")
    earlier = movie.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("movie_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "movie_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "total")],
        *[F.sum(c).over(movie).alias(f"{c}_all") for c in ("n", "total")])
    same_day = (Window.partitionBy("movie_id", "day").orderBy("timestamp")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = {c: F.col(f"{c}_earlier") + F.coalesce(F.sum(c).over(same_day), F.lit(0)) for c in ("n", "total")}
    splits = seconds.join(days, ["movie_id", "day"]).select(
        "movie_id", "timestamp", before["n"].alias("ratings_before"), before["total"].alias("_before"),
        "n_all", "total_all").where("ratings_before > 0").select(
        "movie_id", "timestamp", "ratings_before", (F.col("_before") / F.col("ratings_before")).alias("average_before"),
        (F.col("n_all") - F.col("ratings_before")).alias("ratings_after"),
        ((F.col("total_all") - F.col("_before")) / (F.col("n_all") - F.col("ratings_before"))).alias("average_after"))
    shift = (F.col("ratings_before").cast("double") * F.col("ratings_after")
             / (F.col("ratings_before") + F.col("ratings_after"))
             * F.pow(F.col("average_before") - F.col("average_after"), F.lit(2)))
    columns = ["ratings_before", "average_before", "ratings_after", "average_after", "shift"]
    best = F.max_by(F.struct("timestamp", *columns), F.struct("shift", -F.col("timestamp")))
    return (splits.withColumn("shift", shift).groupBy("movie_id").agg(best.alias("_b"))
            .select("movie_id", from_epoch("_b.timestamp").alias("changed_at"), *[f"_b.{c}" for c in columns]))


def rating_shifts_report(spark: SparkSession, root: str) -> DataFrame:
    return rating_shifts(read_source(configure(spark), root, "ratings"))
