"""Movies that are alike by their genome tags, and movies that a user may like."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.matching import best_matches
from stratum.operators.merge import assign_sequence
from stratum.plans.movies import dim_tags, fact_ratings, stage_ratings
from stratum.session import configure
from stratum.sources.tables import materialize, read_source

PARTNERS = 10
# Ratings that an offset needs to count half; few ratings say little about a user or a movie.
OFFSET_WEIGHT = 30
FACTORS = {"rank": 8, "maxIter": 8, "regParam": 0.3, "seed": 1}


# ---------------------------------------------------------------- alike

def similar_movies(scores: DataFrame, tags: DataFrame, k: int = PARTNERS) -> DataFrame:
    """The ``k`` movies most like each movie, with the tag that binds them most.

    Two movies are as alike as the cosine between their tag relevances, of which
    only those above 0 count. Repeated scores count once, with the greatest
    relevance; null ids don't count. Movies without a common tag are never
    listed. ``top_tag`` is null if ``tags`` lacks the tag.
    """
    value = F.max("relevance").alias("value")
    scored = scores.where((F.col("relevance") > 0) & F.col("movieId").isNotNull() & F.col("tagId").isNotNull()
                          ).groupBy(F.col("movieId").alias("id"), F.col("tagId").alias("at")).agg(value)
    length = F.sqrt(F.aggregate("items", F.lit(0.0), lambda total, x: total + x["value"] * x["value"]))
    unit = F.transform("items", lambda x: F.struct(x["at"].alias("at"), (x["value"] / F.col("length")).alias("value")))
    movies = materialize(scored.groupBy("id").agg(F.collect_list(F.struct("at", "value")).alias("items"))
                         .withColumn("length", length).select("id", unit.alias("items")), "movie-tags")
    pairs = best_matches(movies.withColumn("skip", F.array("id")), movies, k, positive=True)
    names = dim_tags(tags).select(F.col("tag_id").alias("feature"), F.col("tag_name").alias("top_tag"))
    return pairs.join(names, "feature", "left").select(
        F.col("left_id").alias("movie_id"), F.col("right_id").alias("similar_movie_id"), "rank",
        F.col("score").alias("similarity"), "top_tag")


def similar_movies_report(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return similar_movies(read_source(spark, root, "genome_scores"), read_source(spark, root, "genome_tags"))


# ---------------------------------------------------------------- recommended

def latest_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One rating per user and known movie: the latest one, and of several the highest."""
    known = movies.select(F.col("movieId").alias("movie_id")).distinct()
    fact = fact_ratings(stage_ratings(ratings)).join(known, "movie_id", "left_semi")
    newest = F.max(F.struct("rating_timestamp", "rating")).alias("r")
    return fact.groupBy("user_id", "movie_id").agg(newest).select(
        "user_id", "movie_id", "r.rating", F.col("r.rating_timestamp").alias("rated_at"))


def _offsets(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """How far a user's or a movie's ratings lie from what is expected, drawn towards 0."""
    return ratings.groupBy(key).agg((F.sum("rest") / (F.count(F.lit(1)) + OFFSET_WEIGHT)).alias(name))


def learn_tastes(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn to predict ``rating`` from (user_id, movie_id, rating) rows.

    Every user and movie has an offset from the mean of all ratings. What the
    offsets leave unexplained is fitted by alternating least squares. Returns
    (user_id, base, items) and (movie_id, items); a predicted rating is the
    user's base plus the inner product of both ``items``.
    """
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rest = ratings.withColumn("rest", F.col("rating") - mean)
    movies = materialize(assign_sequence(_offsets(rest, "movie_id", "movie_offset"), ["movie_id"], "movie"), "movies")
    rest = rest.join(movies, "movie_id").withColumn("rest", F.col("rest") - F.col("movie_offset"))
    users = materialize(assign_sequence(_offsets(rest, "user_id", "user_offset"), ["user_id"], "user"), "users")
    rest = materialize(rest.join(users, "user_id").select("user", "movie", (F.col("rest") - F.col("user_offset"))
                                                          .cast("float").alias("rest")), "unexplained")
    items = lambda first, factors: F.transform(
        F.concat(F.array(first), F.coalesce(factors.cast("array<double>"), F.array().cast("array<double>"))),
        lambda x, i: F.struct(i.cast("long").alias("at"), x.alias("value")))
    if rest.isEmpty():
        factors = [rest.select(F.lit(0).alias("id"), F.array("rest").alias("features"))] * 2
    else:
        model = ALS(userCol="user", itemCol="movie", ratingCol="rest", **FACTORS).fit(rest)
        factors = [model.userFactors, model.itemFactors]
    users = users.join(factors[0], F.col("user") == F.col("id"), "left").select(
        "user_id", (mean + F.col("user_offset")).alias("base"), items(F.lit(1.0), F.col("features")).alias("items"))
    movies = movies.join(factors[1], F.col("movie") == F.col("id"), "left").select(
        "movie_id", items(F.col("movie_offset"), F.col("features")).alias("items"))
    return materialize(users, "user-tastes"), materialize(movies, "movie-tastes")


def held_out_error(ratings: DataFrame) -> DataFrame:
    """Learn from all but each user's latest rating and predict that one.

    ``ratings`` has a row per user and movie, see :func:`latest_ratings`; of
    equally late ones the highest movie id is held out. Returns one row: ``n``
    held-out ratings whose user and movie occur in the rest, ``error`` (the root
    mean square of what the predictions miss) and ``error_of_mean`` (the same for
    always predicting the mean of the rest).
    """
    last = ratings.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("last"))
    split = materialize(ratings.join(last, "user_id").withColumn(
        "held_out", F.struct("rated_at", "movie_id") == F.col("last")).drop("last"), "split-ratings")
    rest, held_out = split.where("not held_out"), split.where("held_out")
    users, movies = learn_tastes(rest)
    products = F.zip_with("items", "others", lambda x, y: x["value"] * y["value"])
    predicted = F.col("base") + F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    mean = rest.agg(F.avg("rating")).first()[0] or 0.0
    miss = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    return (held_out.join(users, "user_id").join(movies.withColumnRenamed("items", "others"), "movie_id")
            .agg(F.count(F.lit(1)).alias("n"), miss(predicted).alias("error"), miss(mean).alias("error_of_mean")))


def recommend(ratings: DataFrame, k: int = PARTNERS) -> DataFrame:
    """The ``k`` unseen movies that each user is predicted to rate highest.

    ``ratings`` has a row per user and movie, see :func:`latest_ratings`. Movies
    without ratings are never recommended.
    """
    users, movies = learn_tastes(ratings)
    seen = ratings.groupBy("user_id").agg(F.collect_list("movie_id").alias("skip"))
    left = materialize(users.join(seen, "user_id").select(F.col("user_id").alias("id"), "base", "items", "skip"), "seen")
    best = best_matches(left, movies.select(F.col("movie_id").alias("id"), "items"), k)
    return best.join(left.select(F.col("id").alias("left_id"), "base"), "left_id").select(
        F.col("left_id").alias("user_id"), "rank", F.col("right_id").alias("movie_id"),
        (F.col("base") + F.col("score")).alias("predicted_rating"))


def write_recommendations(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored recommendations for all users, and the stored error of the method."""
    configure(spark)
    ratings = materialize(latest_ratings(read_source(spark, root, "ratings"), read_source(spark, root, "movies")),
                          "latest-ratings")
    error = materialize(held_out_error(ratings), "recommendation-error")
    return materialize(recommend(ratings), "recommendations"), error


def recommendations_report(spark: SparkSession, root: str) -> DataFrame:
    return write_recommendations(spark, root)[0]
