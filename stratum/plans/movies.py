"""Movie ratings warehouse: staging, dimensions, facts, data tests and analyses.

Raw inputs: ``movies`` (movieId, title, genres), ``ratings`` (userId,
movieId, rating, timestamp in epoch seconds), genome tags (tagId, tag),
genome scores (movieId, tagId, relevance), user tags (userId, ...) and a
release-date seed (movie_id, release_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import from_epoch, split_list, title_case
from stratum.operators.components import connected_components
from stratum.operators.merge import append_new, check_same_columns
from stratum.operators.quality import (check_no_nulls, check_relationship, check_unique,
                                       count_failures, not_null_counts, quality_report)
from stratum.operators.relational import top_k, union_distinct
from stratum.session import configure
from stratum.sources.files import load_seed
from stratum.sources.tables import (append_rows, materialize, read_if_exists, read_source,
                                    write_table)
from stratum.session import work_path

# Epoch-second cutoff separating the pre-loaded fact from the incremental run.
INCREMENTAL_CUTOFF = 1_500_000_000
MIN_RATINGS = 100
TOP_N = 20
# Sketch size for approximate distinct counts: 2^14 registers, about 0.8% error.
HLL_LG_K = 14
# Relative rank accuracy of approximate percentiles: 1 / 10000 of the row count.
PERCENTILE_ACCURACY = 10000


# ---------------------------------------------------------------- staging

def stage_ratings(ratings: DataFrame) -> DataFrame:
    """Renamed ratings with epoch seconds as instants; every row kept."""
    return ratings.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                          F.col("rating"), from_epoch("timestamp").alias("rating_timestamp"))


def stage_movies(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("movieId").alias("movie_id"), "title", "genres")


def stage_genome_tags(tags: DataFrame) -> DataFrame:
    return tags.select(F.col("tagId").alias("tag_id"), "tag")


def stage_genome_scores(scores: DataFrame) -> DataFrame:
    return scores.select(F.col("movieId").alias("movie_id"), F.col("tagId").alias("tag_id"),
                         "relevance")


def staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Expose staged ratings and movies as views; return the staged ratings."""
    configure(spark)
    ratings = stage_ratings(read_source(spark, root, "ratings"))
    movies = stage_movies(read_source(spark, root, "movies"))
    ratings.createOrReplaceTempView("src_ratings")
    movies.createOrReplaceTempView("src_movies")
    return spark.table("src_ratings")


def fact_ratings(staged: DataFrame) -> DataFrame:
    """The rating fact: staged rows with a rating, exact repeats kept."""
    return staged.where(F.col("rating").isNotNull())


# ---------------------------------------------------------------- dimensions

def dim_movies(movies: DataFrame) -> DataFrame:
    """Title-cased title and the genre list split on the literal ``|``."""
    return movies.select(F.col("movieId").alias("movie_id"),
                         title_case("title").alias("movie_title"),
                         split_list("genres", "|").alias("genre_array"), "genres")


def genre_pairs(dim: DataFrame) -> DataFrame:
    return dim.select("movie_id", F.explode("genre_array").alias("genre"))


def dim_users(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every user who rated (any rating, null included) or tagged something."""
    raters = ratings.select(F.col("userId").alias("user_id"))
    taggers = tags.select(F.col("userId").alias("user_id"))
    return union_distinct(raters, taggers).where(F.col("user_id").isNotNull())


def dim_tags(genome_tags: DataFrame) -> DataFrame:
    t = stage_genome_tags(genome_tags)
    return t.select("tag_id", title_case("tag").alias("tag_name"))


def genome_scores(scores: DataFrame) -> DataFrame:
    """Positive relevance only, rounded half up to four places."""
    s = stage_genome_scores(scores)
    return s.where(F.col("relevance") > 0).select(
        "movie_id", "tag_id", F.round("relevance", 4).alias("relevance_score"))


# ---------------------------------------------------------------- facts

def ratings_incremental(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Rows to append: staged non-null ratings strictly after the target's
    latest timestamp (everything when the target is empty). Refuses a source
    whose columns differ from the target's."""
    rows = fact_ratings(source)
    if target is not None:
        check_same_columns(target.schema, rows.schema)
    return append_new(target, rows, "rating_timestamp")


def incremental_run(spark: SparkSession, root: str, cutoff: int = INCREMENTAL_CUTOFF) -> DataFrame:
    """Pre-load the fact with ratings before ``cutoff``, then run one
    incremental append of all staged ratings; return the fact table."""
    configure(spark)
    staged = stage_ratings(read_source(spark, root, "ratings"))
    path = work_path(spark, "fct_ratings")
    initial = fact_ratings(staged).where(F.col("rating_timestamp") < F.timestamp_seconds(
        F.lit(cutoff)))
    write_table(initial, path)
    target = spark.read.parquet(path)
    append_rows(ratings_incremental(target, staged), path)
    return spark.read.parquet(path)


def release_mart(fact: DataFrame, seed: DataFrame) -> DataFrame:
    """Flag each rating ``known`` when the seed has the movie's release date."""
    dates = seed.select(F.col("movie_id").cast("bigint").alias("_seed_movie"),
                        F.col("release_date")).where(F.col("release_date").isNotNull())
    dates = dates.select("_seed_movie").distinct()
    joined = fact.join(dates, fact["movie_id"] == dates["_seed_movie"], "left")
    return joined.select("user_id", "movie_id", "rating", "rating_timestamp",
                         F.when(F.col("_seed_movie").isNotNull(), "known").otherwise("unknown")
                         .alias("release_info_available"))


def release_mart_table(spark: SparkSession, root: str, seed_path: str) -> DataFrame:
    configure(spark)
    seed = materialize(load_seed(spark, seed_path), "seed_movie_release_dates")
    fact = fact_ratings(stage_ratings(read_source(spark, root, "ratings")))
    return materialize(release_mart(fact, seed), "mart_movie_releases")


# ---------------------------------------------------------------- analyses

def top_rated(fact: DataFrame, dim: DataFrame, min_ratings: int = MIN_RATINGS,
              k: int = TOP_N) -> DataFrame:
    """Best mean rating among movies with more than ``min_ratings`` ratings.
    Ratings are aggregated per movie before the join."""
    per_movie = fact.groupBy("movie_id").agg(F.avg("rating").alias("average_rating"),
                                             F.count(F.lit(1)).alias("total_ratings"))
    popular = per_movie.where(F.col("total_ratings") > min_ratings)
    named = popular.join(dim.select("movie_id", "movie_title"), "movie_id")
    order = [F.col("average_rating").desc(), F.col("movie_id").asc()]
    return top_k(named, order, k).select("movie_id", "movie_title", "average_rating",
                                         "total_ratings")


def genre_ratings(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean rating and rated-movie count per genre. Ratings are summed per
    movie first, so the join touches one row per movie and genre."""
    per_movie = fact.groupBy("movie_id").agg(F.sum("rating").alias("_s"),
                                             F.count(F.lit(1)).alias("_n"))
    pairs = genre_pairs(dim).distinct()
    j = per_movie.join(pairs, "movie_id")
    return j.groupBy("genre").agg((F.sum("_s") / F.sum("_n")).alias("average_rating"),
                                  F.count_distinct("movie_id").alias("total_movies"))


def user_engagement(fact: DataFrame, k: int = TOP_N) -> DataFrame:
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("number_of_ratings"),
                                           F.avg("rating").alias("average_rating_given"))
    return top_k(per_user, [F.col("number_of_ratings").desc(), F.col("user_id").asc()], k)


def releases_by_year(seed: DataFrame) -> DataFrame:
    return (seed.where(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").cast("int").alias("release_year"))
            .agg(F.count_distinct("movie_id").alias("movies_released"))
            .orderBy("release_year"))


def with_tags(movies: DataFrame, scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Each movie with each of its scored tags; untagged movies kept once."""
    m = dim_movies(movies).select("movie_id", "movie_title", "genres")
    joined = m.join(scores, "movie_id", "left").join(tags, "tag_id", "left")
    return joined.select("movie_id", "movie_title", "genres", "tag_name", "relevance_score")


def tag_relevance(scores: DataFrame, tags: DataFrame, k: int = TOP_N) -> DataFrame:
    j = scores.join(tags, "tag_id")
    agg = j.groupBy("tag_name").agg(F.avg("relevance_score").alias("avg_relevance"),
                                    F.count_distinct("movie_id").alias("movies_tagged"))
    return top_k(agg, [F.col("avg_relevance").desc(), F.col("tag_name").asc_nulls_last()], k)


def rating_orphans(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the movie table, with their rating counts."""
    per_movie = fact.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("failing_rows"))
    known = movies.select(F.col("movieId").alias("movie_id"))
    return per_movie.join(known, "movie_id", "left_anti")


def distinct_raters_approx(fact: DataFrame, dim: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct raters per genre.

    One HLL sketch per movie is built map-side from the ratings, the small
    sketches are joined to the movie's genres and merged per genre, so the
    ratings are never multiplied by their genres.
    """
    sketches = fact.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sk"))
    pairs = genre_pairs(dim).distinct()
    merged = sketches.join(pairs, "movie_id").groupBy("genre").agg(
        F.hll_union_agg("_sk").alias("_sk"))
    return merged.select("genre", F.hll_sketch_estimate("_sk").cast("bigint").alias("approx_users"))


def rating_quantiles_approx(fact: DataFrame, min_ratings: int = MIN_RATINGS,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    q = fact.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"))
    return q.where(F.col("_n") > min_ratings).select(
        "movie_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ---------------------------------------------------------------- data tests

def data_tests(movies_dim: DataFrame, users_dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Failure counts of the model tests with severity and pass/fail status."""
    parts = [
        not_null_counts(movies_dim, "dim_movies", ["movie_id", "movie_title", "genres"]),
        not_null_counts(users_dim, "dim_users", ["user_id"]),
        not_null_counts(fct, "fct_ratings", ["user_id", "movie_id", "rating",
                                             "rating_timestamp"]),
        count_failures(check_unique(movies_dim, "movie_id"), "unique:dim_movies.movie_id"),
        count_failures(check_unique(users_dim, "user_id"), "unique:dim_users.user_id"),
        count_failures(check_relationship(fct, "movie_id", movies_dim, "movie_id"),
                       "relationship:fct_ratings.movie_id"),
    ]
    report = quality_report(parts)
    return report.select(F.col("check_name").alias("test_name"), "severity", "failures",
                         F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def scores_no_nulls(scores: DataFrame) -> DataFrame:
    return check_no_nulls(scores)


# ---------------------------------------------------------------- query entry points

def _ratings(spark, root):
    return read_source(configure(spark), root, "ratings")


def _movies(spark, root):
    return read_source(configure(spark), root, "movies")


def staging_report(spark, root): return staging_views(spark, root)


def dim_movies_table(spark, root):
    return materialize(dim_movies(_movies(spark, root)), "dim_movies")


def genre_pairs_report(spark, root): return genre_pairs(dim_movies(_movies(spark, root)))


def top_rated_report(spark, root):
    return top_rated(fact_ratings(stage_ratings(_ratings(spark, root))),
                     dim_movies(_movies(spark, root)))


def genre_ratings_report(spark, root):
    return genre_ratings(fact_ratings(stage_ratings(_ratings(spark, root))),
                         dim_movies(_movies(spark, root)))


def user_engagement_report(spark, root):
    return user_engagement(fact_ratings(stage_ratings(_ratings(spark, root))))


def rating_orphans_report(spark, root):
    return rating_orphans(fact_ratings(stage_ratings(_ratings(spark, root))), _movies(spark, root))


def distinct_raters_report(spark, root):
    return distinct_raters_approx(fact_ratings(stage_ratings(_ratings(spark, root))),
                                  dim_movies(_movies(spark, root)))


def rating_quantiles_report(spark, root):
    return rating_quantiles_approx(fact_ratings(stage_ratings(_ratings(spark, root))))


def data_tests_report(spark: SparkSession, root: str, tags: DataFrame) -> DataFrame:
    ratings = _ratings(spark, root)
    return data_tests(dim_movies(_movies(spark, root)), dim_users(ratings, tags),
                      fact_ratings(stage_ratings(ratings)))


def ratings_stream(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Stream ratings files into the fact table: each micro-batch is one
    incremental run against the table left by earlier batches (schema
    checked, only rows past its latest timestamp appended). Restarts resume
    from the checkpoint."""
    from stratum.streaming.ingest import (AVAILABLE_NOW, consume_appends, read_batches,
                                          table_stream)
    configure(spark)
    schema = spark.read.parquet(f"{root}/ratings.parquet").schema
    fact_path = work_path(spark, "fct_ratings_stream")
    checkpoint = work_path(spark, "checkpoint-ratings")
    fact_schema = fact_ratings(stage_ratings(spark.createDataFrame([], schema))).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = stage_ratings(batch)
        target = None
        if read_if_exists(spark, fact_path) is not None:
            target = read_batches(spark, fact_path, fact_schema, before=batch_id).drop("_batch")
        new = ratings_incremental(target, staged)
        new.write.mode("overwrite").parquet(f"{fact_path}/_batch={batch_id}")

    for _ in range(runs):
        stream = table_stream(spark, root, "ratings")
        consume_appends(stream, apply, checkpoint, AVAILABLE_NOW)
    return read_batches(spark, fact_path, fact_schema).drop("_batch")


def stage_links(links: DataFrame) -> DataFrame:
    return links.select(F.col("movieId").alias("movie_id"), F.col("imdbId").alias("imdb_id"),
                        F.col("tmdbId").alias("tmdb_id"))


def merged_films(movies: DataFrame, links: DataFrame, fact: DataFrame) -> DataFrame:
    """Movies that are one film, and the film's rating over all its movie ids.

    Movies with a common outside id are one film, as are chains of them. Each is
    tied to the smallest movie with that id, never to every other one, and
    ratings are summed per movie before they meet their film.
    """
    ids = movies.select(F.col("movieId").alias("movie_id")).distinct()
    known = materialize(links.join(ids, "movie_id", "left_semi"), "links")
    ties = []
    for outside in ("imdb_id", "tmdb_id"):
        named = known.where(F.col(outside).isNotNull())
        first = named.groupBy(outside).agg(F.min("movie_id").alias("b"))
        ties.append(named.join(first, outside).select(F.col("movie_id").alias("a"), "b"))
    roots = connected_components(ties[0].unionAll(ties[1]))
    rated = fact.groupBy("movie_id").agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    member = materialize(
        ids.join(roots.withColumnRenamed("node", "movie_id"), "movie_id", "left").join(rated, "movie_id", "left")
        .select("movie_id", F.coalesce("root", "movie_id").alias("film_id"), "_sum", "_n"), "film-members")
    films = member.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("film_movies"), F.coalesce(F.sum("_n"), F.lit(0)).alias("total_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("average_rating"))
    return member.select("movie_id", "film_id").join(films, "film_id").select(
        "movie_id", "film_id", "film_movies", "total_ratings", "average_rating")


def merged_films_report(spark: SparkSession, root: str) -> DataFrame:
    links = materialize(stage_links(read_source(configure(spark), root, "links")), "stg_links")
    return merged_films(_movies(spark, root), links, fact_ratings(stage_ratings(_ratings(spark, root))))


TAG_KEY = ("user_id", "movie_id", "tag")


def stage_tags(tags: DataFrame) -> DataFrame:
    """Named columns and a timestamp for the exported user tags; null tags are left out."""
    return tags.where(F.col("tag").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "tag",
        F.timestamp_seconds("timestamp").cast("timestamp_ntz").alias("tag_timestamp"),
        F.col("exportedAt").cast("timestamp_ntz").alias("seen_at"))


def apply_tag_export(history: DataFrame, export: DataFrame, at) -> DataFrame:
    """The tag history after one full export, taken at ``at``.

    New keys and newer timestamps open a version and close the one before it;
    keys that the export lacks are closed. Versions of a key never overlap: one
    starts no earlier than the last began and, after a deletion, than it ended.
    """
    now = F.lit(at).cast("timestamp_ntz")
    found = export.groupBy(*TAG_KEY).agg(F.max("tag_timestamp").alias("_set"))
    last = history.groupBy(*TAG_KEY).agg(
        F.max_by(F.struct("tag_timestamp", "valid_from", "valid_to"), "seen_at").alias("_last"))
    both = last.join(found, list(TAG_KEY), "full")
    is_open = F.col("_last").isNotNull() & F.col("_last.valid_to").isNull()
    opens = F.col("_set").isNotNull() & (~is_open | (F.col("_set") > F.col("_last.tag_timestamp")))
    starts = F.greatest("_set", "_last.valid_from", "_last.valid_to")
    closes = F.when(opens, starts).when(F.col("_set").isNull(), F.greatest("_last.valid_from", now))
    changes = both.select(*TAG_KEY, "_set", opens.alias("_opens"), starts.alias("_starts"),
                          F.when(is_open, closes).alias("_closes"))
    kept = history.join(changes.where("_closes is not null").select(*TAG_KEY, "_closes"),
                        list(TAG_KEY), "left").withColumn("valid_to", F.coalesce("valid_to", "_closes"))
    opened = changes.where("_opens").select(
        F.sha2(F.to_json(F.struct(*TAG_KEY)), 256).alias("row_key"), *TAG_KEY,
        F.col("_set").alias("tag_timestamp"), now.alias("seen_at"), F.col("_starts").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return kept.select(*opened.columns).unionByName(opened)


def tag_history(spark: SparkSession, root: str) -> DataFrame:
    """History of user tags over all exports, oldest first, stored after each one."""
    staged = stage_tags(read_source(configure(spark), root, "tags"))
    exports = sorted(r[0] for r in read_source(spark, root, "tags").select(
        F.col("exportedAt").cast("timestamp_ntz")).distinct().collect())
    history = spark.createDataFrame([], TAG_HISTORY)
    for at in exports:
        history = materialize(apply_tag_export(history, staged.where(F.col("seen_at") == F.lit(at)), at),
                              "tag-history")
    return history


TAG_HISTORY = ("row_key string, user_id bigint, movie_id bigint, tag string, tag_timestamp timestamp_ntz, "
               "seen_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")


# DuckDB statements over the raw ``ratings`` and ``movies`` tables stating
# what the analyses return; used to test the Spark jobs.
STAGED_RATINGS_SQL = """
SELECT userId AS user_id, movieId AS movie_id, rating,
       make_timestamptz("timestamp" * 1000000) AS rating_timestamp
FROM ratings
"""

MOST_ACTIVE_USERS_SQL = """
SELECT userId AS user_id, count(*)::BIGINT AS number_of_ratings,
       avg(rating) AS average_rating_given
FROM ratings WHERE rating IS NOT NULL
GROUP BY userId ORDER BY number_of_ratings DESC, user_id LIMIT 20
"""

ORPHAN_RATINGS_SQL = """
SELECT r.movieId AS movie_id, count(*)::BIGINT AS failing_rows
FROM ratings r
WHERE r.rating IS NOT NULL AND r.movieId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
GROUP BY r.movieId
"""

GENRE_PAIRS_SQL = """
SELECT movieId AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
"""

GENRE_RATINGS_SQL = """
WITH pairs AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT p.genre, avg(r.rating) AS average_rating, count(DISTINCT r.movieId)::BIGINT AS total_movies
FROM ratings r JOIN pairs p ON p.movieId = r.movieId
WHERE r.rating IS NOT NULL
GROUP BY p.genre
"""
