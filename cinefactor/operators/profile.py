"""Profiles of the rating history: counts, per-movie and per-user summaries, quality checks.

Each report is one or two grouped aggregates. Spark runs them with a partial
aggregate before the shuffle, so a hot key (an import account holding a large
share of all rows) is collapsed on the map side instead of landing whole in
one task. Distinct counts inside a group are planned as a two-level aggregate
keyed first by (group, value), which spreads a hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.functions.columns import SPLITS, utc_month
from cinefactor.operators.catalog import dedupe_catalog, movie_genre_names
from cinefactor.operators.splits import SPLIT_CASE_SQL, split_ratings

def _n():
    return F.count(F.lit(1))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Row count and exact distinct users and rated movies, in one pass."""
    return ratings.agg(_n().alias("n_ratings"),
                       F.countDistinct("user_id").alias("n_users"),
                       F.countDistinct("movie_id").alias("n_movies"))


def _split_count_columns(split_col: str = "split") -> list:
    return [F.count_if(F.col(split_col) == name).alias(f"n_{name}") for name in SPLITS]


def split_counts(ratings: DataFrame) -> DataFrame:
    """Exactly three rows, one per split, with 0 for an empty split."""
    one_row = split_ratings(ratings).agg(*_split_count_columns())
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("split"), F.col(f"n_{name}").alias("n_ratings")) for name in SPLITS
    ])).alias("s")).select("s.split", "s.n_ratings")


def profile_and_split(ratings: DataFrame) -> DataFrame:
    """The job's first report: counts of rows, users, movies and each split, from one scan."""
    return split_ratings(ratings).agg(
        _n().alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        *_split_count_columns())


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        _n().alias("n_ratings"), F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        _n().alias("n_ratings"), F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    return split_ratings(ratings).groupBy("split", "rating").agg(_n().alias("n_ratings"))


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Monthly volume, raters, first-time raters and mean rating (UTC months)."""
    monthly = ratings.withColumn("month", utc_month("ts"))
    per_month = monthly.groupBy("month").agg(
        _n().alias("n_ratings"), F.countDistinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating"))
    first_seen = (ratings.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
                  .groupBy(utc_month("first_ts").alias("month")).agg(_n().alias("new_users")))
    return (per_month.join(first_seen, "month", "left")
            .select("month", "n_ratings", "n_users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
                    "mean_rating"))


def heavy_user_report(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Users holding at least ``min_share`` of all rows, with their repeated rows.

    The total is one scalar computed first; the per-user aggregate then needs
    no join to it. At most ``1 / min_share`` users can qualify, so unless the
    share is tiny they are broadcast and only their own ratings are shuffled.
    """
    total = ratings.count()
    if total == 0:
        return ratings.sparkSession.createDataFrame(
            [], "user_id bigint, n_ratings bigint, share double, n_movies bigint, repeat_rows bigint")
    per_user = ratings.groupBy("user_id").agg(_n().alias("n_ratings"))
    heavy = per_user.where((F.col("n_ratings") / F.lit(float(total))) >= F.lit(min_share))
    users = heavy.select("user_id")
    if min_share >= 1e-6:
        users = F.broadcast(users)
    detail = (ratings.join(users, "user_id", "left_semi")
              .groupBy("user_id").agg(F.countDistinct("movie_id").alias("n_movies"),
                                      F.countDistinct("movie_id", "rating", "ts").alias("n_distinct")))
    return (heavy.join(detail, "user_id")
            .select("user_id", "n_ratings", (F.col("n_ratings") / F.lit(float(total))).alias("share"),
                    "n_movies", (F.col("n_ratings") - F.col("n_distinct")).alias("repeat_rows")))


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of suspect rows: exact repeats, re-rated pairs, out-of-range ratings and times, unknown movies.

    Rows are shuffled once, by pair, which serves both kinds of repeats. Unknown movies are looked up once a movie.
    """
    rating = F.col("rating")
    out_of_range = (rating < 0.5) | (rating > 5) | ((rating * 2) != F.floor(rating * 2))
    bad_ts = (F.col("ts") <= 0) | (F.col("ts") >= F.lit(2 ** 31))
    partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = ratings.repartition(partitions, "user_id", "movie_id").groupBy("user_id", "movie_id", "rating", "ts").agg(_n().alias("n"))
    whole = F.count_if(rating.isNotNull() & F.col("ts").isNotNull())
    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum("n").alias("n"), whole.alias("n_whole"),
        F.sum(F.when(out_of_range, F.col("n"))).alias("out_of_range"), F.sum(F.when(bad_ts, F.col("n"))).alias("bad_ts"))
    paired = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0))

    counts = pairs.agg(
        total("n").alias("n_rows"),
        (total("n") - total(F.when(paired, F.col("n_whole")))).alias("exact_repeats"),
        (total("n") - F.count_if(paired)).alias("repeated_pairs"),
        total("out_of_range").alias("out_of_range"), total("bad_ts").alias("bad_ts"))
    unknown = (ratings.groupBy("movie_id").agg(_n().alias("n")).join(movies.select("movie_id"), "movie_id", "left_anti")
               .agg(total("n").alias("unknown_movie")))
    return counts.crossJoin(unknown)


def ratings_for_unknown_movies(ratings: DataFrame, movies: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    unknown = ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
    per_movie = unknown.groupBy("movie_id").agg(_n().alias("n_ratings"), F.countDistinct("user_id").alias("n_users"))
    vec_ids = movie_vectors.select(F.col("id").alias("movie_id"), F.lit(True).alias("has_vector"))
    return (per_movie.join(vec_ids, "movie_id", "left")
            .select("movie_id", "n_ratings", "n_users", F.coalesce("has_vector", F.lit(False)).alias("has_vector")))


def cold_start_report(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """Users and movies with ratings but no factor vector."""
    users = (ratings.groupBy("user_id").agg(_n().alias("n_ratings"))
             .join(user_vectors.select(F.col("id").alias("user_id")), "user_id", "left_anti")
             .select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "n_ratings"))
    items = (ratings.groupBy("movie_id").agg(_n().alias("n_ratings"))
             .join(movie_vectors.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")
             .select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "n_ratings"))
    return users.unionByName(items)


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` catalog movies with the most distinct raters (a top-n report)."""
    catalog = dedupe_catalog(movies)
    counts = (ratings.join(catalog.select("movie_id"), "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.countDistinct("user_id").alias("n_users"), _n().alias("n_ratings")))
    top = counts.orderBy(F.col("n_users").desc(), F.col("movie_id")).limit(n)
    return (top.join(catalog, "movie_id")
            .withColumn("position", F.row_number().over(
                Window.orderBy(F.col("n_users").desc(), F.col("movie_id"))))
            .select("position", "movie_id", "title", "n_users", "n_ratings"))



def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The current rating of each (user, movie): greatest ts, then greatest rating; with the event count."""
    per_time = ratings.groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"), _n().alias("n"))
    return (per_time.groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts"), F.sum("n").alias("n_events")))


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating per genre name.

    Row counts and rating sums are reduced to one row per movie before the
    genre expansion; distinct raters go through distinct (genre, user) pairs.
    """
    genres = movie_genre_names(dedupe_catalog(movies))
    per_movie = ratings.groupBy("movie_id").agg(_n().alias("n"), F.sum("rating").alias("s"))
    sums = (per_movie.join(genres, "movie_id")
            .groupBy("genre").agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("sum_rating")))
    raters = (ratings.select("user_id", "movie_id").join(genres, "movie_id")
              .groupBy("genre").agg(F.countDistinct("user_id").alias("n_users")))
    return (sums.join(raters, "genre")
            .select("genre", "n_ratings", "n_users", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating")))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre name: movies rated and the mean of their current ratings."""
    current = latest_rating_per_pair(ratings)
    genres = movie_genre_names(dedupe_catalog(movies))
    return (current.join(genres, "movie_id")
            .groupBy("user_id", "genre").agg(_n().alias("n_movies"), F.avg("rating").alias("mean_rating")))


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, n: int = 10, min_users: int = 20) -> DataFrame:
    """Per genre name, the ``n`` movies with the highest mean current rating among those with enough raters."""
    catalog = dedupe_catalog(movies)
    current = latest_rating_per_pair(ratings)
    per_movie = (current.groupBy("movie_id")
                 .agg(F.avg("rating").alias("mean_rating"), _n().alias("n_users"))
                 .where(F.col("n_users") >= min_users))
    ranked = (per_movie.join(catalog, "movie_id")
              .select("movie_id", "title", "mean_rating", "n_users",
                      F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
              .withColumn("position", F.row_number().over(
                  Window.partitionBy("genre").orderBy(F.col("mean_rating").desc(), F.col("movie_id")))))
    return ranked.where(F.col("position") <= n).select("genre", "position", "movie_id", "title", "mean_rating",
                                                        "n_users")


# DuckDB statements stating what each report returns, over tables registered under their names.

CATALOG_CTE = """catalog AS (
  SELECT movie_id, max_by(title, (title, genres)) AS title, max_by(genres, (title, genres)) AS genres
  FROM movies GROUP BY movie_id)"""

RATING_STATS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM movie_ratings"""

SPLIT_COUNTS_SQL = f"""
WITH s AS (SELECT {SPLIT_CASE_SQL} AS split FROM movie_ratings)
SELECT names.split, (SELECT count(*) FROM s WHERE s.split = names.split) AS n_ratings
FROM (VALUES ('train'), ('validation'), ('test')) names(split)"""

PROFILE_AND_SPLIT_SQL = f"""
WITH s AS (SELECT *, {SPLIT_CASE_SQL} AS split FROM movie_ratings)
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'validation') AS n_validation,
       count(*) FILTER (WHERE split = 'test') AS n_test
FROM s"""

MOVIE_RATING_SUMMARY_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings GROUP BY movie_id"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM movie_ratings GROUP BY user_id"""

RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT {SPLIT_CASE_SQL} AS split, rating, count(*) AS n_ratings FROM movie_ratings GROUP BY 1, 2"""

RATINGS_PER_MONTH_SQL = """
WITH r AS (SELECT *, date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS month
           FROM movie_ratings),
first AS (SELECT user_id, min(month) AS month FROM r GROUP BY user_id),
newu AS (SELECT month, count(*) AS new_users FROM first GROUP BY month)
SELECT CAST(r.month AS DATE) AS month, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       coalesce(any_value(newu.new_users), 0) AS new_users, avg(rating) AS mean_rating
FROM r LEFT JOIN newu ON r.month = newu.month GROUP BY r.month"""

HEAVY_USER_REPORT_SQL = """
WITH tot AS (SELECT count(*) AS n FROM movie_ratings)
SELECT user_id, count(*) AS n_ratings, count(*) / any_value(tot.n) AS share,
       count(DISTINCT movie_id) AS n_movies,
       count(*) - count(DISTINCT (movie_id, rating, ts)) AS repeat_rows
FROM movie_ratings, tot GROUP BY user_id HAVING count(*) / any_value(tot.n) >= 0.001"""

RATING_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)) AS exact_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)) AS repeated_pairs,
       count(*) FILTER (WHERE rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2)) AS out_of_range,
       count(*) FILTER (WHERE ts <= 0 OR ts >= 2147483648) AS bad_ts,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie
FROM movie_ratings"""

RATINGS_FOR_UNKNOWN_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       movie_id IN (SELECT id FROM movie_vectors) AS has_vector
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

COLD_START_REPORT_SQL = """
SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings FROM movie_ratings
WHERE user_id NOT IN (SELECT id FROM user_vectors) GROUP BY user_id
UNION ALL
SELECT 'movie' AS side, movie_id AS id, count(*) AS n_ratings FROM movie_ratings
WHERE movie_id NOT IN (SELECT id FROM movie_vectors) GROUP BY movie_id"""

MOST_RATED_MOVIES_SQL = f"""
WITH {CATALOG_CTE},
counts AS (SELECT movie_id, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings FROM movie_ratings
           WHERE movie_id IN (SELECT movie_id FROM catalog) GROUP BY movie_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_users DESC, movie_id) AS position FROM counts)
SELECT CAST(position AS INTEGER) AS position, r.movie_id, c.title, n_users, n_ratings
FROM ranked r JOIN catalog c USING (movie_id) WHERE position <= 20"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, max_by(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_events
FROM movie_ratings GROUP BY user_id, movie_id"""

GENRE_POPULARITY_SQL = f"""
WITH {CATALOG_CTE},
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog)
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM movie_ratings JOIN g USING (movie_id) GROUP BY genre"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {CATALOG_CTE},
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog),
cur AS ({LATEST_RATING_PER_PAIR_SQL})
SELECT user_id, genre, count(*) AS n_movies, avg(rating) AS mean_rating
FROM cur JOIN g USING (movie_id) GROUP BY user_id, genre"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {CATALOG_CTE},
cur AS ({LATEST_RATING_PER_PAIR_SQL}),
pm AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_users FROM cur GROUP BY movie_id
       HAVING count(*) >= 20),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog),
ranked AS (SELECT g.genre, pm.movie_id, c.title, pm.mean_rating, pm.n_users,
                  row_number() OVER (PARTITION BY g.genre ORDER BY pm.mean_rating DESC, pm.movie_id) AS position
           FROM pm JOIN catalog c USING (movie_id) JOIN g USING (movie_id))
SELECT genre, CAST(position AS INTEGER) AS position, movie_id, title, mean_rating, n_users
FROM ranked WHERE position <= 10"""
