"""Timestamp buckets and the train / validation / test split.

The split is a pure function of each row's timestamp (the truncated remainder
of ``ts`` by 10), so it needs no shuffle, is reproducible across runs and
partitionings, and lets a filter on ``split`` prune a table written
partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefactor.functions.columns import DEFAULT_BOUNDS, SPLITS, bucket, split_of


def assign_buckets(ratings: DataFrame, modulus: int = 10) -> DataFrame:
    """Every rating with its bucket, the last digit of ``ts`` with the sign kept."""
    return ratings.withColumn("bucket", bucket("ts", modulus))


def split_ratings(ratings: DataFrame, modulus: int = 10, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> DataFrame:
    """Every rating tagged 'train', 'validation' or 'test' by its bucket."""
    return ratings.withColumn("split", split_of(bucket("ts", modulus), bounds))


def split_part(ratings: DataFrame, name: str) -> DataFrame:
    """The rows of one split, without the split column."""
    if "split" not in ratings.columns:
        ratings = split_ratings(ratings)
    return ratings.where(F.col("split") == name).drop("split")


def requesting_users(requests: DataFrame) -> DataFrame:
    """Distinct user ids of a request log."""
    return requests.select("user_id").distinct()


def of_users(ratings: DataFrame, users: DataFrame, shares: int = 16) -> DataFrame:
    """The ratings of the given users. One account may hold a large share of all rows, so each user's are dealt to ``shares`` tasks by movie."""
    share = F.pmod(F.xxhash64("movie_id"), F.lit(shares)).cast("int")
    everywhere = users.select("user_id").distinct().withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return ratings.withColumn("_share", share).join(everywhere, ["user_id", "_share"], "left_semi").select(*ratings.columns)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for large tables of mostly different rows.

    Equal rows are brought together first. Looking for them before that would
    have each task hold nearly all rows it reads, for little gain.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *rows.columns).distinct()


def user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating, from all splits, of the given users (a semi-join, so repeats of a user add nothing)."""
    return split_ratings(ratings).join(users.select("user_id"), "user_id", "left_semi") \
        .select("user_id", "movie_id", "rating", "ts", "split")


def materialise_splits(spark: SparkSession, ratings: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write the history once, partitioned by split, and report what each split holds.

    Later stages read ``path`` with a filter on ``split`` so that only the
    needed partition folders are scanned. Writing to an existing path fails
    unless ``overwrite`` is set.
    """
    (split_ratings(ratings)
     .select("user_id", "movie_id", "rating", "ts", "split")
     .write.mode("overwrite" if overwrite else "errorifexists")
     .partitionBy("split").parquet(path))
    written = spark.read.parquet(path)
    return (written.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users")))


def read_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One split of a table written by :func:`materialise_splits`; only its folder is scanned."""
    return spark.read.parquet(path).where(F.col("split") == name).drop("split")


SPLIT_CASE_SQL = ("CASE WHEN CAST(ts % 10 AS INTEGER) < 6 THEN 'train' "
                  "WHEN CAST(ts % 10 AS INTEGER) < 8 THEN 'validation' ELSE 'test' END")

ASSIGN_BUCKETS_SQL = "SELECT user_id, movie_id, rating, ts, CAST(ts % 10 AS INTEGER) AS bucket FROM movie_ratings"

SPLIT_RATINGS_SQL = f"SELECT user_id, movie_id, rating, ts, {SPLIT_CASE_SQL} AS split FROM movie_ratings"

USER_HISTORY_SQL = f"""
SELECT user_id, movie_id, rating, ts, {SPLIT_CASE_SQL} AS split
FROM movie_ratings WHERE user_id IN (SELECT user_id FROM rec_requests)
"""

MATERIALISE_SPLITS_SQL = f"""
SELECT {SPLIT_CASE_SQL} AS split, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM movie_ratings GROUP BY 1
"""

__all__ = ["SPLITS", "assign_buckets", "split_ratings", "split_part", "requesting_users", "user_history",
           "materialise_splits", "read_split"]
