"""Approximate statistics over the full rating history, for dashboards.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
aggregate buffers of fixed size merged across partitions, so memory per group
does not grow with the data.

Heavy hitters use a Misra-Gries summary per partition: each task keeps at
most ``counters`` counters, so a task's output is bounded however many
distinct movies it sees, and merged summaries undercount any movie by at most
``rows / (counters + 1)``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation targets of the HyperLogLog++ sketches.
STATS_RSD = 0.01
PER_MOVIE_RSD = 0.02


def approx_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.approx_count_distinct("user_id", STATS_RSD).alias("approx_users"),
                       F.approx_count_distinct("movie_id", STATS_RSD).alias("approx_movies"))


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.approx_count_distinct("user_id", PER_MOVIE_RSD).alias("approx_users"),
                                           F.count(F.lit(1)).alias("n_ratings"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile per movie; the rank error is at most n / ``accuracy``.

    1000 keeps the error a tenth of a percent of each movie's ratings while
    the per-movie summary stays a few thousand entries at most, however many
    ratings the movie has.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (ratings.groupBy("movie_id").agg(q.alias("q"), F.count(F.lit(1)).alias("n_ratings"))
            .select("movie_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n_ratings"))


def _misra_gries(counters: int):
    def run(batches):
        summary: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ids, counts = np.unique(pdf["movie_id"].to_numpy(), return_counts=True)
            for key, c in zip(ids.tolist(), counts.tolist()):
                summary[key] = summary.get(key, 0) + c
            if len(summary) > counters:
                values = np.fromiter(summary.values(), dtype=np.int64, count=len(summary))
                cut = np.partition(values, len(values) - counters - 1)[len(values) - counters - 1]
                summary = {key: c - cut for key, c in summary.items() if c > cut}
        if summary:
            yield pd.DataFrame({"movie_id": np.fromiter(summary.keys(), dtype=np.int64, count=len(summary)),
                                "approx": np.fromiter(summary.values(), dtype=np.int64, count=len(summary))})

    return run


def approx_heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.01, tolerance: float = 0.0005) -> DataFrame:
    """Movies holding at least ``min_share`` of all rows, found from bounded per-task summaries.

    Counter count is chosen so each estimate is within ``tolerance`` of all
    rows; movies are reported when the estimate clears ``min_share`` less
    that tolerance, which keeps every true heavy hitter and none below
    ``min_share - 2 * tolerance``.
    """
    total = ratings.count()
    if total == 0:
        return ratings.sparkSession.createDataFrame([], "movie_id bigint, approx_ratings bigint")
    counters = int(math.ceil(1.0 / tolerance))
    summaries = ratings.select("movie_id").mapInPandas(_misra_gries(counters), "movie_id bigint, approx bigint")
    merged = summaries.groupBy("movie_id").agg(F.sum("approx").alias("approx_ratings"))
    return merged.where(F.col("approx_ratings") >= F.lit((min_share - tolerance) * total)) \
        .select("movie_id", "approx_ratings")
