"""Movie-to-movie similarity: nearest factor vectors and movies co-rated by the most users.

Nearest neighbours use the blocked top-k operator with cosine scores.

Co-rated pair counts are the off-diagonal entries of X^T X for the binary
user x movie matrix X. They are computed per partition of users as a dense
Gram matrix over a set of candidate movies and summed across partitions, so
a user is one row of X however many movies they rated and no per-user pair
list is ever emitted. The candidate set is pruned exactly: the top pairs
among the most popular movies give a lower bound L on the n-th best count,
and a pair can only reach L if both its movies have at least L raters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.functions.columns import squared_norm
from cinefactor.operators.topk import top_k_by_dot


def similar_movies(movie_vectors: DataFrame, k: int = 10, rank: int = 8) -> DataFrame:
    """For each movie with a non-zero vector, the ``k`` other movies of highest cosine, ties by smaller id."""
    nonzero = movie_vectors.where(squared_norm("features", rank) > 0).select("id", "features")
    out = top_k_by_dot(nonzero, nonzero, k, query_col="movie_id", target_col="similar_id", cosine=True,
                       exclude_self=True)
    return out.select("movie_id", "position", "similar_id", F.col("score").alias("similarity"))


def _gram_function(n_candidates: int, user_chunk: int = 2048, tile: int = 2048):
    def run(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        users, rows = np.unique(pdf["user_id"].to_numpy(), return_inverse=True)
        cols = pdf["idx"].to_numpy(dtype=np.int64)
        order = np.argsort(rows, kind="stable")
        rows, cols = rows[order], cols[order]
        bounds = np.searchsorted(rows, np.arange(0, len(users) + user_chunk, user_chunk))
        for t0 in range(0, n_candidates, tile):
            t1 = min(n_candidates, t0 + tile)
            gram = np.zeros((n_candidates, t1 - t0), dtype=np.float64)
            for c in range(len(bounds) - 1):
                lo, hi = bounds[c], bounds[c + 1]
                if lo >= hi:
                    continue
                r = rows[lo:hi] - rows[lo]
                x = np.zeros((r.max() + 1, n_candidates), dtype=np.float32)
                x[r, cols[lo:hi]] = 1.0
                gram += x.T.astype(np.float64) @ x[:, t0:t1].astype(np.float64)
            a, b = np.nonzero(gram)
            b = b + t0
            keep = a < b
            if keep.any():
                yield pd.DataFrame({"a": a[keep].astype(np.int64), "b": b[keep].astype(np.int64),
                                    "n": gram[a[keep], b[keep] - t0].astype(np.int64)})

    return run


def pair_counts(user_movies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Users in common for every pair of candidate movies with at least one: ``(movie_a, movie_b, n_common)``.

    ``user_movies`` holds distinct (user_id, movie_id); ``candidates`` holds
    ``movie_id``. Candidate count sizes the per-partition Gram matrix.
    """
    indexed = candidates.select("movie_id").distinct() \
        .withColumn("idx", (F.row_number().over(Window.orderBy("movie_id")) - 1).cast("bigint"))
    n_candidates = indexed.count()
    if n_candidates < 2:
        return user_movies.sparkSession.createDataFrame([], "movie_a bigint, movie_b bigint, n_common bigint")
    rows = user_movies.join(indexed, "movie_id").select("user_id", "idx")
    partials = (rows.repartition("user_id")
                .mapInPandas(_gram_function(n_candidates), "a bigint, b bigint, n bigint"))
    summed = partials.groupBy("a", "b").agg(F.sum("n").alias("n_common"))
    ia = indexed.select(F.col("idx").alias("a"), F.col("movie_id").alias("movie_a"))
    ib = indexed.select(F.col("idx").alias("b"), F.col("movie_id").alias("movie_b"))
    return summed.join(ia, "a").join(ib, "b").select("movie_a", "movie_b", "n_common")


def co_rated_movie_pairs(ratings: DataFrame, catalog_ids: DataFrame, n: int = 100, seed_movies: int = 32) -> DataFrame:
    """The ``n`` pairs of catalog movies (movie_a < movie_b) rated by the most users in common."""
    ids = catalog_ids.select("movie_id").distinct()
    user_movies = ratings.select("user_id", "movie_id").join(ids, "movie_id", "left_semi").distinct().persist()
    try:
        popularity = user_movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users")).persist()
        seeds = popularity.orderBy(F.col("n_users").desc(), F.col("movie_id")).limit(seed_movies)
        seed_pairs = pair_counts(user_movies.join(seeds.select("movie_id"), "movie_id", "left_semi"), seeds)
        bound_row = (seed_pairs.orderBy(F.col("n_common").desc()).limit(n)
                     .agg(F.count(F.lit(1)).alias("c"), F.min("n_common").alias("m")).first())
        bound = int(bound_row["m"]) if bound_row["c"] >= n else 1
        candidates = popularity.where(F.col("n_users") >= bound).select("movie_id")
        counts = pair_counts(user_movies.join(candidates, "movie_id", "left_semi"), candidates)
        top = counts.orderBy(F.col("n_common").desc(), F.col("movie_a"), F.col("movie_b")).limit(n).persist()
        found = top.count()
        if found < n:
            top = top.unionByName(_zero_pairs(ids, top, found, n - found)).persist()
    finally:
        user_movies.unpersist()
    order = Window.orderBy(F.col("n_common").desc(), F.col("movie_a"), F.col("movie_b"))
    return top.select(F.row_number().over(order).alias("position"), "movie_a", "movie_b", "n_common")


def _zero_pairs(ids: DataFrame, nonzero: DataFrame, found: int, needed: int) -> DataFrame:
    """The first ``needed`` catalog pairs by (movie_a, movie_b) with no user in common.

    Only used when fewer pairs than asked for share a user, all ``found`` of
    them listed in ``nonzero``. The smallest id makes ``found + needed`` pairs
    with the next ids, and no more than ``found`` of these are non-zero, so the
    first ``needed`` zero pairs lie among the ``found + needed + 1`` smallest ids.
    """
    head = ids.orderBy("movie_id").limit(found + needed + 1)
    a, b = head.select(F.col("movie_id").alias("movie_a")), head.select(F.col("movie_id").alias("movie_b"))
    pairs = a.join(b, F.col("movie_a") < F.col("movie_b"))
    return (pairs.join(nonzero.select("movie_a", "movie_b"), ["movie_a", "movie_b"], "left_anti")
            .orderBy("movie_a", "movie_b").limit(needed)
            .select("movie_a", "movie_b", F.lit(0).cast("bigint").alias("n_common")))


SIMILAR_MOVIES_SQL = """
WITH v AS (SELECT id, features FROM movie_vectors WHERE list_dot_product(features, features) > 0),
s AS (SELECT a.id AS movie_id, b.id AS similar_id,
             list_dot_product(CAST(a.features AS DOUBLE[]), CAST(b.features AS DOUBLE[]))
             / sqrt(list_dot_product(CAST(a.features AS DOUBLE[]), CAST(a.features AS DOUBLE[])))
             / sqrt(list_dot_product(CAST(b.features AS DOUBLE[]), CAST(b.features AS DOUBLE[]))) AS similarity
      FROM v a JOIN v b ON a.id <> b.id)
SELECT movie_id, CAST(position AS INTEGER) AS position, similar_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS position FROM s)
WHERE position <= 10"""

CO_RATED_MOVIE_PAIRS_SQL = """
WITH um AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings
            WHERE movie_id IN (SELECT movie_id FROM movies)),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common
      FROM um a JOIN um b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n_common DESC, movie_a, movie_b) AS INTEGER) AS position,
       movie_a, movie_b, n_common
FROM p ORDER BY n_common DESC, movie_a, movie_b LIMIT 100"""

APPROX_SIMILAR_MOVIES_SQL = SIMILAR_MOVIES_SQL
