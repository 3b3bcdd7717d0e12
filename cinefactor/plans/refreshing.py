"""Keeping a recommender in service: fresh lists for active users, better models, and tests over time.

``fn(spark, base_dir) -> DataFrame``. Jobs write to an output folder; without one
they use a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinefactor.functions.columns import dot, rmse
from cinefactor.operators import recommend as rec
from cinefactor.operators import training
from cinefactor.operators.ingest import distinct_new_ratings
from cinefactor.operators.profile import latest_rating_per_pair
from cinefactor.operators.scoring import score_rows
from cinefactor.operators.splits import of_users, split_part, split_ratings
from cinefactor.operators.topk import top_k_by_dot
from cinefactor.session import work_dir
from cinefactor.sources import per_user
from cinefactor.sources import tables as t
from cinefactor.sources.models import FactorModel, load_model, model_in_service, put_in_service, save_model


def refresh_lists_after_landing(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = rec.SHOWN) -> DataFrame:
    """Give every user with a newly landed rating a fresh vector and a new list, without retraining.

    The vector is folded in from the user's current ratings, old and new, with
    the movie vectors fixed. Candidates are the catalog movies that the user
    never rated; scores equal to nine decimals rank by movie id. ``out_dir``
    holds the stored ``vectors`` and ``lists`` of all users, of which only those
    of the landed users are replaced. Returns these users' lists.
    """
    out_dir = out_dir or work_dir(spark, "lists")
    landed = distinct_new_ratings(t.rating_lines(spark, base_dir)).persist()
    try:
        users = landed.select("user_id").distinct()
        ratings = of_users(t.ratings(spark, base_dir), users).unionByName(landed)
        movie_vectors = t.movie_vectors(spark, base_dir)
        current = latest_rating_per_pair(ratings).select("user_id", "movie_id", "rating")
        vectors, lists = os.path.join(out_dir, "vectors"), os.path.join(out_dir, "lists")
        per_user.replace_rows(training.fold_in_user_vectors(current, movie_vectors).select("user_id", "features"), users, vectors)
        fresh = per_user.read_rows(spark, vectors).join(users, "user_id", "left_semi").withColumnRenamed("user_id", "id")
        targets = rec.catalog_targets(t.movies(spark, base_dir), movie_vectors)
        found = top_k_by_dot(fresh, targets, k, exclude=rec.rated_pairs(current), decimals=9)
        per_user.replace_rows(found, users, lists)
        asked = users.checkpoint()
    finally:
        landed.unpersist()
    return per_user.read_rows(spark, lists).join(asked, "user_id", "left_semi").select("user_id", "position", "movie_id", "score")


def compare_models(rows: DataFrame, stored: FactorModel, new: FactorModel) -> DataFrame:
    """One row: all rows, those that both models can score, and either model's error on these."""
    def both(side: str) -> DataFrame:
        old = getattr(stored, f"{side}_factors").select("id", F.col("features").alias(f"{side}_stored"))
        return old.join(getattr(new, f"{side}_factors").select("id", F.col("features").alias(f"{side}_new")), "id").withColumnRenamed("id", f"{side}_id")

    scored = rows.join(both("movie"), "movie_id", "left").join(both("user"), "user_id", "left")
    errors = {name: F.col("rating") - dot(f"user_{name}", f"movie_{name}", model.rank) for name, model in (("stored", stored), ("new", new))}
    return scored.agg(F.count("*").alias("n_test"), F.count(errors["new"]).alias("n_compared"),
                      rmse(errors["stored"]).alias("stored_rmse"), rmse(errors["new"]).alias("new_rmse"))


def promote_better_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a new model on train and put it into service only if it beats the present one on test.

    ``out_dir`` keeps every model under ``models`` and, under ``service``, which
    one is in service; at first that is the stored model of ``base_dir``. Both are
    measured on the test rows that both can score. ``model_in_service`` loads the
    winner. Returns the comparison and whether the new model was promoted.
    """
    out_dir = out_dir or work_dir(spark, "serving")
    service = os.path.join(out_dir, "service")

    def save(model: FactorModel) -> str:
        path = os.path.join(out_dir, "models", uuid.uuid4().hex)
        save_model(model, path)
        return path

    if model_in_service(spark, service) is None:
        put_in_service(spark, save(FactorModel.from_tables(t.user_vectors(spark, base_dir), t.movie_vectors(spark, base_dir))), service)
    split = split_ratings(t.ratings(spark, base_dir))
    path = save(training.fit_model(split_part(split, "train"), rank=8, max_iter=10, reg_param=0.1))
    row = compare_models(split_part(split, "test"), model_in_service(spark, service), load_model(spark, path)).first()
    better = row["n_compared"] > 0 and row["new_rmse"] < row["stored_rmse"]
    if better:
        put_in_service(spark, path, service)
    return spark.createDataFrame([(*row, better)], "n_test bigint, n_compared bigint, stored_rmse double, new_rmse double, promoted boolean")


def time_blocks(ratings: DataFrame, blocks: int) -> DataFrame:
    """``block, first_ts, last_ts, n_rows``: consecutive blocks of a history, of about equal size.

    A row's block is its share of the rows that are not later, in units of
    1 / ``blocks``, rounded up, so rows of one time are never parted. Times are
    sorted into ranges and counted within each; only the ranges' totals, one
    row per partition, are summed in one task.
    """
    times = ratings.groupBy("ts").agg(F.count("*").alias("n")).repartitionByRange("ts")
    times = times.withColumn("part", F.spark_partition_id()).checkpoint()
    parts = times.groupBy("part").agg(F.sum("n").alias("rows"))
    parts = parts.select("part", F.sum("rows").over(Window.orderBy("part")).alias("until"), "rows", F.sum("rows").over(Window.partitionBy()).alias("total"))
    counted = times.join(parts, "part").withColumn("until", F.col("until") - F.col("rows") + F.sum("n").over(Window.partitionBy("part").orderBy("ts")))
    return counted.groupBy(F.expr(f"(until * {blocks} + total - 1) div total").cast("int").alias("block")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("n").alias("n_rows"))


def backtest(ratings: DataFrame, blocks: int = 5, rank: int = 8, max_iter: int = 10, reg_param: float = 0.1) -> DataFrame:
    """Fit a model on all earlier blocks of time and score the next one, for each block but the first.

    Returns per block its times and row count, ``n_train``, ``n_scored`` (rows
    whose user and movie occur earlier), the model's ``rmse`` on these, and
    ``mean_rmse``, the error of predicting the mean rating so far. Both errors are null when
    no row can be scored.
    """
    found = []
    for block in time_blocks(ratings, blocks).where("block > 1").orderBy("block").collect():
        past = ratings.where(F.col("ts") < block["first_ts"])
        n_train, mean = past.agg(F.count("*"), F.avg("rating")).first()
        if not n_train:
            found.append((block["block"], block["first_ts"], block["last_ts"], 0, block["n_rows"], 0, None, None))
            continue
        model = training.fit_model(past, rank, max_iter, reg_param)
        scored = score_rows(ratings.where(F.col("ts").between(block["first_ts"], block["last_ts"])), model.user_factors, model.movie_factors, rank)
        errors = scored.agg(F.count("*"), rmse(F.col("rating") - F.col("score")), rmse(F.col("rating") - F.lit(mean))).first()
        found.append((block["block"], block["first_ts"], block["last_ts"], n_train, block["n_rows"], *errors))
    return ratings.sparkSession.createDataFrame(
        found, "block int, first_ts bigint, last_ts bigint, n_train bigint, n_rows bigint, n_scored bigint, rmse double, mean_rmse double")


def backtest_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`backtest` of the rating history in five blocks."""
    return backtest(t.ratings(spark, base_dir))
