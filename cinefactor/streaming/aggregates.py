"""Running aggregates over the ingested-ratings stream, kept in Spark's state store.

Both read the ``ratings`` output of :mod:`cinefactor.streaming.ingest` as a
file stream. Rows there are already distinct and carry first-occurrence
flags, so every total is additive and the state per key is a handful of
numbers: no per-key set of users or movies is kept. There is no watermark:
late rows, even years late, update their own day, and the state is bounded
by the number of days (or users), not by the number of ratings.

Each trigger writes the keys it updated to ``updates/batch_id=N``; the
current table is the latest update per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefactor.streaming.ingest import ingested_stream, read_batches, write_batch

DAILY_SCHEMA = "day date, n_ratings bigint, n_users bigint, sum_rating double"
USER_SCHEMA = "user_id bigint, n_ratings bigint, n_movies bigint, sum_rating double, last_ts bigint"


def _updates_sink(out_dir: str):
    root = os.path.join(out_dir, "updates")

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("epoch", F.lit(batch_id).cast("bigint")), root, batch_id)

    return run


def _start(agg: DataFrame, out_dir: str, checkpoint: str | None, available_now: bool,
           processing_time: str) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(_updates_sink(out_dir))
              .option("checkpointLocation", checkpoint or os.path.join(out_dir, "_checkpoints", "aggregate")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_daily_counts(spark: SparkSession, ingest_dir: str, out_dir: str, checkpoint: str | None = None,
                       available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Per UTC day of rating time: ratings, distinct users and rating sum, updated as batches land."""
    agg = (ingested_stream(spark, ingest_dir).groupBy("day")
           .agg(F.count(F.lit(1)).alias("n_ratings"),
                F.sum(F.col("new_day_user").cast("bigint")).alias("n_users"),
                F.sum("rating").alias("sum_rating")))
    return _start(agg, out_dir, checkpoint, available_now, processing_time)


def start_user_running_stats(spark: SparkSession, ingest_dir: str, out_dir: str, checkpoint: str | None = None,
                             available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Per user: new ratings, distinct movies, rating sum and latest ts, updated as batches land."""
    agg = (ingested_stream(spark, ingest_dir).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("n_ratings"),
                F.sum(F.col("new_pair").cast("bigint")).alias("n_movies"),
                F.sum("rating").alias("sum_rating"),
                F.max("ts").alias("last_ts")))
    return _start(agg, out_dir, checkpoint, available_now, processing_time)


def _latest_per_key(spark: SparkSession, out_dir: str, schema: str, key: str) -> DataFrame:
    updates = read_batches(spark, os.path.join(out_dir, "updates"), schema + ", epoch bigint")
    order = Window.partitionBy(key).orderBy(F.col("epoch").desc())
    return updates.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn", "epoch")


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-day totals: ``(day, n_ratings, n_users, mean_rating)``."""
    cur = _latest_per_key(spark, out_dir, DAILY_SCHEMA, "day")
    return cur.select("day", "n_ratings", "n_users", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"))


def user_running_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-user totals: ``(user_id, n_ratings, n_movies, mean_rating, last_ts)``."""
    cur = _latest_per_key(spark, out_dir, USER_SCHEMA, "user_id")
    return cur.select("user_id", "n_ratings", "n_movies", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"),
                      "last_ts")
