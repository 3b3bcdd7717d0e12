"""Continuous ingest of landed rating lines with Structured Streaming.

The source is a folder where landed files arrive as ``(file_name, line_no,
line)`` records; each micro-batch goes through ``foreachBatch``:

- malformed lines are written to ``quarantine/batch_id=N``;
- parsed ratings are deduplicated within the batch and against every earlier
  batch, and the new ones are written to ``ratings/batch_id=N/month=M`` with two
  flags used by the running aggregates downstream: ``new_pair`` (first
  rating of this user for this movie) and ``new_day_user`` (first rating of
  this user on this UTC day).

Exactly once: the stream's checkpoint records which source files each batch
id covers, and a replayed batch id finds its folder already complete and
writes nothing, so a restart neither loses nor repeats rows, and downstream
readers never see a batch's files replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefactor.functions.columns import utc_date
from cinefactor.operators.ingest import RATING_COLUMNS, in_months_of, parse_rating_lines, spread
from cinefactor.sources.files import path_exists
from cinefactor.sources.tables import schema_ddl

LINES_SCHEMA = schema_ddl("rating_lines")
INGESTED_SCHEMA = ("user_id bigint, movie_id bigint, rating double, ts bigint, day date, "
                   "new_pair boolean, new_day_user boolean, month date")


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id:012d}")


def batch_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, os.path.join(batch_folder(root, batch_id), "_SUCCESS"))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's output folder unless an earlier attempt already completed it."""
    if not batch_done(df.sparkSession, root, batch_id):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all completed batches (those before ``before`` when given)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch_id bigint").parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.drop("batch_id")


def lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _first_in_batch(df: DataFrame, keys: list[str]) -> F.Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy("ts", "rating")) == 1


def _ingest_batch(out_dir: str):
    ratings_root = os.path.join(out_dir, "ratings")
    quarantine_root = os.path.join(out_dir, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_done(spark, ratings_root, batch_id):
            return
        parsed = parse_rating_lines(spread(batch)).persist()
        try:
            write_batch(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                        quarantine_root, batch_id)
            rows = (parsed.where(F.col("reason").isNull()).select(*RATING_COLUMNS).distinct()
                    .withColumn("day", utc_date("ts")).withColumn("month", F.trunc("day", "month")).persist())
            prior = read_batches(spark, ratings_root, INGESTED_SCHEMA, before=batch_id)
            # Earlier batches are partitioned by month, so the exact-copy and same-day checks read only
            # the months this batch touches; every check probes the history with the batch's keys (the
            # small side), so the history is scanned but never shuffled.
            # Times outside the calendar have no day; together they count as one.
            day_no = F.coalesce(F.unix_date("day"), F.lit(-1 << 31)).alias("day_no")
            same_days = prior.where(in_months_of(rows))
            seen_rows = same_days.select(*RATING_COLUMNS).join(rows.select(*RATING_COLUMNS), RATING_COLUMNS,
                                                               "left_semi")
            fresh = rows.join(seen_rows, RATING_COLUMNS, "left_anti")
            seen_pairs = (prior.select("user_id", "movie_id")
                          .join(fresh.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi")
                          .distinct().withColumn("seen_pair", F.lit(True)))
            fresh = fresh.select("*", day_no)
            seen_days = (same_days.select("user_id", day_no)
                         .join(fresh.select("user_id", "day_no"), ["user_id", "day_no"], "left_semi")
                         .distinct().withColumn("seen_day", F.lit(True)))
            flagged = (fresh.join(seen_pairs, ["user_id", "movie_id"], "left")
                       .join(seen_days, ["user_id", "day_no"], "left")
                       .withColumn("new_pair", F.col("seen_pair").isNull() & _first_in_batch(fresh, ["user_id", "movie_id"]))
                       .withColumn("new_day_user", F.col("seen_day").isNull() & _first_in_batch(fresh, ["user_id", "day"]))
                       .select("user_id", "movie_id", "rating", "ts", "day", "new_pair", "new_day_user",
                               F.trunc("day", "month").alias("month")))
            write_batch(flagged, ratings_root, batch_id, partition_by="month")
            rows.unpersist()
        finally:
            parsed.unpersist()

    return run


def start_rating_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None,
                        available_now: bool = False, processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into ``out_dir`` (``ratings`` and ``quarantine``)."""
    writer = (lines_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(_ingest_batch(out_dir))
              .option("checkpointLocation", checkpoint or os.path.join(out_dir, "_checkpoints", "ingest")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct ratings ingested so far."""
    return read_batches(spark, os.path.join(out_dir, "ratings"), INGESTED_SCHEMA).select(*RATING_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "quarantine"),
                        "file_name string, line_no bigint, line string, reason string")


def ingested_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested ratings as a stream of newly completed batches, for running aggregates."""
    return spark.readStream.schema(INGESTED_SCHEMA + ", batch_id bigint").parquet(os.path.join(out_dir, "ratings"))
