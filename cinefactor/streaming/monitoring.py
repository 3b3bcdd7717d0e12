"""Live ingest dashboard: per landing day, files, lines, malformed lines, resent files and late rows.

Each batch is reduced to one row per file (``files/batch_id=N``); the
dashboard adds those rows up per file and then per landing day, so a file
whose lines arrive over several batches still counts once. A replayed batch
writes nothing, so no line is counted twice. Each
batch also writes the updated totals of the days it touched to
``updates/batch_id=N``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefactor.functions.columns import SECONDS_PER_DAY
from cinefactor.operators.ingest import landing_day, parse_rating_lines
from cinefactor.sources.tables import schema_ddl
from cinefactor.streaming.ingest import batch_folder, read_batches, write_batch

FILE_SCHEMA = ("file_name string, landing_day date, n_lines bigint, n_malformed bigint, n_late bigint, "
               "resent boolean")


def file_stats(lines: DataFrame) -> DataFrame:
    """One row per landed file: its landing day, line count, malformed and late lines, and resent flag."""
    parsed = parse_rating_lines(lines).withColumn("landing_day", landing_day())
    cutoff = F.unix_date(F.date_sub("landing_day", 1)).cast("bigint") * F.lit(SECONDS_PER_DAY)
    return parsed.groupBy("file_name", "landing_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_malformed"),
        F.count_if(F.col("reason").isNull() & (F.col("ts") < cutoff)).alias("n_late"),
        F.first(F.col("file_name").endswith("_resent.dat")).alias("resent"))


def day_totals(files: DataFrame) -> DataFrame:
    """Per landing day from per-file rows; a file whose lines came in several batches counts once."""
    per_file = files.groupBy("file_name", "landing_day").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_malformed").alias("n_malformed"),
        F.sum("n_late").alias("n_late"), F.max("resent").alias("resent"))
    return per_file.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"),
        F.sum("n_malformed").alias("n_malformed"), F.count_if("resent").alias("n_resent"),
        F.sum("n_late").alias("n_late"))


def start_landing_volume(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None,
                         available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    files_root = os.path.join(out_dir, "files")
    updates_root = os.path.join(out_dir, "updates")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        write_batch(file_stats(batch), files_root, batch_id)
        so_far = read_batches(spark_, files_root, FILE_SCHEMA, before=batch_id + 1)
        this_batch = spark_.read.schema(FILE_SCHEMA).parquet(batch_folder(files_root, batch_id))
        touched = this_batch.select("landing_day").distinct()
        write_batch(day_totals(so_far).join(touched, "landing_day", "left_semi"), updates_root, batch_id)

    stream = spark.readStream.schema(schema_ddl("rating_lines")).parquet(landing_dir)
    writer = (stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint or os.path.join(out_dir, "_checkpoints", "volume")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def landing_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-landing-day totals."""
    return day_totals(read_batches(spark, os.path.join(out_dir, "files"), FILE_SCHEMA)) \
        .select("landing_day", "n_files", "n_lines", "n_malformed", "n_resent", "n_late")
