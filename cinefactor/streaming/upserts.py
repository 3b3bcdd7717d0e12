"""Streaming upserts: current rating per (user, movie), and the catalog under landed update files.

Each micro-batch is reduced to one row per key (the winning row within the
batch) and written to ``updates/batch_id=N``. The current table is read by
merging a base version with those updates; ``compact`` folds them into a new
base version. Because a winner is a maximum (greatest ts then rating, or
greatest file name then line number), replaying or reordering batches gives
the same table, so a restart cannot apply an update twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefactor.operators.ingest import (apply_parsed_catalog_updates, latest_per_pair, parse_catalog_lines,
                                        parse_rating_lines)
from cinefactor.sources import versioned
from cinefactor.sources.tables import schema_ddl
from cinefactor.streaming.ingest import batch_folder, read_batches, write_batch

RATING_UPDATE_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
CATALOG_UPDATE_SCHEMA = "movie_id bigint, title string, genres string, file_name string, line_no bigint"


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_latest_ratings(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None,
                         available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the current rating per (user, movie) as rating lines land."""
    updates_root = os.path.join(out_dir, "updates")

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch).where(F.col("reason").isNull())
        write_batch(latest_per_pair(parsed), updates_root, batch_id)

    stream = spark.readStream.schema(schema_ddl("rating_lines")).parquet(landing_dir)
    return _start(stream, run, checkpoint or os.path.join(out_dir, "_checkpoints", "latest"), available_now,
                  processing_time)


def _current_ratings(spark: SparkSession, out_dir: str, base: DataFrame) -> tuple[DataFrame, int, int]:
    """Current ratings, how many batches the compacted version covers, and how many are complete.

    A compacted version is numbered by the batches it covers, so only the batches after it are opened.
    """
    base_root, updates_root = os.path.join(out_dir, "base"), os.path.join(out_dir, "updates")
    folded = max(versioned.versions(spark, base_root), default=0)
    start = spark.read.parquet(versioned.version_path(base_root, folded)) if folded else base
    rows = start.select("user_id", "movie_id", "rating", "ts")
    newer = [n for n in versioned.versions(spark, updates_root, "batch_id=") if n >= folded]
    if newer:
        rows = rows.unionByName(spark.read.schema(RATING_UPDATE_SCHEMA).parquet(*(batch_folder(updates_root, n) for n in newer)))
    return latest_per_pair(rows), folded, max(newer, default=folded - 1) + 1


def current_ratings(spark: SparkSession, out_dir: str, base: DataFrame) -> DataFrame:
    """Current rating per (user, movie): ``base`` (or the latest compacted version) merged with the updates since."""
    return _current_ratings(spark, out_dir, base)[0]


def start_catalog_upserts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None,
                          available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Apply catalog update lines as they land; malformed lines go to ``quarantine``."""
    updates_root = os.path.join(out_dir, "updates")
    quarantine_root = os.path.join(out_dir, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_catalog_lines(batch).persist()
        try:
            write_batch(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                        quarantine_root, batch_id)
            good = parsed.where(F.col("reason").isNull())
            winners = (good.groupBy("movie_id").agg(F.max(F.struct("file_name", "line_no", "title", "genres")).alias("w"))
                       .select("movie_id", "w.title", "w.genres", "w.file_name", "w.line_no"))
            write_batch(winners, updates_root, batch_id)
        finally:
            parsed.unpersist()

    stream = spark.readStream.schema(schema_ddl("catalog_lines")).parquet(landing_dir)
    return _start(stream, run, checkpoint or os.path.join(out_dir, "_checkpoints", "catalog"), available_now,
                  processing_time)


def current_catalog(spark: SparkSession, out_dir: str, movies: DataFrame) -> DataFrame:
    """The catalog with every update applied so far: the greatest (file_name, line_no) line wins for an id."""
    updates = read_batches(spark, os.path.join(out_dir, "updates"), CATALOG_UPDATE_SCHEMA)
    return apply_parsed_catalog_updates(movies, updates)


def compact_ratings(spark: SparkSession, out_dir: str, base: DataFrame) -> None:
    """Fold all complete batches into a new base version, after which readers skip them.

    May run beside the stream: a batch that completes meanwhile is left for the next time.
    """
    rows, folded, complete = _current_ratings(spark, out_dir, base)
    if complete > folded:
        rows.write.mode("overwrite").parquet(versioned.version_path(os.path.join(out_dir, "base"), complete))
