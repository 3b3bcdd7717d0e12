"""Answering recommendation requests as they arrive.

Requests stream in from a folder of request records; the model, catalog and
rating history are fixed tables while the stream runs. Each micro-batch
scores its distinct users once with the blocked top-k operator at the largest
k asked for, cuts each request's list to its own k and writes
``served/batch_id=N``. A replayed batch id finds its folder complete and
writes nothing, so every request is answered once, also after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinefactor.operators.recommend import serve_requests
from cinefactor.sources.tables import schema_ddl
from cinefactor.streaming.ingest import batch_done, read_batches, write_batch

SERVED_SCHEMA = "request_id bigint, user_id bigint, position int, movie_id bigint, score double"


def start_serving(spark: SparkSession, requests_dir: str, out_dir: str, ratings: DataFrame, catalog: DataFrame,
                  user_vectors: DataFrame, movie_vectors: DataFrame, checkpoint: str | None = None,
                  available_now: bool = False, processing_time: str = "10 seconds",
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    served_root = os.path.join(out_dir, "served")

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_done(batch.sparkSession, served_root, batch_id):
            return
        write_batch(serve_requests(batch, ratings, catalog, user_vectors, movie_vectors), served_root, batch_id)

    reader = spark.readStream.schema(schema_ddl("rec_requests"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(requests_dir).writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint or os.path.join(out_dir, "_checkpoints", "serving")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def served_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "served"), SERVED_SCHEMA)
