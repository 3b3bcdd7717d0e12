"""Intermediate tables written to shared storage, so that a lost executor costs one read and not a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinefactor.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the cluster's checkpoint folder and return it as read from there."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

