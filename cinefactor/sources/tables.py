"""Typed readers for the Parquet tables the jobs consume.

Every table is read with a fixed column list and types, so a job never depends
on what a file happens to carry beyond those columns, and Catalyst can prune
the scan to the columns a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark types of each table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "movie_ratings": [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("ts", "bigint")],
    "rating_lines": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
    "movies": [("movie_id", "bigint"), ("title", "string"), ("genres", "string")],
    "catalog_lines": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
    "movie_vectors": [("id", "bigint"), ("features", "array<float>")],
    "user_vectors": [("id", "bigint"), ("features", "array<float>")],
    "rec_requests": [("request_id", "bigint"), ("user_id", "bigint"), ("k", "int"), ("requested_at", "timestamp")],
    "tuning_trials": [("run_id", "bigint"), ("trial", "int"), ("rank", "int"), ("reg_param", "double"),
                      ("max_iter", "int"), ("rmse", "double"), ("started_at", "timestamp")],
}


def schema_ddl(name: str) -> str:
    return ", ".join(f"{col} {typ}" for col, typ in SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its fixed columns and types."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select([F.col(col).cast(typ).alias(col) for col, typ in SCHEMAS[name]])


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings")


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def catalog_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_lines")


def user_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_vectors")


def movie_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_vectors")


def rec_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rec_requests")


def tuning_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tuning_trials")
