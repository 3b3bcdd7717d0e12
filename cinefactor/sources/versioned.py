"""A table kept as numbered versions: each rewrite goes to a new folder, readers take the latest.

Replacing a table that the same job reads cannot be done in place, so a
rewrite writes ``root/v=NNNNNNNN`` and only a completed folder (one with a
``_SUCCESS`` marker) counts as a version. A job that dies mid-write leaves
the previous version current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinefactor.sources.files import _fs_path

_PREFIX = "v="


def versions(spark: SparkSession, root: str, prefix: str = _PREFIX) -> list[int]:
    """Numbers of the completed folders named ``prefix`` and a number, in order."""
    fs, hpath = _fs_path(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"{_PREFIX}{version:08d}")


def current_path(spark: SparkSession, root: str) -> str | None:
    found = versions(spark, root)
    return version_path(root, found[-1]) if found else None


def read_current(spark: SparkSession, root: str, initial: DataFrame | None = None) -> DataFrame | None:
    """The latest version, or ``initial`` when the table has none yet."""
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else initial


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its folder."""
    found = versions(df.sparkSession, root)
    path = version_path(root, found[-1] + 1 if found else 1)
    df.write.mode("overwrite").parquet(path)
    return path
