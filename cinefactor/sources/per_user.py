"""A stored table whose rows can be replaced for some users without touching the others.

Each replacement is a new version under ``changes`` that holds, per user, all
rows of that user in one array, which is empty for a user who has none any more.
The newest version that names a user counts. ``fold`` writes the result of all
changes as a whole table; readers then skip the changes that it covers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefactor.sources import versioned


def replace_rows(rows: DataFrame, users: DataFrame, root: str) -> None:
    """Replace everything stored for ``users`` (``user_id``) by ``rows``, which has a few rows a user.

    Readers see the old rows of all these users until the write is complete, then the new ones.
    """
    columns = [c for c in rows.columns if c != "user_id"]
    grouped = rows.groupBy("user_id").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    empty = F.array().cast(grouped.schema["rows"].dataType)
    changed = users.select("user_id").distinct().join(grouped, "user_id", "left").withColumn("rows", F.coalesce("rows", empty))
    versioned.write_next(changed, os.path.join(root, "changes"))


def _read(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """``user_id, rows`` as they are now, and the number of the last change."""
    whole, changes = (os.path.join(root, part) for part in ("whole", "changes"))
    folded = max(versioned.versions(spark, whole), default=0)
    newer = [v for v in versioned.versions(spark, changes) if v > folded]
    paths = [versioned.version_path(whole, folded)] if folded else []
    parts = [spark.read.parquet(path).withColumn("version", F.lit(version))
             for path, version in zip(paths + [versioned.version_path(changes, v) for v in newer], [0] * len(paths) + newer)]
    if not parts:
        return None, 0
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    if len(parts) > 1:
        every = every.groupBy("user_id").agg(F.max_by("rows", "version").alias("rows"))
    return every.select("user_id", "rows"), max([folded, *newer])


def read_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows stored now, or None before the first replacement."""
    found, _ = _read(spark, root)
    return None if found is None else found.select("user_id", F.inline("rows"))


def fold(spark: SparkSession, root: str) -> None:
    """Fold all changes so far into one whole table."""
    found, last = _read(spark, root)
    if found is not None:
        found.where(F.size("rows") > 0).write.mode("overwrite").parquet(versioned.version_path(os.path.join(root, "whole"), last))
