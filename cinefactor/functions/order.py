"""Numbering rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[str], name: str = "number") -> DataFrame:
    """``rows`` with their place in ascending order of the ``order`` columns, from 1, nulls first.

    Rows are sorted into ranges and numbered within each. Only the ranges' row
    counts, one row per partition, are summed in one task. A value that many
    rows have in common is split over ranges as long as a later column differs.
    The row before another is the one numbered one less, so joining the result
    with itself on ``name`` gives each row its predecessor.
    """
    # Range bounds are sampled anew whenever they are computed, hence the checkpoint.
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = parts.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.join(before, "_part").withColumn(name, F.col("_before") + place).drop("_part", "_before")
