"""What rating a model's score really stands for, learned from ratings the model was not fitted on.

A calibration is a table of levels ``(level, score_from, score_to, n_validation,
rating)``: the non-decreasing step function of the score with the least squared
error. It can be stored and applied to later scores.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.functions.columns import rmse

LEVELS = "level int, score_from double, score_to double, n_validation bigint, rating double"
SAME = 1e-9


def _leveled(scored: DataFrame, starts: list[float]) -> DataFrame:
    """Adds the number of the last level that starts at or below the score, or else 1."""
    edges = [float("-inf"), *starts, float("inf")]
    placed = Bucketizer(splits=edges, inputCol="score", outputCol="_bucket").transform(scored)
    return placed.withColumn("level", F.greatest(F.col("_bucket").cast("int"), F.lit(1))).drop("_bucket")


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Levels learned from rows with ``score`` and ``rating``; no rows give no levels.

    Rows of equal score are merged before the fit, which pools neighbours within
    each range of scores first. The number of levels grows far more slowly
    than the rows (about as their cube root).
    """
    spark = scored.sparkSession
    scored = scored.where("rating is not null and score is not null and not isnan(score)").select("score", F.col("rating").cast("double"))
    points = scored.groupBy("score").agg(F.avg("rating").alias("rating"), F.count("*").cast("double").alias("n")).persist()
    try:
        if points.isEmpty():
            return spark.createDataFrame([], LEVELS)
        model = IsotonicRegression(featuresCol="score", labelCol="rating", weightCol="n").fit(points)
        starts, value = [], None
        for score, rating in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()):
            if value is None or rating - value > SAME:
                starts.append(score)
            value = rating
        levels = _leveled(points, starts).groupBy("level").agg(
            F.min("score").alias("score_from"), F.max("score").alias("score_to"), F.sum("n").cast("bigint").alias("n_validation"),
            (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("rating"))
        return levels.checkpoint()
    finally:
        points.unpersist()


def calibrated(scored: DataFrame, levels: DataFrame) -> DataFrame:
    """``scored`` with its ``level`` and the ``calibrated`` score; both are null if there are no levels."""
    starts = [row.score_from for row in levels.orderBy("level").select("score_from").collect()]
    if not starts:
        return scored.withColumn("level", F.lit(None).cast("int")).withColumn("calibrated", F.lit(None).cast("double"))
    return _leveled(scored, starts).join(F.broadcast(levels.select("level", F.col("rating").alias("calibrated"))), "level")


def calibration_report(levels: DataFrame, scored: DataFrame) -> DataFrame:
    """Each level with its rows of ``scored`` and their error before and after calibration (null without rows)."""
    errors = calibrated(scored, levels).groupBy("level").agg(
        F.count("*").alias("n_test"), rmse(F.col("rating") - F.col("score")).alias("raw_rmse"),
        rmse(F.col("rating") - F.col("calibrated")).alias("calibrated_rmse"))
    return levels.join(errors, "level", "left").select(*levels.columns, F.coalesce("n_test", F.lit(0)).alias("n_test"), "raw_rmse", "calibrated_rmse")


def overall_error(report: DataFrame) -> DataFrame:
    """One row: rows tested and their error over all levels, before and after calibration."""
    def total(name: str):
        return F.sqrt(F.sum(F.col(name) * F.col(name) * F.col("n_test")) / F.sum(F.when(F.col("n_test") > 0, F.col("n_test")))).alias(name)

    return report.agg(F.coalesce(F.sum("n_test"), F.lit(0)).alias("n_test"), total("raw_rmse"), total("calibrated_rmse"))
