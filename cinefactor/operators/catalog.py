"""The movie catalog: one row per id, duplicate reports and genre names.

The catalog is small next to the rating history (it grows with the number of
movies, not with users or events), but nothing here assumes it fits on one
machine: duplicates are resolved with a grouped aggregate, not a driver map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.functions.columns import genre_names


def dedupe_catalog(movies: DataFrame) -> DataFrame:
    """One row per movie_id: the greatest (title, genres) by binary comparison, title first.

    The choice depends only on the values, never on partitioning or file order.
    """
    best = F.max(F.struct("title", "genres")).alias("best")
    return (movies.groupBy("movie_id").agg(best)
            .select("movie_id", F.col("best.title").alias("title"), F.col("best.genres").alias("genres")))


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct catalog movie ids."""
    return movies.select("movie_id").distinct()


def catalog_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Every version of an id listed more than once, flagging the one the loader keeps."""
    by_id = Window.partitionBy("movie_id")
    ranked = Window.partitionBy("movie_id").orderBy(F.col("title").desc(), F.col("genres").desc())
    return (movies
            .withColumn("n_versions", F.count(F.lit(1)).over(by_id))
            .where(F.col("n_versions") > 1)
            .withColumn("kept", F.row_number().over(ranked) == 1)
            .select("movie_id", "title", "genres", "kept"))


def movie_genre_names(catalog: DataFrame) -> DataFrame:
    """(movie_id, genre) for each distinct pipe-separated genre name of a catalog movie."""
    return (catalog.select("movie_id", F.explode(F.array_distinct(genre_names("genres"))).alias("genre")))


CATALOG_DUPLICATE_IDS_SQL = """
WITH counted AS (
  SELECT movie_id, title, genres,
         count(*) OVER (PARTITION BY movie_id) AS n_versions,
         row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC) AS rn
  FROM movies)
SELECT movie_id, title, genres, rn = 1 AS kept FROM counted WHERE n_versions > 1
"""
