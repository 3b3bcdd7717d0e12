"""Who may like a movie that nobody has rated yet, judged by its genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.operators.catalog import movie_genre_names
from cinefactor.operators.ingest import parse_catalog_lines
from cinefactor.operators.topk import top_k_by_dot


def _mean_vector(rows: DataFrame, key: str) -> DataFrame:
    """``key, features``: the mean of the ``features`` of each key's rows, element by element."""
    means = rows.select(key, F.posexplode("features").alias("at", "value")).groupBy(key, "at").agg(F.avg(F.col("value").cast("double")).alias("value"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "value")))
    return means.groupBy(key).agg(F.transform(ordered, lambda s: s["value"]).alias("features"))


def newly_announced(lines: DataFrame, *known: DataFrame) -> DataFrame:
    """``movie_id, title, genres`` of well-formed catalog lines whose movie is in none of ``known``; the last line counts.

    Each ``known`` table has a ``movie_id`` and is reduced to distinct ids before any shuffle.
    """
    new = parse_catalog_lines(lines).where("reason is null")
    for table in known:
        new = new.join(table.select("movie_id").distinct(), "movie_id", "left_anti")
    last = F.max(F.struct("file_name", "line_no", "title", "genres")).alias("last")
    return new.groupBy("movie_id").agg(last).select("movie_id", "last.title", "last.genres")


def audience(new_movies: DataFrame, catalog: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest score for each of ``new_movies (movie_id, title, genres)``.

    A genre's vector is the mean over the catalog movies that bear it, and a new
    movie's the mean over its genres. Genres without a vector are left out; a movie
    with no other gives no rows. Scores equal to nine decimals rank by user id.
    """
    vectors = movie_vectors.withColumnRenamed("id", "movie_id")
    genres = _mean_vector(movie_genre_names(catalog).join(vectors, "movie_id"), "genre")
    queries = _mean_vector(movie_genre_names(new_movies).join(genres, "genre"), "movie_id").withColumnRenamed("movie_id", "id")
    found = top_k_by_dot(queries, user_vectors, n, query_col="movie_id", target_col="user_id", decimals=9)
    return found.join(new_movies.select("movie_id", "title"), "movie_id").select("movie_id", "position", "user_id", "score", "title")


AUDIENCE_SQL = """
WITH catalog AS (SELECT movie_id, max_by(genres, (title, genres)) AS genres FROM movies GROUP BY movie_id),
lines AS (SELECT file_name, line_no, TRY_CAST(p[1] AS INTEGER) AS movie_id, p[2] AS title, p[3] AS genres
          FROM (SELECT *, string_split(line, '::') AS p FROM catalog_lines)
          WHERE regexp_full_match(p[1], '-?[0-9]+') AND p[3] <> ''),
new AS (SELECT movie_id, max_by(title, (file_name, line_no)) AS title, max_by(genres, (file_name, line_no)) AS genres
        FROM lines WHERE movie_id NOT IN (
          SELECT movie_id FROM movies UNION ALL SELECT movie_id FROM movie_ratings UNION ALL SELECT id FROM movie_vectors)
        GROUP BY movie_id),
bears AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog),
genre_values AS (SELECT genre, i, avg(CAST(features[i] AS DOUBLE)) AS v
                 FROM bears JOIN movie_vectors ON id = movie_id, range(1, 9) places(i) GROUP BY genre, i),
wanted AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM new),
movie_values AS (SELECT movie_id, i, avg(v) AS v FROM wanted JOIN genre_values USING (genre) GROUP BY movie_id, i),
scores AS (SELECT movie_id, id AS user_id, sum(v * features[i]) AS score FROM movie_values, user_vectors GROUP BY movie_id, id),
placed AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, user_id) AS position FROM scores)
SELECT movie_id, CAST(position AS INTEGER) AS position, user_id, score, title FROM placed JOIN new USING (movie_id) WHERE position <= 100"""
