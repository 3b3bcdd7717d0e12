"""Scoring (user, movie) pairs with a factor model and measuring its error.

A model is seen here as two factor tables ``(id, features array<float>)``.
A score is the dot product of the two vectors in double; a pair missing
either vector has no score and is dropped from error measures (it cannot be
scored, which is not the same as scoring zero).

Rated rows are scored by joining each row to its two vectors: each rating
row then counts once, however often its pair repeats. Distinct pairs are
scored with :func:`predict_pairs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.functions.columns import SPLITS, dot, rmse, utc_month
from cinefactor.operators.catalog import dedupe_catalog, movie_genre_names
from cinefactor.operators.splits import SPLIT_CASE_SQL, split_part, split_ratings

DEFAULT_RANK = 8


def _user_side(user_vectors: DataFrame) -> DataFrame:
    return user_vectors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))


def _movie_side(movie_vectors: DataFrame) -> DataFrame:
    return movie_vectors.select(F.col("id").alias("movie_id"), F.col("features").alias("mf"))


def predict_pairs(user_vectors: DataFrame, movie_vectors: DataFrame, pairs: DataFrame,
                  rank: int = DEFAULT_RANK) -> DataFrame:
    """Score distinct (user_id, movie_id) pairs; pairs lacking a vector are dropped. Scores are not clipped."""
    return (pairs.select("user_id", "movie_id")
            .join(_user_side(user_vectors), "user_id")
            .join(_movie_side(movie_vectors), "movie_id")
            .select("user_id", "movie_id", dot("uf", "mf", rank).alias("score"))
            .where(F.col("score").isNotNull()))


def score_rows(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
               rank: int = DEFAULT_RANK, how: str = "inner") -> DataFrame:
    """Attach the model's score to every rating row (``how='left'`` keeps unscored rows with a null score).

    Vector tables hold one row per id, so each rating row stays one row. The
    movie side is joined first: it is sized by the catalog, and adaptive
    execution broadcasts it once it has measured it. The user side is a
    shuffle join whose skewed partitions (a user with a large share of all
    rows) adaptive execution splits across tasks.
    """
    joined = (ratings.join(_movie_side(movie_vectors), "movie_id", how)
              .join(_user_side(user_vectors), "user_id", how))
    score = dot("uf", "mf", rank)
    if how == "inner":
        joined = joined.where(score.isNotNull())
    return joined.withColumn("score", score).drop("uf", "mf")


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair each rating row with the prediction for its (user, movie); rows without one are dropped."""
    return ratings.join(predictions.select("user_id", "movie_id", "score"), ["user_id", "movie_id"], "inner")


def rmse_of(labelled: DataFrame, rating: str = "rating", score: str = "score") -> DataFrame:
    """One row: RMSE over rows that have a score (null when none) and how many were scored."""
    err = F.col(rating) - F.col(score)
    return labelled.agg(rmse(err).alias("rmse"), F.count(F.col(score)).alias("n_scored"))


def evaluate_holdout(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                     split: str = "test", rank: int = DEFAULT_RANK) -> DataFrame:
    """Error of a stored model on one split, without refitting: rmse, rows scored, rows in all."""
    part = split_part(split_ratings(ratings), split)
    labelled = score_rows(part, user_vectors, movie_vectors, rank, how="left")
    err = F.col("rating") - F.col("score")
    return labelled.agg(rmse(err).alias("rmse"), F.count("score").alias("n_scored"),
                        F.count(F.lit(1)).alias("n_total"))


def score_rmse_by_split(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                        rank: int = DEFAULT_RANK) -> DataFrame:
    """RMSE, scored rows and all rows for each of the three splits (always three rows)."""
    labelled = score_rows(split_ratings(ratings), user_vectors, movie_vectors, rank, how="left")
    sq = (F.col("rating") - F.col("score")) ** 2
    aggs = []
    for name in SPLITS:
        in_split = F.col("split") == name
        aggs += [F.sum(F.when(in_split, sq)).alias(f"sq_{name}"),
                 F.count(F.when(in_split, F.col("score"))).alias(f"scored_{name}"),
                 F.count_if(in_split).alias(f"total_{name}")]
    one_row = labelled.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("split"),
                     F.sqrt(F.col(f"sq_{name}") / F.col(f"scored_{name}")).alias("rmse"),
                     F.col(f"scored_{name}").alias("n_scored"),
                     F.col(f"total_{name}").alias("n_total")) for name in SPLITS]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*") \
        .withColumn("rmse", F.when(F.col("n_scored") > 0, F.col("rmse")))


def model_score_drift(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                      rank: int = DEFAULT_RANK) -> DataFrame:
    """Per UTC month of rating time: scored rows, mean rating, mean score and RMSE."""
    labelled = score_rows(ratings, user_vectors, movie_vectors, rank)
    return (labelled.groupBy(utc_month("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("rating").alias("mean_rating"),
                 F.avg("score").alias("mean_score"), rmse(F.col("rating") - F.col("score")).alias("rmse")))


def activity_band(n: str = "n_train"):
    c = F.col(n)
    return (F.when(c == 0, "0").when(c < 10, "1-9").when(c < 100, "10-99").when(c < 1000, "100-999")
            .otherwise("1000+"))


def rmse_by_user_activity(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                          rank: int = DEFAULT_RANK) -> DataFrame:
    """Test error broken down by the user's number of train rows."""
    split = split_ratings(ratings)
    train_counts = split_part(split, "train").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    test = score_rows(split_part(split, "test"), user_vectors, movie_vectors, rank)
    banded = (test.join(train_counts, "user_id", "left")
              .withColumn("n_train", F.coalesce("n_train", F.lit(0)))
              .withColumn("band", activity_band()))
    return banded.groupBy("band").agg(rmse(F.col("rating") - F.col("score")).alias("rmse"),
                                      F.count(F.lit(1)).alias("n_scored"),
                                      F.countDistinct("user_id").alias("n_users"))


def rmse_by_genre(ratings: DataFrame, movies: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                  rank: int = DEFAULT_RANK) -> DataFrame:
    """Test error per genre name; squared errors are summed per movie before the genre expansion."""
    test = score_rows(split_part(split_ratings(ratings), "test"), user_vectors, movie_vectors, rank)
    per_movie = test.groupBy("movie_id").agg(F.sum((F.col("rating") - F.col("score")) ** 2).alias("sq"),
                                             F.count(F.lit(1)).alias("n"))
    genres = movie_genre_names(dedupe_catalog(movies))
    return (per_movie.join(genres, "movie_id").groupBy("genre")
            .agg(F.sqrt(F.sum("sq") / F.sum("n")).alias("rmse"), F.sum("n").alias("n_scored")))


def global_mean_baseline(ratings: DataFrame) -> DataFrame:
    """Error of predicting the train mean for every validation and test row."""
    split = split_ratings(ratings)
    mu = split_part(split, "train").agg(F.avg("rating")).first()[0]
    mu_col = F.lit(mu).cast("double")
    rows = []
    for name in SPLITS[1:]:
        part = split.where(F.col("split") == name)
        rows.append(part.agg(F.lit(name).alias("split"), mu_col.alias("mu"),
                             rmse(F.col("rating") - mu_col).alias("rmse"), F.count(F.lit(1)).alias("n_rows")))
    return rows[0].unionByName(rows[1])


# DuckDB statements stating what each measure returns.

_SCORE_SQL = " + ".join(f"CAST(u.features[{i + 1}] AS DOUBLE) * CAST(m.features[{i + 1}] AS DOUBLE)"
                        for i in range(DEFAULT_RANK))

PREDICT_PAIRS_SQL = f"""
SELECT p.user_id, p.movie_id, {_SCORE_SQL} AS score
FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings) p
JOIN user_vectors u ON u.id = p.user_id JOIN movie_vectors m ON m.id = p.movie_id"""

JOIN_PREDICTIONS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, {_SCORE_SQL} AS score
FROM movie_ratings r JOIN user_vectors u ON u.id = r.user_id JOIN movie_vectors m ON m.id = r.movie_id
WHERE {SPLIT_CASE_SQL.replace('ts', 'r.ts')} = 'test'"""

_SCORED_ROWS_SQL = f"""
SELECT r.*, {SPLIT_CASE_SQL.replace('ts', 'r.ts')} AS split, {_SCORE_SQL} AS score
FROM movie_ratings r LEFT JOIN user_vectors u ON u.id = r.user_id LEFT JOIN movie_vectors m ON m.id = r.movie_id"""

EVALUATE_HOLDOUT_SQL = f"""
WITH s AS ({_SCORED_ROWS_SQL})
SELECT sqrt(avg((rating - score) * (rating - score))) AS rmse, count(score) AS n_scored, count(*) AS n_total
FROM s WHERE split = 'test'"""

SCORE_RMSE_BY_SPLIT_SQL = f"""
WITH s AS ({_SCORED_ROWS_SQL})
SELECT names.split, sqrt(avg((rating - score) * (rating - score))) AS rmse, count(score) AS n_scored,
       count(s.split) AS n_total
FROM (VALUES ('train'), ('validation'), ('test')) names(split) LEFT JOIN s ON s.split = names.split
GROUP BY names.split"""

MODEL_SCORE_DRIFT_SQL = f"""
WITH s AS ({_SCORED_ROWS_SQL})
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS n_scored, avg(rating) AS mean_rating, avg(score) AS mean_score,
       sqrt(avg((rating - score) * (rating - score))) AS rmse
FROM s WHERE score IS NOT NULL GROUP BY 1"""

RMSE_BY_USER_ACTIVITY_SQL = f"""
WITH s AS ({_SCORED_ROWS_SQL}),
tc AS (SELECT user_id, count(*) AS n FROM s WHERE split = 'train' GROUP BY user_id),
t AS (SELECT s.*, coalesce(tc.n, 0) AS n_train FROM s LEFT JOIN tc USING (user_id)
      WHERE split = 'test' AND score IS NOT NULL)
SELECT CASE WHEN n_train = 0 THEN '0' WHEN n_train < 10 THEN '1-9' WHEN n_train < 100 THEN '10-99'
            WHEN n_train < 1000 THEN '100-999' ELSE '1000+' END AS band,
       sqrt(avg((rating - score) * (rating - score))) AS rmse, count(*) AS n_scored,
       count(DISTINCT user_id) AS n_users
FROM t GROUP BY 1"""

GLOBAL_MEAN_BASELINE_SQL = f"""
WITH s AS (SELECT *, {SPLIT_CASE_SQL} AS split FROM movie_ratings),
mu AS (SELECT avg(rating) AS mu FROM s WHERE split = 'train')
SELECT names.split, any_value(mu.mu) AS mu,
       sqrt(avg((s.rating - mu.mu) * (s.rating - mu.mu))) AS rmse, count(s.split) AS n_rows
FROM (VALUES ('validation'), ('test')) names(split) CROSS JOIN mu LEFT JOIN s ON s.split = names.split
GROUP BY names.split"""

RMSE_BY_GENRE_SQL = f"""
WITH s AS ({_SCORED_ROWS_SQL}),
catalog AS (SELECT movie_id, max_by(genres, (title, genres)) AS genres FROM movies GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog)
SELECT g.genre, sqrt(avg((s.rating - s.score) * (s.rating - s.score))) AS rmse, count(*) AS n_scored
FROM s JOIN g USING (movie_id) WHERE s.split = 'test' AND s.score IS NOT NULL GROUP BY g.genre"""


def rmse_by_rating_value(ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                         rank: int = DEFAULT_RANK) -> DataFrame:
    """Test error of the stored model per actual rating value, with the mean score given to those rows.

    Shows whether extreme or out-of-range ratings are fitted worse than the
    middle of the scale.
    """
    test = score_rows(split_part(split_ratings(ratings), "test"), user_vectors, movie_vectors, rank)
    return test.groupBy("rating").agg(rmse(F.col("rating") - F.col("score")).alias("rmse"),
                                      F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_scored"))


RMSE_BY_RATING_VALUE_SQL = f"""
WITH s AS ({_SCORED_ROWS_SQL})
SELECT rating, sqrt(avg((rating - score) * (rating - score))) AS rmse, avg(score) AS mean_score,
       count(*) AS n_scored
FROM s WHERE split = 'test' AND score IS NOT NULL GROUP BY rating"""
