"""Ready-to-run reports over a folder of tables: ``fn(spark, base_dir) -> DataFrame``.

Each function reads the tables it needs from ``base_dir`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefactor.operators import catalog as cat
from cinefactor.operators import approx, fairness, profile, scoring, splits, tuning_log
from cinefactor.session import work_dir
from cinefactor.sources import tables as t


def rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, distinct users and distinct rated movies."""
    return profile.rating_stats(t.ratings(spark, base_dir))


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in each of the train, validation and test splits."""
    return profile.split_counts(t.ratings(spark, base_dir))


def profile_and_split_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first stage of the batch job: history profile and split sizes in one row."""
    return profile.profile_and_split(t.ratings(spark, base_dir))


def assign_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.assign_buckets(t.ratings(spark, base_dir))


def split_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.split_ratings(t.ratings(spark, base_dir))


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ratings of the users who asked for recommendations, with their split."""
    users = splits.requesting_users(t.rec_requests(spark, base_dir))
    return splits.user_history(t.ratings(spark, base_dir), users)


def movie_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.movie_rating_summary(t.ratings(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.user_activity_summary(t.ratings(spark, base_dir))


def rating_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.rating_value_histogram(t.ratings(spark, base_dir))


def ratings_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.ratings_per_month(t.ratings(spark, base_dir))


def heavy_user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.heavy_user_report(t.ratings(spark, base_dir))


def rating_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.rating_quality_report(t.ratings(spark, base_dir), t.movies(spark, base_dir))


def ratings_for_unknown_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.ratings_for_unknown_movies(t.ratings(spark, base_dir), t.movies(spark, base_dir),
                                              t.movie_vectors(spark, base_dir))


def cold_start_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.cold_start_report(t.ratings(spark, base_dir), t.user_vectors(spark, base_dir),
                                     t.movie_vectors(spark, base_dir))


def catalog_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_duplicate_ids(t.movies(spark, base_dir))


def most_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.most_rated_movies(t.ratings(spark, base_dir), t.movies(spark, base_dir))


def latest_rating_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.latest_rating_per_pair(t.ratings(spark, base_dir))


def genre_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.genre_popularity(t.ratings(spark, base_dir), t.movies(spark, base_dir))


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.user_genre_affinity(t.ratings(spark, base_dir), t.movies(spark, base_dir))


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.top_movies_per_genre(t.ratings(spark, base_dir), t.movies(spark, base_dir))


def predict_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every distinct rated (user, movie) pair under the stored model."""
    ratings = t.ratings(spark, base_dir)
    pairs = ratings.select("user_id", "movie_id").distinct()
    return scoring.predict_pairs(t.user_vectors(spark, base_dir), t.movie_vectors(spark, base_dir), pairs)


def join_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each test rating row with the stored model's score for it."""
    test = splits.split_part(t.ratings(spark, base_dir), "test")
    return scoring.score_rows(test, t.user_vectors(spark, base_dir), t.movie_vectors(spark, base_dir)) \
        .select("user_id", "movie_id", "rating", "ts", "score")


def evaluate_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.evaluate_holdout(t.ratings(spark, base_dir), t.user_vectors(spark, base_dir),
                                    t.movie_vectors(spark, base_dir))


def score_rmse_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_rmse_by_split(t.ratings(spark, base_dir), t.user_vectors(spark, base_dir),
                                       t.movie_vectors(spark, base_dir))


def model_score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.model_score_drift(t.ratings(spark, base_dir), t.user_vectors(spark, base_dir),
                                     t.movie_vectors(spark, base_dir))


def rmse_by_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.rmse_by_user_activity(t.ratings(spark, base_dir), t.user_vectors(spark, base_dir),
                                         t.movie_vectors(spark, base_dir))


def rmse_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.rmse_by_genre(t.ratings(spark, base_dir), t.movies(spark, base_dir),
                                 t.user_vectors(spark, base_dir), t.movie_vectors(spark, base_dir))


def global_mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.global_mean_baseline(t.ratings(spark, base_dir))


def select_best_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuning_log.best_trial_per_run(t.tuning_trials(spark, base_dir))


def tuning_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuning_log.tuning_run_summary(t.tuning_trials(spark, base_dir))


def compare_grid_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuning_log.compare_grid_settings(t.tuning_trials(spark, base_dir))


def materialise_splits(spark: SparkSession, base_dir: str, path: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Write the history partitioned by split (failing if the path exists) and report each split."""
    return splits.materialise_splits(spark, t.ratings(spark, base_dir), path or work_dir(spark, "splits"),
                                     overwrite)


def approx_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_rating_stats(t.ratings(spark, base_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_raters_per_movie(t.ratings(spark, base_dir))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles(t.ratings(spark, base_dir))


def approx_heavy_hitter_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_movies(t.ratings(spark, base_dir))


def rmse_by_rating_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of the stored model per actual rating value."""
    return scoring.rmse_by_rating_value(t.ratings(spark, base_dir), t.user_vectors(spark, base_dir),
                                        t.movie_vectors(spark, base_dir))


def tuning_run_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the winning setting or its error changed from one complete tuning run to the next."""
    return tuning_log.tuning_run_regression(t.tuning_trials(spark, base_dir))


def fair_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating levels of movies, corrected for generous raters, and of users, corrected for the movies they chose."""
    return fairness.fair_levels(t.ratings(spark, base_dir))
