"""Recommendation jobs over a folder of tables, scored with the stored factor model.

``fn(spark, base_dir) -> DataFrame``. Requesting users are the distinct users
of the request log; the catalog has one row per movie id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefactor.operators import audience, explain, outcomes, similarity
from cinefactor.operators import recommend as rec
from cinefactor.operators.catalog import dedupe_catalog
from cinefactor.operators.splits import requesting_users
from cinefactor.session import work_dir
from cinefactor.sources import tables as t


def _inputs(spark: SparkSession, base_dir: str):
    return (t.ratings(spark, base_dir), dedupe_catalog(t.movies(spark, base_dir)),
            t.user_vectors(spark, base_dir), t.movie_vectors(spark, base_dir))


def recommend_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best unrated catalog movies of each requesting user."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    users = requesting_users(t.rec_requests(spark, base_dir))
    return rec.recommend_top_k(ratings, catalog, uv, mv, users, k=50)


def top_50_described(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    users = requesting_users(t.rec_requests(spark, base_dir))
    return rec.with_titles(rec.recommend_top_k(ratings, catalog, uv, mv, users, k=50), catalog)


def describe_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions 1 to 20 of each requesting user's list, with title and genres."""
    return top_50_described(spark, base_dir).where(F.col("position") <= rec.SHOWN)


def group_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's first 20 recommendations grouped by genre string as 'id title' entries."""
    return rec.group_by_genre(describe_recommendations(spark, base_dir))


def user_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = t.ratings(spark, base_dir)
    catalog = dedupe_catalog(t.movies(spark, base_dir))
    return rec.user_genres(ratings, catalog, requesting_users(t.rec_requests(spark, base_dir)))


def filter_by_user_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-50 entries whose whole genre string the user has rated."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    users = requesting_users(t.rec_requests(spark, base_dir))
    described = rec.with_titles(rec.recommend_top_k(ratings, catalog, uv, mv, users, k=50), catalog)
    return rec.filter_by_user_genres(described, rec.user_genres(ratings, catalog, users))


def filter_by_user_genre_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-50 entries sharing any genre name with something the user rated."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    users = requesting_users(t.rec_requests(spark, base_dir))
    described = rec.with_titles(rec.recommend_top_k(ratings, catalog, uv, mv, users, k=50), catalog)
    return rec.filter_by_user_genre_tokens(described, ratings, catalog, users)


def genre_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and rated genre string, the titles of matching top-50 entries in order."""
    return rec.genre_report(filter_by_user_genres(spark, base_dir))


def recommend_in_user_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best unrated movies within the genre strings each requesting user has rated."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    users = requesting_users(t.rec_requests(spark, base_dir))
    return rec.recommend_in_user_genres(ratings, catalog, uv, mv, users, k=rec.SHOWN)


def unseen_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = t.ratings(spark, base_dir)
    catalog = dedupe_catalog(t.movies(spark, base_dir))
    return rec.unseen_candidates(ratings, catalog, requesting_users(t.rec_requests(spark, base_dir)))


def recommend_for_user(spark: SparkSession, base_dir: str, user_id: int | None = None) -> DataFrame:
    """The 20 movies one user should see, with titles; by default the user of the earliest request."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    if user_id is None:
        first = t.rec_requests(spark, base_dir).orderBy("request_id").first()
        user_id = first["user_id"] if first else None
    one = F.lit(user_id).cast("bigint")
    recs = rec.recommend_top_k(ratings.where(F.col("user_id") == one), catalog, uv.where(F.col("id") == one), mv, k=rec.SHOWN)
    return rec.with_titles(recs, catalog)


def serve_recommendation_requests(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Top-k lists for every request, written as a table keyed by request and read back."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    served = rec.serve_requests(t.rec_requests(spark, base_dir), ratings, catalog, uv, mv)
    path = out_path or work_dir(spark, "served-requests")
    (served.repartition("request_id").sortWithinPartitions("request_id", "position")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def recommend_all_users_top_k(spark: SparkSession, base_dir: str, out_path: str | None = None,
                              k: int = 50) -> DataFrame:
    """Top-k lists for every user with a vector, written as a table clustered by user and read back."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    lists = rec.recommend_top_k(ratings, catalog, uv, mv, None, k=k)
    path = out_path or work_dir(spark, "all-user-lists")
    (lists.repartition("user_id").sortWithinPartitions("user_id", "position")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def approx_recommend_all_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-10 lists for every user. The blocked scorer is exact, which meets any recall target."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    return rec.recommend_top_k(ratings, catalog, uv, mv, None, k=10)


def recommendation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog reach and concentration of the top-50 lists of all users."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    lists = rec.recommend_top_k(ratings, catalog, uv, mv, None, k=50)
    return rec.recommendation_coverage(lists, catalog)


def precision_at_10_on_test(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    return rec.precision_at_k(rec.ranking_quality_at_k(ratings, catalog, uv, mv, k=10))


def ndcg_at_10_on_test(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    return rec.ndcg_at_k(rec.ranking_quality_at_k(ratings, catalog, uv, mv, k=10))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each movie with a non-zero vector, the 10 most similar movies by cosine."""
    return similarity.similar_movies(t.movie_vectors(spark, base_dir), k=10)


def approx_similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest movies per movie. The blocked scorer is exact, which meets any recall target."""
    return similar_movies(spark, base_dir)


def co_rated_movie_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 pairs of catalog movies with the most raters in common."""
    return similarity.co_rated_movie_pairs(t.ratings(spark, base_dir), t.movies(spark, base_dir), n=100)


def recommend_cold_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 unrated movies, with titles, for requesting users who have ratings but no stored vector."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    users = requesting_users(t.rec_requests(spark, base_dir))
    return rec.recommend_cold_users(ratings, catalog, uv, mv, users, k=rec.SHOWN)


def request_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status ('served', 'zero_k', 'no_vector', 'no_history') with distinct users."""
    return rec.request_coverage_report(t.rec_requests(spark, base_dir), t.ratings(spark, base_dir),
                                       t.user_vectors(spark, base_dir))


def explain_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each requesting user's 20 best movies, the movie they liked that it most resembles."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    recs = rec.recommend_top_k(ratings, catalog, uv, mv, requesting_users(t.rec_requests(spark, base_dir)), k=rec.SHOWN)
    return explain.explain_recommendations(recs, ratings, catalog, mv)


def measure_request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's list as of its time, compared with what the user rated afterwards."""
    return outcomes.request_outcomes(t.rec_requests(spark, base_dir), *_inputs(spark, base_dir))


def find_audience_for_new_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users most likely to enjoy each newly announced movie that nobody has rated."""
    ratings, catalog, uv, mv = _inputs(spark, base_dir)
    new = audience.newly_announced(t.catalog_lines(spark, base_dir), catalog, ratings, mv.withColumnRenamed("id", "movie_id"))
    return audience.audience(new, catalog, uv, mv)
