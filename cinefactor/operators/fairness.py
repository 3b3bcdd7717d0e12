"""Rating levels of movies and users, each corrected for the other side.

A movie rated mostly by generous users looks better than it is, and a user who
picks good movies looks generous. Both effects are separated by giving every
user and every movie a bias, fitted together by regularised least squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.operators.profile import latest_rating_per_pair
from cinefactor.session import ensure_checkpoint_dir

# Movie tables up to this many rows (16 bytes each) are sent to all tasks; larger ones are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def fair_levels(ratings: DataFrame, ridge: float = 0.1, tolerance: float = 1e-5, max_iter: int = 500) -> DataFrame:
    """``side, id, n_ratings, mean_rating, level`` of every user and movie with a current rating.

    The biases minimise the squared error of ``mean + user bias + movie bias``
    over the current ratings (see :func:`latest_rating_per_pair`), plus ``ridge``
    times the sum of their squares. A level is the overall mean plus the bias.

    User biases follow from the movie biases, so only the latter are searched, by
    conjugate gradients. All ratings of a user stand in one partition, at most one
    per movie. A step reads them once and shuffles one sum per movie and task. The
    equations' least eigenvalue is at least ``ridge``. Hence the search can stop when the
    remaining residual proves every bias right to within ``tolerance``.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    by_user = Window.partitionBy("user_id")

    def per_user(value: Column) -> Column:
        return F.sum(value).over(by_user) / (F.count("*").over(by_user) + ridge)

    pairs = latest_rating_per_pair(ratings).where("rating is not null").select("user_id", "movie_id", "rating")
    pairs = pairs.repartition("user_id").sortWithinPartitions("user_id").persist()
    try:
        mean = pairs.agg(F.avg("rating")).first()[0]
        if mean is None:
            return ratings.sparkSession.createDataFrame([], "side string, id bigint, n_ratings bigint, mean_rating double, level double")
        # Per user, what is left of the ratings after the best bias for movie biases of zero.
        rest = F.col("rating") - F.lit(mean)
        start = pairs.withColumn("rest", rest - per_user(rest))
        movies = start.groupBy("movie_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"), F.sum("rest").alias("r"))
        movies = movies.withColumn("x", F.lit(0.0)).withColumn("p", F.col("r") / (F.col("n") + ridge)).checkpoint()
        few = movies.count() <= MOST_BROADCAST

        def with_movies(column: str) -> DataFrame:
            known = movies.select("movie_id", F.col(column).alias("value"))
            return pairs.join(F.broadcast(known) if few else known, "movie_id")

        for _ in range(max_iter):
            shared = with_movies("p").withColumn("shared", per_user(F.col("value")))
            moved = shared.groupBy("movie_id").agg(F.sum("shared").alias("shared"))
            step = movies.join(moved, "movie_id").withColumn("q", (F.col("n") + ridge) * F.col("p") - F.col("shared")).drop("shared").checkpoint()
            weight = F.col("n") + ridge
            left, pq, rz, rzq, qzq = step.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("p") * F.col("q")), F.sum(F.col("r") * F.col("r") / weight),
                                              F.sum(F.col("r") * F.col("q") / weight), F.sum(F.col("q") * F.col("q") / weight)).first()
            if left ** 0.5 <= ridge * tolerance or pq <= 0:
                break
            a = rz / pq
            b = max(0.0, rz - 2 * a * rzq + a * a * qzq) / rz
            r = F.col("r") - a * F.col("q")
            movies = step.select("movie_id", "n", "mean_rating", r.alias("r"), (F.col("x") + a * F.col("p")).alias("x"), (r / weight + b * F.col("p")).alias("p"))
        else:
            raise RuntimeError(f"no solution within {max_iter} steps")
        users = with_movies("x").groupBy("user_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                                        (F.lit(mean) + F.sum(rest - F.col("value")) / (F.count("*") + ridge)).alias("level"))
        users = users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "n_ratings", "mean_rating", "level")
        return users.unionByName(movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), F.col("n").alias("n_ratings"),
                                               "mean_rating", (F.lit(mean) + F.col("x")).alias("level"))).checkpoint()
    finally:
        pairs.unpersist()
