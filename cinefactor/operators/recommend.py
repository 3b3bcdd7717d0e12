"""Ranked lists of unseen catalog movies for users, and what is built on them.

Candidates of a user are catalog movies that user never rated (in any
split); a candidate needs a movie vector and the user a user vector to be
scored. Ranking is by score descending, ties by movie id. All lists come from
:func:`cinefactor.operators.topk.top_k_by_dot`, which never materialises the
user x catalog product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.operators.catalog import movie_genre_names
from cinefactor.operators.splits import distinct_rows, of_users, split_part, split_ratings
from cinefactor.operators.topk import top_k_by_dot
from cinefactor.operators.training import fold_in
from cinefactor.session import ensure_checkpoint_dir

DEFAULT_K = 50
SHOWN = 20


def catalog_targets(catalog: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """Movie vectors of catalog movies: ``(id, features)``."""
    return movie_vectors.join(catalog.select(F.col("movie_id").alias("id")).distinct(), "id", "left_semi")


def user_queries(user_vectors: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """User vectors ``(id, features)``, restricted to ``users`` when given."""
    if users is None:
        return user_vectors.select("id", "features")
    return user_vectors.join(users.select(F.col("user_id").alias("id")), "id", "left_semi")


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct (user, movie) pairs a history holds, named for exclusion."""
    return distinct_rows(ratings.select(F.col("user_id").alias("query_id"), F.col("movie_id").alias("target_id")))


def recommend_top_k(ratings: DataFrame, catalog: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                    users: DataFrame | None = None, k: int = DEFAULT_K, exclude: DataFrame | None = None) -> DataFrame:
    """The ``k`` best-scored unrated catalog movies per user: ``(user_id, position, movie_id, score)``.

    ``users`` limits the users (all user vectors when None). ``exclude``
    overrides the pairs to leave out (by default everything in ``ratings``).
    Users without a vector get no rows.
    """
    queries = user_queries(user_vectors, users)
    targets = catalog_targets(catalog, movie_vectors)
    if exclude is None:
        exclude = ratings
    pairs = _relevant_pairs(exclude, users, targets)
    return top_k_by_dot(queries, targets, k, exclude=pairs)


def _relevant_pairs(ratings: DataFrame, users: DataFrame | None, targets: DataFrame) -> DataFrame:
    """Exclusion pairs that can matter: for a user subset, their user is asked for, and their movie is a target.

    Users come first and duplicates last, so a few users' lists do not shuffle the history.
    """
    if users is not None:
        ratings = of_users(ratings, users)
    ratings = ratings.join(targets.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    return rated_pairs(ratings)


def unseen_candidates(ratings: DataFrame, catalog: DataFrame, users: DataFrame,
                      block_rows: int = 4096) -> DataFrame:
    """Every (user, catalog movie) pair the user never rated.

    The output is itself users x catalog, so only its parts are moved: catalog
    ids packed into blocks, and what each user rated of each block. Pairs
    arise where a user and a block meet, and no shuffle follows. The parts are
    small for what they yield, so the number of tasks does not go by their size.
    """
    ids = catalog.select("movie_id").distinct()
    n_blocks = max(1, math.ceil(ids.count() / block_rows))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks))
    blocks = ids.groupBy(block.alias("block")).agg(F.collect_list("movie_id").alias("movie_ids"))
    users = users.select("user_id").distinct()
    rated = (of_users(ratings.select("user_id", "movie_id"), users).distinct()
             .groupBy("user_id", block.alias("block")).agg(F.collect_list("movie_id").alias("rated")))
    user_blocks = (users.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))))
                   .join(rated, ["user_id", "block"], "left")
                   .repartition(4 * catalog.sparkSession.sparkContext.defaultParallelism, "user_id", "block"))
    unseen = F.when(F.col("rated").isNull(), F.col("movie_ids")).otherwise(F.array_except("movie_ids", "rated"))
    return user_blocks.join(F.broadcast(blocks), "block").select("user_id", F.explode(unseen).alias("movie_id"))


def with_titles(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    return recs.join(catalog.select("movie_id", "title", "genres"), "movie_id") \
        .select("user_id", "position", "movie_id", "score", "title", "genres")


def describe_recommendations(recs: DataFrame, catalog: DataFrame, n: int = SHOWN) -> DataFrame:
    """Catalog title and genres for each list entry, keeping positions 1 to ``n``."""
    return with_titles(recs.where(F.col("position") <= n), catalog)


def user_genres(ratings: DataFrame, catalog: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Distinct whole genre strings of the catalog movies each user rated (any split, any rating)."""
    rated = ratings.select("user_id", "movie_id")
    if users is not None:
        rated = of_users(rated, users)
    return distinct_rows(rated.join(catalog.select("movie_id", "genres"), "movie_id")
                         .select("user_id", F.col("genres").alias("genre")))


def filter_by_user_genres(described: DataFrame, profile: DataFrame) -> DataFrame:
    """List entries whose whole genre string the user has rated, keeping their positions."""
    return (described.join(profile.select("user_id", F.col("genre").alias("genres")), ["user_id", "genres"],
                           "left_semi")
            .select("user_id", "position", "movie_id", "score", "title", "genres"))


def filter_by_user_genre_tokens(described: DataFrame, ratings: DataFrame, catalog: DataFrame,
                                users: DataFrame | None = None) -> DataFrame:
    """List entries sharing at least one genre name with a catalog movie the user rated.

    ``users`` names the users of the lists, if known. ``described`` is read once, so lists are not scored again.
    """
    rated = ratings.select("user_id", "movie_id")
    if users is not None:
        rated = of_users(rated, users)
    names = (rated.join(movie_genre_names(catalog), "movie_id").select("user_id", "genre").distinct()
             .groupBy("user_id").agg(F.collect_list("genre").alias("names")))
    return (described.join(names, "user_id").where(F.arrays_overlap(F.split("genres", r"\|"), "names"))
            .select(*described.columns))


def _grouped_by_genre(entries: DataFrame, value: F.Column, name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(F.col("position"), value.alias("v"))))
    return (entries.groupBy("user_id", F.col("genres").alias("genre"))
            .agg(F.transform(ordered, lambda s: s["v"]).alias(name)))


def group_by_genre(described: DataFrame) -> DataFrame:
    """Per user and genre string, '<id> <title>' entries in list order."""
    return _grouped_by_genre(described, F.concat_ws(" ", F.col("movie_id").cast("string"), F.col("title")),
                             "entries")


def genre_report(filtered: DataFrame) -> DataFrame:
    """Per user and genre string, bare titles in list order."""
    return _grouped_by_genre(filtered, F.col("title"), "titles")


def genre_ids(catalog: DataFrame) -> DataFrame:
    """A dense integer id for each distinct whole genre string of the catalog."""
    distinct = catalog.select("genres").distinct()
    return distinct.withColumn("grp", F.dense_rank().over(Window.orderBy("genres")).cast("bigint"))


def recommend_in_user_genres(ratings: DataFrame, catalog: DataFrame, user_vectors: DataFrame,
                             movie_vectors: DataFrame, users: DataFrame, k: int = SHOWN) -> DataFrame:
    """The best ``k`` unrated movies among those whose genre string the user has rated.

    The genre restriction is applied before ranking, inside the scoring
    blocks, so a user still gets ``k`` rows when enough such movies exist.
    """
    ids = genre_ids(catalog)
    movie_groups = catalog.join(ids, "genres").select(F.col("movie_id").alias("id"), "grp")
    targets = catalog_targets(catalog, movie_vectors).join(movie_groups, "id")
    profile = user_genres(ratings, catalog, users)
    allowed = (profile.join(ids, profile["genre"] == ids["genres"])
               .select(F.col("user_id").alias("query_id"), "grp"))
    queries = user_queries(user_vectors, users)
    pairs = _relevant_pairs(ratings, queries.select(F.col("id").alias("user_id")), targets)
    recs = top_k_by_dot(queries, targets, k, exclude=pairs, allowed=allowed)
    return with_titles(recs, catalog)


def serve_requests(requests: DataFrame, ratings: DataFrame, catalog: DataFrame, user_vectors: DataFrame,
                   movie_vectors: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Top-k lists per request, k from the request (null means ``default_k``, 0 means none).

    Lists are computed once per distinct user at the largest k asked for and
    cut per request, so repeated requests cost no extra scoring.
    """
    wanted = requests.select("request_id", "user_id", F.coalesce("k", F.lit(default_k)).alias("k"))
    max_k = wanted.agg(F.max("k")).first()[0] or 0
    users = wanted.where(F.col("k") > 0).select("user_id").distinct()
    lists = recommend_top_k(ratings, catalog, user_vectors, movie_vectors, users, k=int(max_k))
    return (wanted.join(lists, "user_id").where(F.col("position") <= F.col("k"))
            .select("request_id", "user_id", "position", "movie_id", "score"))


def recommendation_coverage(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much of the catalog a set of lists reaches and the movie in most lists.

    The two counts that come from other tables are scalars computed first, so
    the report is one aggregate over the per-movie list counts. The lists are
    scored once and kept in the checkpoint folder.
    """
    ensure_checkpoint_dir(lists.sparkSession)
    lists = lists.select("user_id", "movie_id").checkpoint()
    n_users = lists.select("user_id").distinct().count()
    n_catalog = catalog.select("movie_id").distinct().count()
    per_movie = lists.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n_lists"))
    most = F.max_by("movie_id", F.struct(F.col("n_lists"), -F.col("movie_id")))
    return per_movie.agg(
        F.lit(n_users).cast("bigint").alias("n_users"),
        F.lit(n_catalog).cast("bigint").alias("n_catalog"),
        F.count(F.lit(1)).alias("n_recommended"),
        (F.count(F.lit(1)) / F.lit(float(n_catalog) if n_catalog else None)).alias("coverage"),
        most.alias("top_movie"),
        F.max("n_lists").cast("bigint").alias("top_movie_lists"))


def ranking_quality_at_k(ratings: DataFrame, catalog: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                         k: int = 10, relevant_rating: float = 4.0) -> DataFrame:
    """Per user with a relevant test movie: hits in the top ``k``, precision, recall and NDCG.

    Lists are scored for users with a vector and a test row, leaving out movies
    the user rated in train; a user with nothing left to list has no hits. Relevant movies are catalog movies rated at least
    ``relevant_rating`` in test.
    """
    split = split_ratings(ratings)
    train = split_part(split, "train")
    test = split_part(split, "test")
    ids = catalog.select("movie_id").distinct()
    test_users = test.select("user_id").distinct()
    lists = recommend_top_k(train, catalog, user_vectors, movie_vectors, test_users, k=k, exclude=train)
    relevant = distinct_rows(test.where(F.col("rating") >= relevant_rating).join(ids, "movie_id", "left_semi")
                             .select("user_id", "movie_id"))
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    hits = (lists.join(relevant, ["user_id", "movie_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_hits"),
                                    F.sum(1.0 / F.log2(F.col("position") + 1)).alias("dcg")))
    scored_users = user_vectors.select(F.col("id").alias("user_id"))
    per_user = (n_rel.join(scored_users, "user_id", "left_semi").join(hits, "user_id", "left")
                .select("user_id", "n_relevant", F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                        F.coalesce("dcg", F.lit(0.0)).alias("dcg")))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_relevant"))), F.lit(0.0),
                        lambda acc, p: acc + 1.0 / F.log2(p + 1))
    return per_user.select("user_id", "n_relevant", "n_hits",
                           (F.col("n_hits") / F.lit(float(k))).alias("precision"),
                           (F.col("n_hits") / F.col("n_relevant")).alias("recall"),
                           (F.col("dcg") / ideal).alias("ndcg"))


def precision_at_k(quality: DataFrame) -> DataFrame:
    return quality.agg(F.count(F.lit(1)).alias("n_users"), F.avg("precision").alias("mean_precision"),
                       F.avg("recall").alias("mean_recall"))


def ndcg_at_k(quality: DataFrame) -> DataFrame:
    return quality.agg(F.count(F.lit(1)).alias("n_users"), F.avg("ndcg").alias("mean_ndcg"))



# DuckDB statements stating what the list queries return, over tables registered under their names.

_CATALOG = """(SELECT movie_id, max_by(title, (title, genres)) AS title, max_by(genres, (title, genres)) AS genres
               FROM movies GROUP BY movie_id)"""

_SCORE = " + ".join(f"CAST(u.features[{i + 1}] AS DOUBLE) * CAST(m.features[{i + 1}] AS DOUBLE)" for i in range(8))


def _lists_sql(users: str, k: int, exclude: str = "movie_ratings", extra_where: str = "TRUE") -> str:
    return f"""
SELECT user_id, CAST(position AS INTEGER) AS position, movie_id, score FROM (
  SELECT us.user_id, c.movie_id, {_SCORE} AS score,
         row_number() OVER (PARTITION BY us.user_id ORDER BY {_SCORE} DESC, c.movie_id) AS position
  FROM {users} us
  JOIN user_vectors u ON u.id = us.user_id
  CROSS JOIN (SELECT DISTINCT movie_id FROM movies) c
  JOIN movie_vectors m ON m.id = c.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM {exclude} x WHERE x.user_id = us.user_id AND x.movie_id = c.movie_id)
    AND {extra_where})
WHERE position <= {k}"""


_REQUESTERS = "(SELECT DISTINCT user_id FROM rec_requests)"

RECOMMEND_TOP_K_SQL = _lists_sql(_REQUESTERS, 50)

RECOMMEND_ALL_USERS_TOP_K_SQL = _lists_sql("(SELECT id AS user_id FROM user_vectors)", 50)

_DESCRIBED_50 = f"""(SELECT l.*, c.title, c.genres FROM ({RECOMMEND_TOP_K_SQL}) l JOIN {_CATALOG} c USING (movie_id))"""

DESCRIBE_RECOMMENDATIONS_SQL = f"SELECT * FROM {_DESCRIBED_50} WHERE position <= 20"

_USER_GENRES = f"""(SELECT DISTINCT r.user_id, c.genres AS genre FROM movie_ratings r JOIN {_CATALOG} c USING (movie_id)
                    WHERE r.user_id IN (SELECT user_id FROM rec_requests))"""

USER_GENRES_SQL = f"SELECT * FROM {_USER_GENRES}"

FILTER_BY_USER_GENRES_SQL = f"""
SELECT d.* FROM {_DESCRIBED_50} d
WHERE EXISTS (SELECT 1 FROM {_USER_GENRES} g WHERE g.user_id = d.user_id AND g.genre = d.genres)"""

FILTER_BY_USER_GENRE_TOKENS_SQL = f"""
WITH names AS (SELECT DISTINCT r.user_id, unnest(string_split(c.genres, '|')) AS name
               FROM movie_ratings r JOIN {_CATALOG} c USING (movie_id))
SELECT d.* FROM {_DESCRIBED_50} d
WHERE EXISTS (SELECT 1 FROM names n WHERE n.user_id = d.user_id
              AND list_contains(string_split(d.genres, '|'), n.name))"""

GROUP_BY_GENRE_SQL = f"""
SELECT user_id, genres AS genre, list(CAST(movie_id AS VARCHAR) || ' ' || title ORDER BY position) AS entries
FROM ({DESCRIBE_RECOMMENDATIONS_SQL}) GROUP BY user_id, genres"""

GENRE_REPORT_SQL = f"""
SELECT user_id, genres AS genre, list(title ORDER BY position) AS titles
FROM ({FILTER_BY_USER_GENRES_SQL}) GROUP BY user_id, genres"""

RECOMMEND_IN_USER_GENRES_SQL = f"""
SELECT l.*, c.title, c.genres FROM ({_lists_sql(_REQUESTERS, 20, extra_where=
    f"EXISTS (SELECT 1 FROM {_USER_GENRES} g JOIN {_CATALOG} cc ON cc.genres = g.genre "
    "WHERE g.user_id = us.user_id AND cc.movie_id = c.movie_id)")}) l
JOIN {_CATALOG} c USING (movie_id)"""

RECOMMEND_FOR_USER_SQL = f"""
SELECT l.*, c.title, c.genres FROM ({_lists_sql(
    "(SELECT user_id FROM rec_requests ORDER BY request_id LIMIT 1)", 20)}) l
JOIN {_CATALOG} c USING (movie_id)"""

UNSEEN_CANDIDATES_SQL = """
SELECT us.user_id, c.movie_id FROM (SELECT DISTINCT user_id FROM rec_requests) us
CROSS JOIN (SELECT DISTINCT movie_id FROM movies) c
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = us.user_id AND r.movie_id = c.movie_id)"""

SERVE_RECOMMENDATION_REQUESTS_SQL = f"""
SELECT q.request_id, l.user_id, l.position, l.movie_id, l.score
FROM rec_requests q JOIN ({_lists_sql(_REQUESTERS, 1000000)}) l USING (user_id)
WHERE l.position <= coalesce(q.k, 50)"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH l AS ({RECOMMEND_ALL_USERS_TOP_K_SQL}),
pm AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM l GROUP BY movie_id)
SELECT (SELECT count(DISTINCT user_id) FROM l) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM movies) AS n_catalog,
       (SELECT count(*) FROM pm) AS n_recommended,
       (SELECT count(*) FROM pm) / (SELECT count(DISTINCT movie_id) FROM movies) AS coverage,
       (SELECT movie_id FROM pm ORDER BY n DESC, movie_id LIMIT 1) AS top_movie,
       (SELECT max(n) FROM pm) AS top_movie_lists"""


def recommend_cold_users(ratings: DataFrame, catalog: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                         users: DataFrame, k: int = SHOWN, reg_param: float = 0.1, rank: int = 8) -> DataFrame:
    """Lists for users who have ratings but no stored vector.

    A vector is folded in from all of the user's ratings with the movie
    factors held fixed ((sum y y^T + lambda n I) x = sum r y), then the user's
    unrated catalog movies are ranked as for any other user. Users with no
    rating of a factored movie get no rows.
    """
    cold = (users.select("user_id").distinct()
            .join(user_vectors.select(F.col("id").alias("user_id")), "user_id", "left_anti"))
    history = ratings.join(cold, "user_id", "left_semi")
    vectors = fold_in(history, movie_vectors, "user_id", "movie_id", reg_param, rank) \
        .select(F.col("user_id").alias("id"), "features")
    targets = catalog_targets(catalog, movie_vectors)
    pairs = _relevant_pairs(history, None, targets)
    return with_titles(top_k_by_dot(vectors, targets, k, exclude=pairs), catalog)


def request_coverage_report(requests: DataFrame, ratings: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """How many requests can be served, and why not: per status, requests and distinct users.

    Status of a request, first match wins: 'zero_k' (k = 0), 'no_vector' (no
    user vector), 'no_history' (no rating at all), else 'served'. History is
    looked up only for the requesting users, via a semi-join.
    """
    asked = requests.select("user_id").distinct()
    with_vector = user_vectors.select(F.col("id").alias("user_id"), F.lit(True).alias("has_vector"))
    with_history = (ratings.select("user_id").join(asked, "user_id", "left_semi").distinct()
                    .withColumn("has_history", F.lit(True)))
    status = (F.when(F.col("k") == 0, F.lit("zero_k"))
              .when(F.col("has_vector").isNull(), F.lit("no_vector"))
              .when(F.col("has_history").isNull(), F.lit("no_history"))
              .otherwise(F.lit("served")))
    return (requests.join(with_vector, "user_id", "left").join(with_history, "user_id", "left")
            .groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("user_id").alias("n_users")))


REQUEST_COVERAGE_REPORT_SQL = """
SELECT CASE WHEN q.k = 0 THEN 'zero_k'
            WHEN q.user_id NOT IN (SELECT id FROM user_vectors) THEN 'no_vector'
            WHEN q.user_id NOT IN (SELECT user_id FROM movie_ratings) THEN 'no_history'
            ELSE 'served' END AS status,
       count(*) AS n_requests, count(DISTINCT q.user_id) AS n_users
FROM rec_requests q GROUP BY 1"""

APPROX_RECOMMEND_ALL_USERS_SQL = _lists_sql("(SELECT id AS user_id FROM user_vectors)", 10)

_TEST_LISTS = f"""(
  SELECT user_id, position, movie_id FROM ({_lists_sql(
      "(SELECT DISTINCT user_id FROM movie_ratings WHERE CAST(ts % 10 AS INTEGER) >= 8)", 10,
      exclude="(SELECT user_id, movie_id FROM movie_ratings WHERE CAST(ts % 10 AS INTEGER) < 6)")}))"""

_RELEVANT = """(SELECT DISTINCT user_id, movie_id FROM movie_ratings
               WHERE CAST(ts % 10 AS INTEGER) >= 8 AND rating >= 4
                 AND movie_id IN (SELECT movie_id FROM movies))"""

_PER_USER_QUALITY = f"""(
  SELECT r.user_id, count(*) AS n_relevant,
         count(l.movie_id) AS n_hits,
         coalesce(sum(1.0 / log2(l.position + 1)), 0) AS dcg
  FROM {_RELEVANT} r LEFT JOIN {_TEST_LISTS} l ON l.user_id = r.user_id AND l.movie_id = r.movie_id
  WHERE r.user_id IN (SELECT id FROM user_vectors)
  GROUP BY r.user_id)"""

PRECISION_AT_10_SQL = f"""
SELECT count(*) AS n_users, avg(n_hits / 10.0) AS mean_precision, avg(n_hits / n_relevant) AS mean_recall
FROM {_PER_USER_QUALITY}"""

NDCG_AT_10_SQL = f"""
WITH ideal AS (SELECT p AS k, sum(1.0 / log2(p + 1)) OVER (ORDER BY p) AS idcg FROM range(1, 11) t(p))
SELECT count(*) AS n_users, avg(q.dcg / ideal.idcg) AS mean_ndcg
FROM {_PER_USER_QUALITY} q JOIN ideal ON ideal.k = least(10, q.n_relevant)"""
