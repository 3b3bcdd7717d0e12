"""Lists for users without a stored vector, against a numpy fold-in and ranking."""

import numpy as np

from cinefactor.operators.recommend import recommend_cold_users


def test_cold_user_lists_match_numpy(spark):
    # Made-up catalog, factors and history; user 2 and 3 have no stored vector, user 3 rated only an
    # unfactored movie, and user 2 rated movie 10 twice.
    movies = {10: [1.0, 0.0], 20: [0.0, 1.0], 30: [1.0, 1.0], 40: [0.5, -1.0], 50: [2.0, 0.5]}
    history = [(1, 10, 4.0, 1), (2, 10, 5.0, 2), (2, 10, 3.0, 3), (2, 20, 1.0, 4), (3, 99, 4.0, 5)]
    catalog = spark.createDataFrame([(m, f"M{m}", "Drama") for m in [10, 20, 30, 40, 50, 60]],
                                    "movie_id bigint, title string, genres string")
    mv = spark.createDataFrame(list(movies.items()), "id bigint, features array<float>")
    uv = spark.createDataFrame([(1, [1.0, 1.0])], "id bigint, features array<float>")
    ratings = spark.createDataFrame(history, "user_id bigint, movie_id bigint, rating double, ts bigint")
    users = spark.createDataFrame([(1,), (2,), (3,), (2,)], "user_id bigint")

    got = recommend_cold_users(ratings, catalog, uv, mv, users, k=2, rank=2).orderBy("user_id", "position").collect()

    rows = [(r, np.array(movies[m])) for u, m, r, _ in history if u == 2]
    ys = np.array([y for _, y in rows])
    a = ys.T @ ys + 0.1 * len(rows) * np.eye(2)
    x = np.linalg.solve(a, ys.T @ np.array([r for r, _ in rows]))
    scored = sorted(((-float(x @ np.array(v)), m) for m, v in movies.items() if m not in (10, 20)))
    want = [(2, pos + 1, m, -s) for pos, (s, m) in enumerate(scored[:2])]
    assert [(r["user_id"], r["position"], r["movie_id"]) for r in got] == [w[:3] for w in want]
    assert np.allclose([r["score"] for r in got], [w[3] for w in want], rtol=1e-9)
    assert all(r["title"] == f"M{r['movie_id']}" for r in got)
