"""Co-rated pair counts against a brute-force count, with a heavy user and ties."""

import itertools

import numpy as np

from cinefactor.operators.similarity import co_rated_movie_pairs, pair_counts


def test_pair_counts_and_top_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    # Made-up history: user 100 rates every movie (some twice); others rate a random handful.
    for m in range(1, 41):
        rows += [(100, m), (100, m)]
    for u in range(1, 60):
        for m in rng.choice(np.arange(1, 41), size=rng.integers(1, 12), replace=False, p=None):
            rows.append((u, int(m)))
    rows.append((7, 999))
    df = spark.createDataFrame([(u, m, 3.0, 1) for u, m in rows], "user_id bigint, movie_id bigint, rating double, "
                                                                  "ts bigint")
    catalog = spark.createDataFrame([(m,) for m in range(1, 41)], "movie_id bigint")
    sets = {}
    for u, m in set(rows):
        if m <= 40:
            sets.setdefault(m, set()).add(u)
    counts = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
              if sets[a] & sets[b]}
    got = {(r["movie_a"], r["movie_b"]): r["n_common"]
           for r in pair_counts(df.select("user_id", "movie_id").distinct(), catalog).collect()}
    assert got == counts
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    top = co_rated_movie_pairs(df, catalog, n=15, seed_movies=8).orderBy("position").collect()
    assert [((r["movie_a"], r["movie_b"]), r["n_common"]) for r in top] == ranked
    assert [r["position"] for r in top] == list(range(1, 16))


def test_few_co_rated_pairs_are_topped_up_with_zero_pairs(spark):
    # Made-up history: only movies 3 and 5 share a user; the catalog has six movies.
    df = spark.createDataFrame([(1, 3, 4.0, 1), (1, 5, 3.0, 2), (2, 6, 1.0, 3)],
                               "user_id bigint, movie_id bigint, rating double, ts bigint")
    catalog = spark.createDataFrame([(m,) for m in [1, 2, 3, 4, 5, 6]], "movie_id bigint")
    got = [(r["position"], r["movie_a"], r["movie_b"], r["n_common"])
           for r in co_rated_movie_pairs(df, catalog, n=4).orderBy("position").collect()]
    assert got == [(1, 3, 5, 1), (2, 1, 2, 0), (3, 1, 3, 0), (4, 1, 4, 0)]
