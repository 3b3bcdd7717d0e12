"""Approximate reports checked against exact answers computed with DuckDB."""

import math
import os

import duckdb
import pytest

from cinefactor.plans import reports


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def exact(base, sql):
    return duckdb.sql(sql.replace("{R}", f"read_parquet('{base}/movie_ratings.parquet')")).fetchall()


def test_stats_within_three_percent(spark, base):
    row = reports.approx_rating_stats(spark, base).first()
    n, users, movies = exact(base, "SELECT count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM {R}")[0]
    assert row["n_ratings"] == n
    assert abs(row["approx_users"] - users) <= 0.03 * users
    assert abs(row["approx_movies"] - movies) <= 0.03 * movies


def test_distinct_raters_per_movie(spark, base):
    got = {r["movie_id"]: (r["approx_users"], r["n_ratings"]) for r in
           reports.approx_distinct_raters_per_movie(spark, base).collect()}
    want = {m: (u, n) for m, u, n in exact(base, "SELECT movie_id, count(DISTINCT user_id), count(*) FROM {R} GROUP BY 1")}
    assert got.keys() == want.keys()
    errors = [abs(got[m][0] - want[m][0]) / want[m][0] for m in want]
    assert all(got[m][1] == want[m][1] for m in want)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_ratings_near_the_right_rank(spark, base):
    got = {r["movie_id"]: r for r in reports.approx_rating_quantiles(spark, base).collect()}
    ratings = {}
    for m, r in exact(base, "SELECT movie_id, rating FROM {R}"):
        ratings.setdefault(m, []).append(r)
    assert got.keys() == ratings.keys()
    for m, values in ratings.items():
        values.sort()
        n = len(values)
        assert got[m]["n_ratings"] == n
        slack = max(1, 0.01 * n)
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[m][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r["movie_id"]: r["approx_ratings"] for r in reports.approx_heavy_hitter_movies(spark, base).collect()}
    total = exact(base, "SELECT count(*) FROM {R}")[0][0]
    counts = dict(exact(base, "SELECT movie_id, count(*) FROM {R} GROUP BY 1"))
    for m, c in counts.items():
        if c >= 0.01 * total:
            assert m in got
        if c < 0.005 * total:
            assert m not in got
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.001 * total
