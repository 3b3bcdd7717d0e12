"""Fresh lists, the model in service and tests over time, against direct computations."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinefactor.operators.ingest import distinct_new_ratings
from cinefactor.plans import refreshing
from cinefactor.sources import per_user, versioned
from cinefactor.sources import tables as t

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def test_replacing_rows_leaves_other_users_alone(spark, scratch):
    def users(*ids):
        return spark.createDataFrame([(i,) for i in ids], "user_id bigint")

    def rows(*values):
        return spark.createDataFrame(values, "user_id bigint, position int")

    def stored():
        return sorted(map(tuple, per_user.read_rows(spark, scratch).collect()))

    assert per_user.read_rows(spark, scratch) is None
    per_user.replace_rows(rows((1, 1), (1, 2), (2, 1), (3, 1)), users(1, 2, 3), scratch)
    per_user.replace_rows(rows((1, 7)), users(1, 3, 3), scratch)
    assert stored() == [(1, 7), (2, 1)]
    per_user.fold(spark, scratch)
    assert stored() == [(1, 7), (2, 1)]
    assert all("/whole/" in path for path in per_user.read_rows(spark, scratch).inputFiles())
    # A write that stopped half-way has no marker of success and is not read.
    rows((2, 9)).write.parquet(os.path.join(scratch, "unfinished"))
    os.makedirs(versioned.version_path(os.path.join(scratch, "changes"), 3))
    per_user.replace_rows(rows((3, 5)), users(3), scratch)
    assert stored() == [(1, 7), (2, 1), (3, 5)]


def test_lists_after_landing_equal_a_direct_solution(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    other = spark.createDataFrame([(-5, 1, 1, 0.5)], "user_id bigint, position int, movie_id bigint, score double")
    per_user.replace_rows(other, other, os.path.join(scratch, "lists"))
    found = {}
    for row in refreshing.refresh_lists_after_landing(spark, base, scratch).orderBy("user_id", "position").collect():
        found.setdefault(row.user_id, []).append((row.position, row.movie_id, row.score))
    landed = distinct_new_ratings(t.rating_lines(spark, base)).toPandas()
    pool = t.ratings(spark, base).toPandas()
    pool = pd.concat([pool[pool.user_id.isin(landed.user_id)], landed]).sort_values(["ts", "rating"]).drop_duplicates(["user_id", "movie_id"], keep="last")
    vectors = {r.id: np.array(r.features, float) for r in t.movie_vectors(spark, base).collect()}
    catalog = {r.movie_id for r in t.movies(spark, base).collect()}
    wanted = {}
    for user, rows in pool.groupby("user_id"):
        known = rows[rows.movie_id.isin(vectors)]
        if len(known):
            y = np.array([vectors[m] for m in known.movie_id])
            x = np.linalg.solve(y.T @ y + 0.1 * len(y) * np.eye(8), y.T @ known.rating.to_numpy())
            scores = {m: float(x @ v) for m, v in vectors.items() if m in catalog and m not in set(rows.movie_id)}
            best = sorted(scores, key=lambda m: (-round(scores[m], 9), m))[:20]
            if best:  # a user who has rated every candidate gets no list
                wanted[user] = [(i + 1, m, pytest.approx(scores[m])) for i, m in enumerate(best)]
    assert found == wanted and len(found) > 5
    assert per_user.read_rows(spark, os.path.join(scratch, "lists")).where("user_id = -5").count() == 1


def test_a_new_model_is_promoted_if_it_is_better(spark, data_root, scratch):
    found = refreshing.promote_better_model(spark, os.path.join(data_root, "sf0.001"), scratch).first()
    assert 0 < found.n_compared <= found.n_test and found.promoted == (found.new_rmse < found.stored_rmse)
    assert versioned.versions(spark, os.path.join(scratch, "service")) == ([1, 2] if found.promoted else [1])


@pytest.mark.parametrize("times", [[5] * 7, [1, 2, 3], [3, 1, 1, 1, 9, 9, -4, 2 ** 40, 8, 8, 8, 8, 8], [*range(500)]])
def test_blocks_count_the_rows_not_later(spark, times):
    ratings = spark.createDataFrame([(1, 1, 3.0, ts) for ts in times], RATINGS).repartition(3)
    wanted = {}
    for ts in times:
        wanted.setdefault(-(-5 * sum(x <= ts for x in times) // len(times)), []).append(ts)
    found = {r.block: (r.first_ts, r.last_ts, r.n_rows) for r in refreshing.time_blocks(ratings, 5).collect()}
    assert found == {block: (min(ts), max(ts), len(ts)) for block, ts in wanted.items()}


def test_backtest_scores_only_what_was_seen_before(spark):
    rows = [(u, m, float(1 + (u + m) % 5), u * 7 + m) for u in range(12) for m in range(7)]
    ratings = spark.createDataFrame([*rows, (99, 1, 3.0, 83)], RATINGS)
    found = refreshing.backtest(ratings, blocks=2, rank=2, max_iter=2).collect()
    assert [(r.block, r.n_train, r.n_rows) for r in found] == [(2, 42, 43)]
    assert found[0].n_scored == 0 and found[0].rmse is None and found[0].mean_rmse is None
    again = ratings.unionByName(ratings.where("ts < 83").withColumn("ts", F.col("ts") + 1000))
    last = refreshing.backtest(again, blocks=2, rank=2, max_iter=2).first()
    # 83 repeated rows and the two of time 83, of which user 99 was never seen before.
    assert (last.n_rows, last.n_scored) == (85, 84) and 0 < last.rmse < 5 and 0 < last.mean_rmse < 5
