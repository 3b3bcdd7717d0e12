"""Corrected rating levels and calibrated scores, against direct solutions in numpy."""

import os

import numpy as np
import pytest

from cinefactor.operators import calibration
from cinefactor.operators.fairness import fair_levels
from cinefactor.plans import reports
from cinefactor.sources import tables as t

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def direct_levels(rows):
    current = {}
    for user, movie, rating, ts in rows:
        current[user, movie] = max(current.get((user, movie), (ts, rating)), (ts, rating))
    keys = {("user", u) for u, _ in current} | {("movie", m) for _, m in current}
    place = {key: i for i, key in enumerate(sorted(keys))}
    x, y = np.zeros((len(current), len(place))), np.array([r for _, r in current.values()])
    for i, (user, movie) in enumerate(current):
        x[i, place["user", user]] = x[i, place["movie", movie]] = 1
    bias = np.linalg.solve(x.T @ x + 0.1 * np.eye(len(place)), x.T @ (y - y.mean()))
    return {key: (x[:, i].sum(), x[:, i] @ y / x[:, i].sum(), y.mean() + bias[i]) for key, i in place.items()}


def check_levels(found, rows):
    wanted = direct_levels(rows)
    assert {(r.side, r.id) for r in found} == set(wanted) and len(found) == len(wanted)
    for r in found:
        assert (r.n_ratings, r.mean_rating, r.level) == (wanted[r.side, r.id][0], pytest.approx(wanted[r.side, r.id][1]), pytest.approx(wanted[r.side, r.id][2], abs=2e-5))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_levels_equal_a_direct_solution(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    check_levels(reports.fair_movie_ratings(spark, base).collect(), [tuple(r) for r in t.ratings(spark, base).collect()])


def test_levels_of_islands_repeats_and_constants(spark):
    # Long chains and islands that share no movie are the slowest cases for a search in steps.
    rows = [(u, m, float((u * m) % 5), u) for u in range(1, 60) for m in (u, u + 1)] + [(900, 900, 5.0, 1), (901, 901, 1.0, 1), (901, 901, 2.0, 1)]
    found = fair_levels(spark.createDataFrame(rows + rows[:9], RATINGS)).collect()
    check_levels(found, rows)
    shifted = {(r.side, r.id): r.level for r in fair_levels(spark.createDataFrame([(u, m, r + 7, s) for u, m, r, s in rows], RATINGS)).collect()}
    assert all(shifted[r.side, r.id] == pytest.approx(r.level + 7, abs=4e-5) for r in found)
    same = fair_levels(spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 3.0, 1)], RATINGS)).collect()
    assert [r.level for r in same] == [3.0] * 3
    assert fair_levels(spark.createDataFrame([], RATINGS)).collect() == []


def direct_calibration(rows):
    """Levels ``[first, last, n, sum]`` by pooling neighbours, one score after the other."""
    levels = []
    for score in sorted({s for s, _ in rows}):
        ratings = [r for s, r in rows if s == score]
        levels.append([score, score, len(ratings), sum(ratings)])
        while len(levels) > 1 and levels[-2][3] / levels[-2][2] >= levels[-1][3] / levels[-1][2] - 1e-9:
            _, last, n, total = levels.pop()
            levels[-1][1:] = last, levels[-1][2] + n, levels[-1][3] + total
    return levels


@pytest.mark.parametrize("seed", range(3))
def test_calibration_equals_pooling_neighbours(spark, seed):
    random = np.random.default_rng(seed)
    scores = random.integers(0, 60, 400) / 8
    rows = [(float(s), float(r)) for s, r in zip(scores, np.round(scores / 2 + random.normal(0, 1, 400)))]
    frame = spark.createDataFrame(rows, "score double, rating double").repartition(5)
    found = calibration.fit_calibration(frame).orderBy("level").collect()
    wanted = direct_calibration(rows)
    assert [tuple(r) for r in found] == [(i + 1, a, b, n, pytest.approx(total / n)) for i, (a, b, n, total) in enumerate(wanted)]


def test_calibration_of_few_and_no_rows(spark):
    schema = "score double, rating double"
    nothing, one = spark.createDataFrame([], schema), spark.createDataFrame([(2.0, 3.0), (2.0, 4.0), (None, 1.0), (1.0, None)], schema)
    none, levels = calibration.fit_calibration(nothing), calibration.fit_calibration(one)
    assert none.collect() == [] and [tuple(r) for r in levels.collect()] == [(1, 2.0, 2.0, 2, 3.5)]
    assert calibration.calibration_report(none, one).collect() == []
    assert [r.calibrated for r in calibration.calibrated(one.where("score is not null"), none).collect()] == [None] * 3
    later = spark.createDataFrame([(-9.0, 3.5), (9.0, 3.5)], schema)
    assert tuple(calibration.calibration_report(levels, later).first())[5:] == (2, pytest.approx(((12.5 ** 2 + 5.5 ** 2) / 2) ** 0.5), 0.0)
    assert tuple(calibration.calibration_report(levels, nothing).first())[5:] == (0, None, None)
    assert tuple(calibration.overall_error(calibration.calibration_report(levels, nothing)).first()) == (0, None, None)
