"""The blocked top-k operator against a brute-force ranking, with ties, exclusions and genre masks."""

import numpy as np
import pandas as pd
import pytest

from cinefactor.operators import topk
from cinefactor.operators.topk import top_k_by_dot


def brute(q, t, k, exclude=None, allowed=None, groups=None, cosine=False, exclude_self=False):
    out = {}
    for qid, qv in q.items():
        scored = []
        for tid, tv in t.items():
            if exclude and (qid, tid) in exclude:
                continue
            if exclude_self and qid == tid:
                continue
            if allowed is not None and groups[tid] not in allowed.get(qid, set()):
                continue
            s = float(np.dot(qv, tv))
            if cosine:
                s = s / (np.linalg.norm(qv) * np.linalg.norm(tv))
            scored.append((-s, tid, s))
        scored.sort()
        out[qid] = [(tid, s) for _, tid, s in scored[:k]]
    return out


def as_lists(df, qcol, tcol):
    out = {}
    for r in df.orderBy(qcol, "position").collect():
        out.setdefault(r[qcol], []).append((r[tcol], r["score"]))
    return out


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    # Small made-up factor tables; values on a 1/4 grid so many scores tie.
    q = {int(i): rng.integers(-4, 5, size=3) / 4.0 for i in range(1, 41)}
    t = {int(i): rng.integers(-4, 5, size=3) / 4.0 for i in range(100, 190)}
    return q, t


def frames(spark, q, t, groups=None):
    qdf = spark.createDataFrame([(k, v.tolist()) for k, v in q.items()], "id bigint, features array<double>")
    if groups is None:
        tdf = spark.createDataFrame([(k, v.tolist()) for k, v in t.items()], "id bigint, features array<double>")
    else:
        tdf = spark.createDataFrame([(k, v.tolist(), groups[k]) for k, v in t.items()],
                                    "id bigint, features array<double>, grp bigint")
    return qdf, tdf


@pytest.mark.parametrize("blocks", [(4096, 4096), (7, 13)])
def test_matches_brute_force_with_exclusions(spark, data, blocks):
    q, t = data
    exclude = {(qid, tid) for qid in q for tid in t if (qid * 7 + tid) % 5 == 0}
    qdf, tdf = frames(spark, q, t)
    xdf = spark.createDataFrame(sorted(exclude), "query_id bigint, target_id bigint")
    got = as_lists(top_k_by_dot(qdf, tdf, 6, exclude=xdf, query_block_rows=blocks[0],
                                target_block_rows=blocks[1]), "user_id", "movie_id")
    assert got == brute(q, t, 6, exclude=exclude)


def test_group_mask_and_missing_queries(spark, data):
    q, t = data
    groups = {tid: tid % 4 for tid in t}
    allowed = {qid: {qid % 4, (qid + 1) % 4} for qid in q if qid % 3}
    qdf, tdf = frames(spark, q, t, groups)
    adf = spark.createDataFrame([(qid, g) for qid, gs in allowed.items() for g in gs], "query_id bigint, grp bigint")
    got = as_lists(top_k_by_dot(qdf, tdf, 5, allowed=adf, target_block_rows=17), "user_id", "movie_id")
    want = {k: v for k, v in brute(q, t, 5, allowed=allowed, groups=groups).items() if v}
    assert got == want


def test_cosine_without_self(spark, data):
    _, t = data
    t = {k: v for k, v in t.items() if np.any(v)}
    tdf = frames(spark, t, t)[1]
    got = as_lists(top_k_by_dot(tdf, tdf, 4, cosine=True, exclude_self=True, query_block_rows=11,
                                target_block_rows=23), "user_id", "movie_id")
    want = brute(t, t, 4, cosine=True, exclude_self=True)
    assert got.keys() == want.keys()
    for key in want:
        assert [x for x, _ in got[key]] == [x for x, _ in want[key]] or \
            np.allclose([s for _, s in got[key]], [s for _, s in want[key]], atol=1e-12)
        assert np.allclose([s for _, s in got[key]], [s for _, s in want[key]], rtol=1e-9)


@pytest.mark.parametrize("decimals", [None, 0])
def test_targets_scored_in_slices_give_the_same_lists(data, decimals):
    q, t = data
    groups = {tid: tid % 4 for tid in t}
    left = [{"kind": 0, "qid": i, **{f"f{n}": x for n, x in enumerate(v)}} for i, v in q.items()]
    left += [{"kind": 1, "qid": i, "tid": j} for i in q for j in t if (i * 7 + j) % 5 == 0]
    left += [{"kind": 2, "qid": i, "grp": g} for i in q for g in (i % 4, 9)]
    right = pd.DataFrame([{"tid": j, "grp": groups[j], **{f"f{n}": x for n, x in enumerate(v)}} for j, v in t.items()])
    whole, sliced = (topk._make_block_function(6, False, False, True, True, 16, 3, decimals, n)(pd.DataFrame(left), right) for n in (1000, 7))
    assert len(whole) and whole.equals(sliced)
