"""Exact top-k by dot product between two factor tables, computed block by block.

Ranking every catalog movie for every user is a dense product of two factor
matrices. Materialising it as (user, movie) rows would cost one shuffled row
per pair. Instead both sides are hashed into blocks: queries into blocks of
about ``query_block_rows`` ids and targets into blocks of about
``target_block_rows`` ids. Each (query block, target block) group meets once
in a cogrouped pandas function, which multiplies the two small matrices with
numpy, masks excluded or disallowed targets, and keeps only the best ``k``
per query. Only those k rows per query and target block leave the task; a
final window keeps the best k per query across target blocks.

Exclusions (for example the movies a user already rated) arrive as
(query, target) rows and are routed by the same hashes into the group that
holds that pair, so no per-user list is ever gathered in one place, however
many rows a heavy user has.

Ties are broken by the target id ascending; scores are in double.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KIND_QUERY, _KIND_EXCLUDE, _KIND_ALLOW = 0, 1, 2

# Targets scored at a time within a block, few enough for their scores to stay in a core's cache.
SLICE_ROWS = 1024


def _block_of(key: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_blocks)).cast("int")


def _top_k_rows(scores: np.ndarray, k: int):
    """Row index, column index and score of the best k finite entries per row.

    Columns are assumed sorted by target id, so a stable order on the
    negated score breaks ties by the smaller id.
    """
    n_rows, n_cols = scores.shape
    if n_rows == 0 or n_cols == 0 or k <= 0:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, np.empty(0)
    kk = min(k, n_cols)
    kth = np.partition(scores, n_cols - kk, axis=1)[:, n_cols - kk]
    keep = (scores >= kth[:, None]) & np.isfinite(scores)
    rows, cols = np.nonzero(keep)
    vals = scores[rows, cols]
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    starts = np.searchsorted(rows, rows, side="left")
    rank_in_row = np.arange(len(rows)) - starts
    sel = rank_in_row < k
    return rows[sel], cols[sel], vals[sel]


def _make_block_function(k: int, cosine: bool, exclude_self: bool, use_groups: bool, final: bool,
                         chunk_rows: int, rank: int, decimals: int | None, slice_rows: int = SLICE_ROWS):
    feature_cols = [f"f{i}" for i in range(rank)]

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        values = rows[feature_cols].to_numpy(dtype=np.float64)
        return values / np.linalg.norm(values, axis=1, keepdims=True) if cosine else values

    def pairs_of(row_of: pd.Index, rows: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
        r = row_of.get_indexer(rows["qid"].to_numpy(dtype=np.int64))
        return r[r >= 0], rows[column].to_numpy(dtype=np.int64)[r >= 0]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        queries = left[left["kind"] == _KIND_QUERY]
        if len(queries) == 0 or len(right) == 0:
            return pd.DataFrame({"qid": pd.Series(dtype="int64"), "tid": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64"), "position": pd.Series(dtype="int64")})
        right = right.sort_values("tid", kind="stable")
        tids = right["tid"].to_numpy(dtype=np.int64)
        tmat = matrix(right)
        excluded = left.loc[left["kind"] == _KIND_EXCLUDE, ["qid", "tid"]]
        if use_groups:
            groups, group_of = np.unique(right["grp"].to_numpy(dtype=np.int64), return_inverse=True)
            allowed = left.loc[left["kind"] == _KIND_ALLOW, ["qid", "grp"]]
        pieces = []
        for start in range(0, len(queries), chunk_rows):
            chunk = queries.iloc[start:start + chunk_rows]
            qids = chunk["qid"].to_numpy(dtype=np.int64)
            qmat = matrix(chunk)
            row_of = pd.Index(qids)
            r, t = pairs_of(row_of, excluded, "tid")
            if exclude_self:
                r, t = np.append(r, np.arange(len(qids))), np.append(t, qids)
            c = np.searchsorted(tids, t)
            hit = tids[np.minimum(c, len(tids) - 1)] == t
            order = np.argsort(c[hit], kind="stable")
            r, c = r[hit][order], c[hit][order]
            if use_groups:
                ar, ag = pairs_of(row_of, allowed, "grp")
                place = np.minimum(np.searchsorted(groups, ag), len(groups) - 1)
                known = groups[place] == ag
                barred = np.ones((len(qids), len(groups)), dtype=bool)
                barred[ar[known], place[known]] = False
            # The best so far: row, column, value that ranks, score. A later target has a larger id, so it must beat the k-th.
            # Those that do are few and wait in ``more`` until they are as many as the best so far.
            best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)
            more = []
            least = np.full(len(qids), -np.inf)
            for at in range(0, len(tids), slice_rows):
                scores = qmat @ tmat[at:at + slice_rows].T
                a, b = np.searchsorted(c, [at, at + slice_rows])
                scores[r[a:b], c[a:b] - at] = -np.inf
                if use_groups:
                    np.copyto(scores, -np.inf, where=np.take(barred, group_of[at:at + slice_rows], axis=1))
                by = scores if decimals is None else np.round(scores, decimals)
                if at == 0:
                    i, j, _ = _top_k_rows(by, k)
                else:
                    i, j = np.divmod(np.flatnonzero(by > least[:, None]), by.shape[1])
                    finite = np.isfinite(by[i, j])
                    i, j = i[finite], j[finite]
                more.append((i, j + at, by[i, j], scores[i, j]))
                if sum(len(found[0]) for found in more) >= len(best[0]) or at + slice_rows >= len(tids):
                    best = [np.concatenate(parts) for parts in zip(best, *more)]
                    more = []
                    order = np.lexsort((best[1], -best[2], best[0]))
                    rows = best[0][order]
                    place = np.arange(len(order)) - np.searchsorted(rows, rows, side="left")
                    best = [part[order[place < k]] for part in best]
                    last = place[place < k] == k - 1
                    least[best[0][last]] = best[2][last]
            rows, cols, _, vals = best
            piece = pd.DataFrame({"qid": qids[rows], "tid": tids[cols], "score": vals})
            place = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
            piece["position"] = (place + 1 if final else np.zeros(len(rows))).astype(np.int64)
            pieces.append(piece)
        return pd.concat(pieces, ignore_index=True)

    return run


def top_k_by_dot(queries: DataFrame, targets: DataFrame, k: int, *,
                 query_col: str = "user_id", target_col: str = "movie_id",
                 exclude: DataFrame | None = None, allowed: DataFrame | None = None,
                 cosine: bool = False, exclude_self: bool = False,
                 query_block_rows: int = 4096, target_block_rows: int = 1 << 17, chunk_rows: int = 256,
                 min_groups: int | None = None, decimals: int | None = None) -> DataFrame:
    """Best ``k`` targets per query by dot product (or cosine), ties by target id.

    queries: ``(id, features)``; targets: ``(id, features)`` plus ``grp bigint``
    when ``allowed`` is given. exclude: ``(query_id, target_id)`` pairs never
    to return. allowed: ``(query_id, grp)``; a query may then only receive
    targets whose ``grp`` it lists. Returns ``(query_col, position, target_col,
    score)`` with positions from 1. With ``decimals``, scores equal to that many
    decimals count as ties; they are returned as they are.

    One job counts both sides to size the blocks; no data is collected to
    the driver. Blocks hold at most ``query_block_rows`` queries
    and ``target_block_rows`` targets; queries are split further so that
    there are at least ``min_groups`` groups (twice the default parallelism
    unless given) while a block keeps a few dozen queries. Inside a group,
    queries are scored ``chunk_rows`` at a time against ``SLICE_ROWS`` targets, so
    a task holds few scores however large the blocks are. Large target blocks
    matter: each returns up to ``k`` rows per query, which are shuffled.
    """
    spark = queries.sparkSession
    schema = f"{query_col} bigint, position int, {target_col} bigint, score double"
    sizes = (targets.agg(F.lit("t").alias("side"), F.count(F.lit(1)).alias("n"),
                         F.max(F.size("features")).alias("rank"), F.min(F.size("features")).alias("min_rank"))
             .unionByName(queries.agg(F.lit("q").alias("side"), F.count(F.lit(1)).alias("n"),
                                      F.max(F.size("features")).alias("rank"),
                                      F.min(F.size("features")).alias("min_rank"))))
    stats = {r["side"]: r for r in sizes.collect()}
    n_targets, rank, n_queries = stats["t"]["n"], stats["t"]["rank"], stats["q"]["n"]
    if n_targets and n_queries and not (stats["t"]["min_rank"] == rank == stats["q"]["rank"] == stats["q"]["min_rank"]):
        raise ValueError("query and target vectors differ in length")
    if k <= 0 or n_targets == 0 or n_queries == 0:
        return spark.createDataFrame([], schema)
    t_blocks = max(1, math.ceil(n_targets / target_block_rows))
    groups_wanted = min_groups or 2 * spark.sparkContext.defaultParallelism
    q_blocks = max(1, math.ceil(n_queries / query_block_rows),
                   min(math.ceil(groups_wanted / t_blocks), math.ceil(n_queries / 32)))
    use_groups = allowed is not None

    def flat(features: str | None):
        if features is None:
            return [F.lit(None).cast("double").alias(f"f{i}") for i in range(rank)]
        return [F.get(F.col(features), i).cast("double").alias(f"f{i}") for i in range(rank)]

    tgt = targets.select(F.col("id").cast("bigint").alias("tid"), *flat("features"),
                         (F.col("grp").cast("bigint") if use_groups else F.lit(None).cast("bigint")).alias("grp"))
    tgt = (tgt.withColumn("tb", _block_of("tid", t_blocks))
           .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))))

    def left_rows(df: DataFrame, kind: int, with_features: bool, with_tid: bool, with_grp: bool) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col("qid"),
            *flat("features" if with_features else None),
            (F.col("tid") if with_tid else F.lit(None).cast("bigint")).alias("tid"),
            (F.col("grp") if with_grp else F.lit(None).cast("bigint")).alias("grp"))

    q = queries.select(F.col("id").cast("bigint").alias("qid"), "features")
    parts = [left_rows(q, _KIND_QUERY, True, False, False)
             .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(t_blocks - 1))))]
    if exclude is not None:
        x = exclude.select(F.col("query_id").cast("bigint").alias("qid"), F.col("target_id").cast("bigint").alias("tid"))
        parts.append(left_rows(x, _KIND_EXCLUDE, False, True, False).withColumn("tb", _block_of("tid", t_blocks)))
    if use_groups:
        a = allowed.select(F.col("query_id").cast("bigint").alias("qid"), F.col("grp").cast("bigint"))
        parts.append(left_rows(a, _KIND_ALLOW, False, False, True)
                     .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(t_blocks - 1)))))
    left = parts[0]
    for extra in parts[1:]:
        left = left.unionByName(extra)
    left = left.withColumn("qb", _block_of("qid", q_blocks))

    final = t_blocks == 1
    fn = _make_block_function(k, cosine, exclude_self, use_groups, final, chunk_rows, rank, decimals)
    out_schema = "qid bigint, tid bigint, score double, position bigint"
    # As many partitions as groups: fewer would have a task sort the rows of many groups at once.
    partitions = max(q_blocks * t_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    left, tgt = (side.repartition(partitions, "qb", "tb").groupBy("qb", "tb") for side in (left, tgt))
    per_block = left.cogroup(tgt).applyInPandas(fn, schema=out_schema)
    if not final:
        ranked = F.col("score") if decimals is None else F.round("score", decimals)
        order = Window.partitionBy("qid").orderBy(ranked.desc(), F.col("tid"))
        per_block = (per_block.withColumn("position", F.row_number().over(order))
                     .where(F.col("position") <= k))
    return per_block.select(F.col("qid").alias(query_col), F.col("position").cast("int").alias("position"),
                            F.col("tid").alias(target_col), "score")
