"""Exact search for the vectors with the largest inner product, pruned by segment statistics.

A vector is cut into segments. From the means and standard deviations of two
vectors' segments follows a lower bound of their distance, and with their lengths
an upper bound of their inner product. Few segments give a loose bound at little
cost, more segments a tighter one. A task takes a block of queries and a block of
candidates, learns from the most promising candidates how good a result must be,
discards what the coarse and then the fine bound rule out, and computes the exact
products of what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.llm.storage import stored

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
SEGMENTS = (4, 16)
_LONGS = np.iinfo(np.int64)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their inner product bounds the vectors'."""
    width = -(-vectors.shape[1] // segments) or 1
    padded = np.zeros((len(vectors), width * segments))
    padded[:, :vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    return np.hstack((parts.mean(axis=2), parts.std(axis=2))) * np.sqrt(width)


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; what a long cannot hold becomes the nearest long."""
    if not len(vectors) or np.abs(vectors).max(initial=0).astype(float) * np.abs(query).max(initial=0) * max(1, len(query)) < 2 ** 53:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    wide = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(x, _LONGS.min), _LONGS.max) for x in wide], np.int64)


def best_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, positions and products of its k best vectors; ``own`` is the query's position or -1."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    out = []
    for i, query in enumerate(queries):
        left = np.arange(len(vectors))
        if own[i] >= 0:
            left = np.delete(left, own[i])
        for of_queries, of_vectors in levels:
            if len(left) <= 4 * k:
                break
            bound = of_vectors[left] @ of_queries[i]
            promising = left[np.argpartition(bound, -4 * k)[-4 * k:]]
            enough = float(np.partition(exact_products(vectors[promising], query), -k)[-k])
            left = left[bound >= enough - 1e-9 * np.abs(bound).max() - 1e-6]
        products = exact_products(vectors[left], query)
        order = np.lexsort((ids[left], ~products))[:k]
        out.append((left[order], products[order]))
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column, the shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), sizes[0])
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the largest integer inner product, for each row that ``is_query`` selects.

    Components are multiplied by ``scale`` and rounded down. Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; ties go to the smaller id; a query with
    fewer than k other rows gets them all. The query's own row is no candidate,
    but a repeated row is. Rows with a null id or vector, or with a null or
    non-finite component, take no part. A shorter vector counts as filled up
    with zeros. Scores outside the range of a long become its nearest end.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), is_query.alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector"))
    rows = stored(rows, "vectors")
    queries = rows.where("is_query").drop("is_query")
    sizes = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = max(1, -(-sizes[0] // CANDIDATE_BLOCK)), max(1, -(-sizes[1] // QUERY_BLOCK))

    def part(count: int):
        return F.pmod(F.xxhash64("row"), F.lit(count))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    left = queries.withColumn("q", part(query_parts)).withColumn("c", every(parts))
    right = rows.drop("is_query").withColumn("c", part(parts)).withColumn("q", every(query_parts))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        query_rows, found = asked["row"].to_numpy(), []
        if asked.num_rows and there.num_rows:
            a, b = _matrix(asked["vector"]), _matrix(there["vector"])
            width = max(a.shape[1], b.shape[1])
            a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
            place = {row: i for i, row in enumerate(there["row"].to_pylist())}
            found = best_in_block(a, b, np.array([place.get(r, -1) for r in query_rows.tolist()]), there["id"].to_numpy(), k)
        counts = [len(at) for at, _ in found]
        at = np.concatenate([at for at, _ in found]) if found else np.zeros(0, int)
        who = np.repeat(np.arange(len(found)), counts)
        score = np.concatenate([s for _, s in found]) if found else np.zeros(0, np.int64)
        return pa.table({"row": query_rows[who], "query_id": asked["id"].to_numpy()[who], "vec_id": there["id"].to_numpy()[at],
                         "score": score})

    best = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(search, "row bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
