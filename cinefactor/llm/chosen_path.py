"""Near-duplicate documents by MinHash: a set similarity join that follows chosen paths.

Every set of word shingles has a signature of minwise tokens. From a root, sets
branch by one or two tokens, which the node chooses for all its sets, so that
similar sets are expected to stay together in one branch however deep the tree
grows. Nodes branch until they are small; then their sets are compared
exhaustively. Several independent trees reach the target recall, and every link
is confirmed on the full sets.

A large group of near copies never branches into small nodes. Its sets are
therefore linked first, each with one leader, and sets that are connected already
need no comparison. A node counts as small when few of its sets are outside its
largest group, and only those few are compared with the rest, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.bitmap import Bitmap
from cinefactor.llm.graph import connected_components
from cinefactor.llm.storage import stored
from cinefactor.llm.words import mix, shingle_sets, word_chunks

TOKENS = 128
SMALL_NODE = 256
BLOCK = 1024
BLOCK_SHINGLES = 2 << 20
LEVELS = 24
LEADING_TREES = 8
ROW_KEY = "xxhash64(doc_id, text) as row_key"
_SIDES = np.array([1, 5], np.uint64)


def trees_needed(percent: int, recall: float, depth: int = 6) -> int:
    """Trees after which a pair at the threshold has met with probability ``recall`` in nodes of this depth."""
    same = percent / 100
    together = 1.0
    for _ in range(depth):
        together = 1 - (1 - same * together) * (1 - (1 - same) * together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` minwise tokens of every set, all ones for an empty set."""
    out = np.full((len(sets), TOKENS), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero([len(s) for s in sets])
    if len(filled):
        tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        first = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        orders = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for i, order in enumerate(orders):
            out[filled, i] = np.minimum.reduceat(tokens * order, first)
    return out


def _sketch(texts: DataFrame, k: int) -> DataFrame:
    """``doc_id, row_key, node, n_shingles, signature``, where ``node`` identifies the shingle set."""
    names = ["doc_id", "row_key", "node", "n_shingles", "signature"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(2)):
                sets = list(shingle_sets(words, k))
                nodes = mix(np.array([(np.bitwise_xor.reduce(mix(s)), s.sum(dtype=np.uint64)) for s in sets], np.uint64)) @ _SIDES
                part = batch.slice(words.row, len(words))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(nodes.view(np.int64)),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in signatures(sets)], pa.binary())], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.selectExpr("doc_id", ROW_KEY, "text").mapInArrow(
        run, f"doc_id {kind}, row_key bigint, node bigint, n_shingles bigint, signature binary")


def _full_sets(texts: DataFrame, wanted: Bitmap, k: int) -> DataFrame:
    """``row_key, shingles`` of the texts whose ``row_key`` is wanted, the set as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(0).to_numpy())))
            for words in word_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.row, len(words)),
                    pa.array([s.tobytes() for s in shingle_sets(words, k)], pa.binary())], ["row_key", "shingles"])

    return texts.selectExpr(ROW_KEY, "text").mapInArrow(run, "row_key bigint, shingles binary")


def _roots(sets: DataFrame, trees: range) -> DataFrame:
    return sets.withColumn("path", F.explode(F.array(*(F.xxhash64(F.lit(tree)) for tree in trees))))


def _branch(rows: DataFrame, percent: int) -> DataFrame:
    """Move every set of a node on to the branches of the tokens that the node chooses.

    There are 100 / ``percent`` of them on average, which makes up for the
    tokens in which two similar sets differ.
    """
    first, second = (F.pmod(F.xxhash64("path", F.lit(i)), F.lit(TOKENS)).cast("int") for i in (0, 1))
    both = F.pmod(F.xxhash64("path", F.lit(2)), F.lit(percent)) < 100 - percent
    rows = rows.withColumn("token", F.explode(F.when(both, F.array_distinct(F.array(first, second))).otherwise(F.array(first))))
    return rows.withColumn("path", F.xxhash64("path", "token", F.expr("substring(signature, 4 * token + 1, 4)"))).drop("token")


def _meetings(rows: DataFrame) -> DataFrame:
    """``meeting, node, component, odd``: groups of bounded size in which each odd set of a path meets all sets of that path."""
    def count(rows: Column, size: int) -> Column:
        return F.ceil(F.greatest(F.sum(rows.cast("int")) / size, F.sum(F.when(rows, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")

    sizes = rows.groupBy("path").agg(count(F.lit(True), BLOCK).alias("blocks"), count(F.col("odd"), SMALL_NODE).alias("parts"))
    rows = rows.join(sizes, "path")
    block, part = (F.pmod(F.xxhash64("node"), F.col(c)) for c in ("blocks", "parts"))
    everyone = rows.withColumn("block", block).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("odd", F.lit(False))
    few = rows.where("odd").withColumn("part", part).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    columns = F.xxhash64("path", F.col("block").cast("long"), F.col("part").cast("long")).alias("meeting"), "node", "component", "odd"
    return stored(everyone.select(*columns).unionByName(few.select(*columns)), "meetings")


def _by_meeting(rows: DataFrame, count: int, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a function to each meeting, with several small ones in one call to Python."""

    def together(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("meeting", ignore_index=True)
        ends = np.flatnonzero(np.diff(group["meeting"])) + 1
        return pd.concat([work(group.iloc[a:b]) for a, b in zip([0, *ends], [*ends, len(group)])])

    few = F.pmod(F.xxhash64("meeting"), F.lit(count // SMALL_NODE + 1))
    return rows.groupBy(few).applyInPandas(together, schema)


def _alike(group: pd.DataFrame, left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For rows on the left, those on the right with another component and a signature that allows for the wanted similarity."""
    same = percent / 100
    least = TOKENS * same - 4 * math.sqrt(TOKENS * same * (1 - same))
    tokens = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(-1, TOKENS)
    component = group["component"].to_numpy()
    for i in left.tolist():
        near = right[component[right] != component[i]]
        near = near[(tokens[near] == tokens[i]).sum(axis=1) >= least]
        if len(near):
            yield i, near


def _links(meetings: DataFrame, sets: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``a, b``: links that connect all similar sets of different components that meet."""
    names = ["meeting", "node", "component", "row_key", "signature"]
    schema = "meeting bigint, node bigint, component bigint, row_key bigint, signature binary"

    def candidates(group: pd.DataFrame) -> pd.DataFrame:
        """Clusters of similar signatures, named by their sets, so that those which meet in several trees are compared once."""
        odd, node = group["odd"].to_numpy(), group["node"].to_numpy()
        cluster = np.unique(node, return_inverse=True)[1]
        kept = np.zeros(len(group), bool)
        for i, near in _alike(group, np.flatnonzero(odd), np.flatnonzero(~odd), percent):
            kept[i] = kept[near] = True
            cluster[np.isin(cluster, cluster[near])] = cluster[i]
        group = group[kept].assign(cluster=cluster[kept]).drop_duplicates("node")
        names_of = mix(group["node"].to_numpy().view(np.uint64)).view(np.int64)
        group["meeting"] = pd.Series(names_of, group.index).groupby(group["cluster"]).transform(lambda x: np.bitwise_xor.reduce(x.to_numpy()))
        return group[names]

    def confirmed(group: pd.DataFrame) -> pd.DataFrame:
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        node, root, found = group["node"].to_numpy(), group["component"].to_numpy().copy(), []
        everyone = np.arange(len(group))
        for i, near in _alike(group, everyone, everyone, percent):
            for j in near.tolist():
                if root[i] == root[j]:
                    continue
                small, large = sorted((shingles[i], shingles[j]), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = np.count_nonzero(large[at] == small)
                if 100 * common >= percent * (len(small) + len(large) - common):
                    root[root == root[j]] = root[i]
                    found.append((node[i], node[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    met = meetings.join(sets.select("node", "row_key", "signature"), "node").select("odd", *names)
    close = _by_meeting(met, meetings.count(), candidates, schema).dropDuplicates(["meeting", "node"])
    close = stored(close, "similar-signatures")
    full = _full_sets(texts, Bitmap.of(close.select("row_key").distinct(), "row_key"), k).dropDuplicates(["row_key"])
    return stored(_by_meeting(close.join(full, "row_key"), close.count(), confirmed, "a bigint, b bigint"), "links")


def _led(sets: DataFrame, percent: int) -> DataFrame:
    """Meetings of every set with one leader: the least set of its short paths, of the most paths if they differ."""
    rows = _branch(_branch(_roots(sets, range(-LEADING_TREES, 0)), percent), percent).select("path", "node")
    leaders = rows.groupBy("path").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    counts = rows.join(leaders, "path").where("leader < node").groupBy("node", "leader").agg(F.count("*").alias("paths"))
    led = counts.groupBy("node").agg(F.max(F.struct("paths", "leader")).alias("top")).select("node", F.col("top.leader").alias("path"))
    led = stored(led, "leaders")
    leading = led.select("path").distinct().select(F.col("path").alias("node"), "path", F.lit(True).alias("odd"))
    rows = led.withColumn("odd", F.lit(False)).unionByName(leading)
    return _meetings(rows.join(sets.select("node", "n_shingles"), "node").withColumn("component", F.col("node")))


def _small_nodes(sets: DataFrame, trees: int, percent: int) -> DataFrame:
    """``path, node, component, n_shingles, odd`` of all tree nodes with several components, once few sets are outside the largest."""
    rows, done = _branch(_roots(sets, range(trees)), percent), []
    columns = ["path", "node", "component", "n_shingles"]
    for level in range(LEVELS):
        rows = _branch(rows, percent).select(*columns)
        sizes = rows.groupBy("path", "component").agg(F.count("*").alias("n")).groupBy("path").agg(
            F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all")).where("all > top.n")
        rows = rows.join(sizes, "path").select(*columns, (F.col("component") != F.col("top.component")).alias("odd"),
                                               (F.col("all") - F.col("top.n")).alias("outside"))
        rows = stored(rows, "tree-nodes")
        small = F.lit(True) if level == LEVELS - 1 else F.col("outside") <= SMALL_NODE
        done.append(rows.where(small).drop("outside"))
        rows = rows.where(~small).select("path", "node")
        if rows.isEmpty():
            break
        rows = rows.join(sets, "node")
    return reduce(DataFrame.unionByName, done)


def near_duplicates(texts: DataFrame, k: int = 5, percent: int = 80, recall: float = 0.9999, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose k-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are split at white space and A-Z lower-cased. Returns per row: the id
    column, ``n_shingles``, ``component_id`` (the smallest id among the documents
    that it is linked with directly or through others, itself included) and
    ``kept``, which is true for that smallest document.

    No link is wrong. A pair of different sets exactly at the threshold is found
    with a probability of about ``recall``, more similar ones with a higher one,
    and equal sets always. A text with fewer than k words has one shingle, all
    its words. Null and empty texts have none and are linked with nothing.
    Repeated rows give a row each. A null id never is a smallest id unless its
    group has no other, and ``kept`` is then true.
    """
    texts = texts.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketch(texts, k), "signatures")
    sets = sketches.where("n_shingles > 0").select("node", "row_key", "n_shingles", "signature").dropDuplicates(["node"])
    sets = stored(sets, "shingle-sets")
    links = _links(_led(sets, percent), sets, texts, k, percent)
    groups = stored(connected_components(links), "first-groups")
    labelled = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = stored(labelled, "labelled-sets")
    meetings = _meetings(_small_nodes(labelled, trees_needed(percent, recall), percent))
    links = links.unionByName(_links(meetings, sets, texts, k, percent))
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    nodes = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"), F.sum("copies").alias("documents"))
    named = stored(nodes.join(least.where("documents > 1"), "component").select("node", "component_id"), "duplicate-groups")
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "node", "n_shingles").join(named, "node", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
