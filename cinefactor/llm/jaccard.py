"""Near-duplicate documents by Jaccard similarity of word shingles: a parity-sketch join.

The shingles of a document are hashed into a sketch of segments; each segment
holds the XOR of its shingles' hashes. Two sets that differ in d shingles differ
in at most d segments, so with more than d segments at least one is equal. How
large d may be depends on the sizes of the sets, hence a number of segments per
size band, and joining documents on equal segments finds every pair at or above
the threshold.

Texts that only have a passage in common share segments too. A set therefore
joins on its d + 1 rarest segments alone: of the segments that two similar sets
share, the rarest is among those of both. Most sets have more than d segments
that no other set has, and drop out at once.

Large groups of copies share segments among all their members. Pairs are
therefore never listed: documents that meet form families, a family is cut into
blocks, and a task compares two blocks. There a short parity sketch of
one bit per shingle comes first: its Hamming distance never exceeds the true
number of differing shingles, so most pairs need no look at the sets. A task
returns only as many links as it needs to connect what is linked.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefactor.llm.bitmap import Bitmap
from cinefactor.llm.graph import connected_components
from cinefactor.llm.storage import stored
from cinefactor.llm.words import mix, shingle_sets, word_chunks

BAND_RATIO = 1.5
SPARE_SEGMENTS = 1.3
STRONG = 2
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 16 << 20
ROW_KEY = "xxhash64(doc_id, text) as row_key"


class Bands:
    """Size bands, and the segments in which sets of a band are compared.

    Segments with fewer than ``STRONG`` shingles say little: texts with nothing
    but a common phrase in common share them. A set does without them where it
    has more strong ones than it may differ in.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]
        self.borders: dict[int, np.ndarray] = {}

    def differing(self, size: float) -> float:
        """Upper bound of the shingles in which a set of this size differs from one at least as large and similar enough."""
        return (100 - self.percent) * (size + 100 * size / self.percent) / (100 + self.percent)

    def of(self, size: int) -> list[int]:
        """Bands in which a set of this size meets smaller sets, or sets of its own band."""
        while self.lows[-1] <= size:
            self.lows.append(max(self.lows[-1] + 1, math.ceil(self.lows[-1] * BAND_RATIO)))
        own = bisect.bisect_right(self.lows, size) - 1
        return [band for band in range(own + 1) if 100 * (self.lows[band + 1] - 1) >= self.percent * size]

    def keys(self, shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """Group number, how many keys the set joins on, and all its keys, for each group of segments.

        Equal keys mean an equal segment of the same group. A band has a group of
        strong segments and, for sets that need them, one of weak ones. Strong
        ones count as rarer, so a set with too few joins on all of them.
        """
        total = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=total[1:])
        out = []
        for band in self.of(len(shingles)):
            top = self.lows[band + 1] - 1
            needed = int(self.differing(min(len(shingles), top))) + 1
            if needed < 2:
                continue
            count = math.ceil(SPARE_SEGMENTS * (self.differing(top) + 1)) + 3
            if count not in self.borders:
                self.borders[count] = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
            at = np.concatenate(([0], np.searchsorted(shingles, self.borders[count]), [len(shingles)]))
            place = np.arange(count, dtype=np.uint64) + np.uint64(band << 40)
            keys = mix((total[at[1:]] ^ total[at[:-1]]) + mix(place))
            strong = np.diff(at) >= STRONG
            found = int(np.count_nonzero(strong))
            out.append((2 * band, needed, keys[strong]))
            if found < needed:
                out.append((2 * band + 1, needed - found, keys[~strong]))
        return out


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identifier of a shingle set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id, row_key`` with the id and size of each text's shingle set, and its segment keys by group."""
    names = ["doc_id", "row_key", "node", "n_shingles", "groups", "needed", "lengths", "keys"]

    def lists(parts: list[list], kind: pa.DataType) -> pa.Array:
        return pa.array(parts, pa.list_(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for words in word_chunks(batch.column(2)):
                nodes, sizes, found = [], [], []
                for shingles in shingle_sets(words, k):
                    nodes.append(set_id(shingles))
                    sizes.append(len(shingles))
                    found.append(bands.keys(shingles))
                keys = [np.concatenate([g[2] for g in of]) if of else np.zeros(0, np.uint64) for of in found]
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
                part = batch.slice(words.row, len(words))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                    lists([[g[0] for g in of] for of in found], pa.int32()), lists([[g[1] for g in of] for of in found], pa.int32()),
                    lists([[len(g[2]) for g in of] for of in found], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.selectExpr("doc_id", ROW_KEY, "text").mapInArrow(
        run, f"doc_id {kind}, row_key bigint, node bigint, n_shingles bigint, groups array<int>, needed array<int>, "
             "lengths array<int>, keys array<bigint>")


def _sets(texts: DataFrame, wanted: Bitmap, k: int) -> DataFrame:
    """``row_key, shingles`` of the texts whose ``row_key`` is wanted, the set as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(first[wanted.may_hold(keys)])))
            for words in word_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.row, len(words)),
                    pa.array([s.tobytes() for s in shingle_sets(words, k)], pa.binary())], ["row_key", "shingles"])

    return texts.selectExpr(ROW_KEY, "text").mapInArrow(run, "row_key bigint, shingles binary")


def _open_keys(sketches: DataFrame, shared: Bitmap) -> DataFrame:
    """``node, group, room, key``: the keys that others may have, of sets that still need some.

    Keys of one set alone are the rarest, so they come first among those needed;
    ``room`` says how many more the set joins on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, groups, needed, lengths, keys = batch.columns
            per_row = groups.value_lengths().to_numpy()
            lengths, flat = lengths.flatten().to_numpy(), keys.flatten().to_numpy()
            passing = shared.may_hold(flat)
            place = np.repeat(np.arange(len(lengths)), lengths)
            room = needed.flatten().to_numpy() - np.bincount(place[~passing], minlength=len(lengths))
            chosen = passing & (room[place] > 0)
            place = place[chosen]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(node.to_numpy(), per_row)[place]), pa.array(groups.flatten().to_numpy()[place]),
                pa.array(room[place].astype(np.int32)), pa.array(flat[chosen])], ["node", "group", "room", "key"])

    return sketches.select("node", "groups", "needed", "lengths", "keys").mapInArrow(
        run, "node bigint, group int, room int, key bigint")


def _families(sketches: DataFrame) -> DataFrame:
    """``node, component`` of shingle sets that meet in one of their rarest segments, directly or through others."""
    keys = sketches.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    shared = stored(shared.select("key"), "shared-segments")
    open_keys = stored(_open_keys(sketches, Bitmap.of(shared, "key")).distinct(), "open-segments")
    rarest = Window.partitionBy("node", "group").orderBy("sets", "key")
    joined = open_keys.join(open_keys.groupBy("key").agg(F.count("*").alias("sets")), "key").withColumn(
        "place", F.row_number().over(rarest)).where("place <= room and sets > 1")
    joined = stored(joined.select("node", "key"), "joined-segments")
    least = joined.groupBy("key").agg(F.min("node").alias("least"))
    return connected_components(joined.join(least, "key").where("node != least").select("node", "least").distinct(), "node", "least")


def _blocks(sketches: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``row_key, node, component, block, others``: one text for each set, its block, and the blocks to compare it with.

    Blocks hold sets of one family and of about one size; only blocks of the
    same or the next size class can hold similar sets. Of a group of copies one
    text stands for all, so however many there are, they take one place.
    """
    members = sketches.join(families, "node").groupBy("node", "component").agg(
        F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n"))
    members = members.withColumn("class", F.floor(F.log("n") / math.log(100 / percent)).cast("int"))
    counts = members.groupBy("component", "class").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.col("n") * 8) / BLOCK_BYTES)).cast("int").alias("blocks"))
    counts = counts.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("class", "blocks"))).alias("blocks"))
    block = "named_struct('class', class, 'part', cast(pmod(hash(node), blocks[class]) as int))"
    others = " , ".join(
        f"transform(if(blocks[class + {d}] is null, array(), sequence(0, blocks[class + {d}] - 1)), "
        f"x -> named_struct('class', class + {d}, 'part', x))" for d in (-1, 0, 1))
    return members.join(counts, "component").select(
        "row_key", "node", "component", F.expr(block).alias("block"), F.expr(f"concat({others})").alias("others"))


def _parity_bits(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A row per set in which each shingle flips one bit."""
    out = np.zeros((len(sets), bits // 64), np.uint64)
    for i, shingles in enumerate(sets):
        odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return out


def spanning_links(nodes: list[int], sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is linked between the rows ``left`` and ``right``."""
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = 1 << max(10, int(sizes.max()).bit_length())
    sketch = _parity_bits(sets, bits)
    order = right[np.argsort(sizes[right], kind="stable")]
    found = []
    for i in left.tolist():
        a, b = np.searchsorted(sizes[order], [-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1])
        near = order[a:b]
        near = near[root[near] != root[i]]
        total = sizes[near] + sizes[i]
        common = -(-percent * total // (100 + percent))
        apart = np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        close = apart <= total - 2 * common
        for j, least in zip(near[close].tolist(), common[close].tolist()):
            if root[i] == root[j]:
                continue
            small, large = (sets[i], sets[j]) if len(sets[i]) <= len(sets[j]) else (sets[j], sets[i])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            if np.count_nonzero(large[at] == small) >= least:
                root[root == root[j]] = root[i]
                found.append((nodes[i], nodes[j]))
    return found


def _links(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough links between shingle sets to connect all that are similar."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        left, right = (np.flatnonzero(group[c].to_numpy()) for c in ("first", "second"))
        return pd.DataFrame(spanning_links(group["node"].tolist(), sets, left, right, percent), columns=["a", "b"]).astype("int64")

    # Grouping by one hash, not by family and blocks, spreads the block pairs of a large family over all tasks.
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    met = sets.join(blocks, "row_key").withColumn("other", F.explode("others")).select(
        pair.alias("pair"), (F.col("block") <= F.col("other")).alias("first"), (F.col("block") >= F.col("other")).alias("second"),
        "node", "shingles")
    return met.groupBy("pair").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(texts: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose k-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are split at white space and A-Z lower-cased. Returns per row:
    the id column, ``n_shingles`` and ``component_id``, the smallest id among the
    documents that it is linked with directly or through others, itself included.

    A text with fewer than k words has one shingle, all its words. Null and empty
    texts have none and are linked with nothing. Repeated rows give a row each.
    A null id never is a smallest id unless its group has no other.
    """
    texts = texts.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketch(texts, k, percent), "shingle-sketches")
    families = stored(_families(sketches), "families")
    blocks = stored(_blocks(sketches, families, percent), "blocks")
    linked = connected_components(_links(_sets(texts, Bitmap.of(blocks, "row_key"), k), blocks, percent))
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    nodes = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"), F.sum("copies").alias("documents"))
    named = stored(nodes.join(groups.where("documents > 1"), "component").select("node", "component_id"), "duplicate-groups")
    return (sketches.select("doc_id", "node", "n_shingles").join(named, "node", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
