"""Benchmark passages inside documents, found although characters or words were changed, added or left out.

Every edit spoils only the runs of a few characters (grams) that cover it, so a
copy keeps some grams of its item, all at nearly the same distance from where the
item would begin. For each item the shared grams are counted per place of a
document where it could begin, and places with enough of them are candidates. How
many are enough, and how long a gram is, follow from the item's length, the
allowed edits and the share of copies to find (``RECALL``). If a copy is within the
allowed edits, so is one of its pieces of up to 64 characters; this is tested for
many candidates at once. The edit distance over all characters then decides.

All documents are read whole, once per block of benchmark items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.words import SEPARATORS, once_per_process, text_chunks

RECALL = 0.995
TRIALS = 2000
LONGEST_GRAM = 8
FEWEST_GRAMS = 6
BLOCK_ITEMS = 5000
TABLE_ITEMS = 500
PIECE_BYTES = 1 << 15
BATCH = 1 << 13


def normalised(data: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts lying end to end, lower-cased (A-Z) and with single spaces, and where each begins then."""
    blank = SEPARATORS["whitespace"][data]
    kept = np.ones(len(data), bool)
    kept[1:] = ~(blank[1:] & blank[:-1])
    kept[offset[:-1][offset[:-1] < len(data)]] = True
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    lower[blank] = 32
    return lower[kept], np.concatenate(([0], np.cumsum(kept)))[offset]


def grams_left(size: int, edits: int) -> tuple[int, int]:
    """Length of the grams to compare, and how many of them a copy keeps at least, with probability ``RECALL``.

    The copy has ``size`` characters of which ``edits``, drawn at random, were
    changed. The longest grams of which ``FEWEST_GRAMS`` are left are the most telling.
    """
    changed = np.zeros((TRIALS, size + 1), np.int32)
    places = np.argsort(np.random.default_rng([size, edits]).random((TRIALS, size)), axis=1)[:, :edits]
    np.put_along_axis(changed, places + 1, 1, axis=1)
    before = np.cumsum(changed, axis=1)
    for gram in range(min(LONGEST_GRAM, size), 1, -1):
        left = np.sort((before[:, gram:] == before[:, :-gram]).sum(axis=1))[int((1 - RECALL) * TRIALS)]
        if left >= FEWEST_GRAMS:
            return gram, int(left)
    return min(2, size), max(1, int(left))


def _gram_keys(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer; zeros follow the last."""
    keys = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        keys[:-step] |= keys[step:] << np.uint64(8 * step)
    return keys[:len(data)]


class GramTable:
    """Where the grams of some items stand, for items that share gram length and allowed shift."""

    def __init__(self, passages: list[tuple[int, bytes, int]], gram: int, band: int):
        self.band, self.drop = band, np.uint64(64 - 8 * gram)
        self.items = np.array([item for item, _, _ in passages])
        self.least = np.array([least for _, _, least in passages])
        self.longest = max(len(text) for _, text, _ in passages)
        keys = [_gram_keys(np.frombuffer(text, np.uint8))[:len(text) - gram + 1] for _, text, _ in passages]
        self.shift = np.uint64(64 - max(16, (8 * sum(map(len, keys))).bit_length()))
        slots = self._slots(np.concatenate(keys))
        order = np.argsort(slots, kind="stable")
        self.place = np.concatenate([np.arange(len(k)) for k in keys])[order]
        self.owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])[order]
        self.count = np.bincount(slots, minlength=1 << 64 - int(self.shift)).astype(np.int32)
        self.begin = (np.cumsum(self.count) - self.count).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (((keys << self.drop) * np.uint64(0x9E3779B97F4A7C15) ^ (keys << self.drop) >> np.uint64(29))
                * np.uint64(0xD6E8FEB86659FD93) >> self.shift).astype(np.int64)

    def candidates(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of ``item, position, band``: items that may begin within two bands from the position on."""
        overlap = self.longest + 2 * self.band
        for piece in range(0, len(keys), PIECE_BYTES):
            slots = self._slots(keys[piece:piece + PIECE_BYTES + overlap])
            count = self.count[slots]
            at = np.flatnonzero(count)
            count = count[at]
            entry = np.repeat(self.begin[slots[at]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            cell = (np.repeat(at + self.longest, count) - self.place[entry]) // self.band
            cells = (len(slots) + self.longest) // self.band + 2
            shared = np.bincount(cell * len(self.items) + self.owner[entry], minlength=cells * len(self.items)).reshape(cells, -1)
            c, i = np.nonzero(shared[:-1] + shared[1:] >= self.least)
            yield np.column_stack((self.items[i], piece + c * self.band - self.longest, np.full(len(c), self.band)))


class PieceTable:
    """Items cut into pieces of up to 64 characters, whose edit distances are computed side by side."""

    def __init__(self, passages: list[bytes], max_edits: float):
        known = np.unique(np.frombuffer(b"".join(passages), np.uint8))
        self.code = np.full(256, len(known))
        self.code[known] = np.arange(len(known))
        self.count = np.array([-(-len(text) // 64) for text in passages], np.int64)
        self.begin = np.cumsum(self.count) - self.count
        self.masks = np.zeros((self.count.sum(), len(known) + 1), np.uint64)
        self.offset, self.size, self.most = (np.zeros(len(self.masks), np.int64) for _ in range(3))
        self.allowed = np.array([int(max_edits * len(text)) for text in passages], np.int64)
        for text, begin, count, allowed in zip(passages, self.begin, self.count, self.allowed):
            cuts = [len(text) * j // count for j in range(count + 1)] if count else []
            for row, (a, b) in enumerate(zip(cuts, cuts[1:]), begin):
                self.offset[row], self.size[row], self.most[row] = a, b - a, allowed * (b - a) // len(text)
                codes = self.code[np.frombuffer(text[a:b], np.uint8)]
                np.bitwise_or.at(self.masks[row], codes, np.uint64(1) << np.arange(b - a, dtype=np.uint64))

    def possible(self, data: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Whether some piece of each candidate's item is near enough to the text where it would stand."""
        item, position, band = found.T
        count = self.count[item]
        who = np.repeat(np.arange(len(found)), count)
        piece = np.arange(len(who)) + np.repeat(self.begin[item] - np.cumsum(count) + count, count)
        allowed = self.allowed[item][who]
        at = position[who] - allowed + self.offset[piece]
        steps = 2 * band[who] + 2 * allowed + self.size[piece]
        order = np.argsort(-steps)
        who, piece, at, steps = who[order], piece[order], at[order], steps[order]
        left = np.searchsorted(-steps, -np.arange(steps[0]), side="left")
        codes = np.append(self.code[data], self.masks.shape[1] - 1)
        last = (self.size[piece] - 1).astype(np.uint64)
        rises, falls = np.full(len(who), ~np.uint64(0)), np.zeros(len(who), np.uint64)
        distance, one = self.size[piece].copy(), np.uint64(1)
        best = distance.copy()
        base, masks = piece * self.masks.shape[1], self.masks.ravel()
        for step, n in enumerate(left.tolist()):
            place = at[:n] + step
            place[(place < 0) | (place >= len(data))] = len(data)
            same, rise, fall = masks[base[:n] + codes[place]], rises[:n], falls[:n]
            level = (((same & rise) + rise) ^ rise) | same
            up, down = fall | ~(level | rise), rise & level
            distance[:n] += (up >> last[:n] & one).astype(np.int64) - (down >> last[:n] & one).astype(np.int64)
            np.minimum(best[:n], distance[:n], out=best[:n])
            up, down, same = up << one, down << one, same | fall
            rises[:n], falls[:n] = down | ~(same | up), up & same
        out = np.zeros(len(found), bool)
        out[who[best <= self.most[piece]]] = True
        return out


class PassageIndex:
    """Gram tables of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], min_words: int, max_edits: float):
        self.max_edits = max_edits
        self.items = [(i, b" ".join(text.lower().split())) for i, text in items]
        groups: dict[tuple[int, int], list[tuple[int, bytes, int]]] = {}
        known: dict[int, tuple[int, int]] = {}
        for i, (_, text) in enumerate(self.items):
            if text.count(b" ") + 1 >= min_words and text:
                unit = 1 << max(0, len(text).bit_length() - 4)
                size = len(text) // unit * unit
                if size not in known:
                    known[size] = grams_left(size, min(size, int(np.ceil(max_edits * size))))
                gram, least = known[size]
                groups.setdefault((gram, 1 << int(max_edits * len(text)).bit_length()), []).append((i, text, least))
        self.tables = [GramTable(members[i:i + TABLE_ITEMS], gram, band) for (gram, band), members in sorted(groups.items())
                       for i in range(0, len(members), TABLE_ITEMS)]
        self.pieces = PieceTable([text for _, text in self.items], max_edits)

    def _candidates(self, data: np.ndarray) -> Iterator[list[int]]:
        keys = _gram_keys(data)
        found = [part for table in self.tables for part in table.candidates(keys) if len(part)]
        found = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)
        for i in range(0, len(found), BATCH):
            part = found[i:i + BATCH]
            yield from part[self.pieces.possible(data, part)].tolist()

    def matches(self, data: np.ndarray, offset: np.ndarray) -> dict[tuple[int, int], int]:
        """Edit distance of each item found in each text, within the allowed share of its length."""
        data, offset = normalised(data, offset)
        best: dict[tuple[int, int], int] = {}
        for item, position, band in self._candidates(data):
            passage = self.items[item][1]
            most = int(self.max_edits * len(passage))
            first, last = max(0, position - most), position + 2 * band + len(passage) + most
            text = int(np.searchsorted(offset, first, side="right")) - 1
            while text < len(offset) - 1 and offset[text] < last:
                window = data[max(first, offset[text]):min(last, offset[text + 1])].tobytes()
                if len(window) >= len(passage) - most and best.get((text, item)) != 0:
                    distance = 0 if passage in window else edit_distance_within(passage, window)
                    if distance <= min(most, best.get((text, item), most)):
                        best[text, item] = distance
                text += 1
        return best


def edit_distance_within(passage: bytes, window: bytes) -> int:
    """Fewest edits that turn the passage into some part of the window.

    One column of the distance table is two integers whose bits say where it
    rises and falls, so each byte of the window costs a few integer operations.
    """
    places: dict[int, int] = {}
    for i, byte in enumerate(passage):
        places[byte] = places.get(byte, 0) | 1 << i
    full, last = (1 << len(passage)) - 1, 1 << len(passage) - 1
    rises, falls, distance = full, 0, len(passage)
    best = distance
    for byte in window:
        same = places.get(byte, 0)
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (full & ~(level | rises)), rises & level
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(same | falls | up)), up & (same | falls)
    return best


def find_passages(texts: DataFrame, benchmark: DataFrame, min_words: int = 8, max_edits: float = 0.2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items (``item_id, text``) that documents contain.

    Returns the document's id column, ``item_id`` and ``edit_distance``, the
    fewest edits, in bytes of lower-cased text with single spaces, between the
    item and a part of the document; at most ``max_edits`` times the item's
    length. A document row has a row per item found. Items of fewer than
    ``min_words`` words name no passage and are not looked for, nor are null
    items; null and empty texts contain none. Repeated documents give repeated
    rows, repeated items count once.

    The benchmark is read in blocks of about 5,000 items, a pass over the texts each.
    """
    items = benchmark.select("item_id", F.col("text").alias("passage")).where("passage is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(passage), {blocks}) = {block}")).collect()
        part = _find_block(texts, sorted(((r.item_id, r.passage.encode()) for r in rows), key=str), min_words, max_edits,
                           id_col, text_col, items.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    return found


def _find_block(texts: DataFrame, items: list, min_words: int, max_edits: float, id_col: str, text_col: str, item_type: str) -> DataFrame:
    key = f"passages {hash((tuple(items), min_words, max_edits))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = once_per_process(key, lambda: PassageIndex(items, min_words, max_edits))
        for batch in batches:
            for row, data, offset in text_chunks(batch.column(1)):
                if found := index.matches(data, offset):
                    at = pa.array([row + text for text, _ in found])
                    names = pa.array([index.items[item][0] for _, item in found])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(at), names, pa.array(found.values(), pa.int64())],
                                                     [id_col, "item_id", "edit_distance"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, item_id {item_type}, edit_distance bigint")
