"""License notices in texts, retrieved with MinHash bands and confirmed by shingle containment.

A text is cut into overlapping windows of word shingles, sized so that a notice
always lies whole in one of them. For each of many hash functions the smallest
hash of a window is compared with that of every notice. One equal value makes a
candidate, and the number of functions follows from the least similarity that a
window holding a notice can have, so that hardly any is missed. A candidate
counts if the window contains enough of the notice's shingles, and its numbers,
which tell versions apart. Of notices within each other the longest names the license.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinefactor.llm.notices import all_notices
from cinefactor.llm.words import SEPARATORS, Words, hash_words, mix, once_per_process, shingle_hashes, word_chunks

NOTICES = all_notices()


class NoticeIndex:
    """Smallest hashes of all notices, in groups that share shingle length and window size."""

    def __init__(self, notices: list[tuple[str, str]], k: int, least: float, recall: float):
        self.names, self.least = [name for name, _ in notices], least
        texts = [text.encode() for _, text in notices]
        words = hash_words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), SEPARATORS["punctuation"])
        groups: dict[tuple[int, int], list[int]] = {}
        self.shingles, self.order, self.numbers = [], [], []
        for i in range(len(texts)):
            own = words.hashes[words.first[i]:words.first[i + 1]]
            length = min(k, len(own))
            hashes = shingle_hashes(own, length) if length else own
            self.shingles.append(np.unique(hashes))
            self.order.append({})
            for at, shingle in enumerate(hashes.tolist()):
                self.order[i].setdefault(shingle, []).append(at)
            own_words = range(words.first[i], words.first[i + 1])
            digits = [at for at, w in enumerate(own_words) if words.data[words.start[w]:words.end[w]].tobytes().strip(b"v").isdigit()]
            self.numbers.append([hashes[max(0, at - length + 1):at + 1] for at in digits])
            if length:
                groups.setdefault((length, 1 << (len(own) - length).bit_length()), []).append(i)
        self.groups = [(length, step, *self._bands(members, step, recall)) for (length, step), members in sorted(groups.items())]

    def _bands(self, members: list[int], step: int, recall: float) -> tuple:
        """Enough hash functions that a window of 2 x ``step`` shingles holding a notice collides with it.

        Notices of a single shingle are compared with every shingle as it is.
        """
        if step == 1:
            values = np.array([int(self.shingles[i][0]) for i in members], np.uint64)
            return np.ones(1, np.uint64), np.argsort(values)[None], np.sort(values)[None], np.array(members)
        size = min(len(self.shingles[i]) for i in members)
        shared = math.ceil(self.least * size)
        similarity = shared / (2 * step + size - shared)
        count = math.ceil(math.log(1 - recall) / math.log(1 - similarity)) if similarity < 1 else 1
        seeds = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
        values = np.array([[(self.shingles[i] * seed).min() for i in members] for seed in seeds])
        return seeds, np.argsort(values, axis=1), np.sort(values, axis=1), np.array(members)

    def matches(self, words: Words) -> set[tuple[int, int, int, int, int]]:
        """``(text, notice, first word, last word, shared shingles)`` of the notices found."""
        found = set()
        runs: dict[int, np.ndarray] = {}
        for length, step, seeds, order, values, members in self.groups:
            if length not in runs:
                runs[length] = shingle_hashes(words.hashes, length)
                ends = words.first[1:-1]
                across = (ends[:, None] - np.arange(1, length)).ravel()
                runs[length][across[(across >= 0) & (across < len(runs[length]))]] = 0
            shingles = runs[length]
            if not len(shingles):
                continue
            hits = set()
            for seed, ranks, sorted_values in zip(seeds, order, values):
                low = np.minimum.reduceat(shingles * seed - np.uint64(1), np.arange(0, len(shingles), step)) + np.uint64(1)
                window = np.minimum(low, np.append(low[1:], low[-1])) if step > 1 else low
                at = np.minimum(np.searchsorted(sorted_values, window), len(members) - 1)
                for w in np.flatnonzero(sorted_values[at] == window).tolist():
                    same = np.flatnonzero(sorted_values == window[w])
                    hits.update((w, int(members[ranks[j]])) for j in same)
            for w, notice in hits:
                inside = w * step + np.flatnonzero(np.isin(shingles[w * step:(w + (2 if step > 1 else 1)) * step], self.shingles[notice]))
                if len(inside) < self.least * len(self.shingles[notice]):
                    continue
                texts = np.searchsorted(words.first, inside, side="right") - 1
                for text in np.unique(texts).tolist():
                    for first, last, shared in self._places(notice, shingles, inside[texts == text]):
                        found.add((text, notice, first, last + length - 1, shared))
        return self._longest(found)

    def _longest(self, found: set[tuple[int, int, int, int, int]]) -> set[tuple[int, int, int, int, int]]:
        """Leave out what lies within another notice found."""
        kept, end = set(), (-1, -1)
        for text, notice, first, last, shared in sorted(found, key=lambda f: (f[0], f[2], -f[3], -f[4] / len(self.shingles[f[1]]), f[1])):
            if (text, last) > end:
                kept.add((text, notice, first, last, shared))
                end = text, last
        return kept

    def _places(self, notice: int, shingles: np.ndarray, inside: np.ndarray) -> list[tuple[int, int, int]]:
        """``(first, last, shared shingles)`` of each copy of a notice among the positions of its shingles in one text.

        A copy ends where the notice starts over. If no part is enough by
        itself, the notice may have been rearranged and all positions count as one.
        """
        order = self.order[notice]
        cuts, last = [0], -1
        for i, shingle in enumerate(shingles[inside].tolist()):
            later = [at for at in order[shingle] if at > last]
            if not later:
                cuts.append(i)
            last = later[0] if later else order[shingle][0]
        parts = [inside[a:b] for a, b in zip(cuts, [*cuts[1:], len(inside)])]
        for choice in (parts, [inside]):
            choice = [part for part in choice if all(np.isin(number, shingles[part]).any() for number in self.numbers[notice])]
            places = [(int(part[0]), int(part[-1]), len(np.unique(shingles[part]))) for part in choice]
            if enough := [place for place in places if place[2] >= self.least * len(self.shingles[notice])]:
                return enough
        return []


def find_licenses(texts: DataFrame, notices: list[tuple[str, str]] | None = None, k: int = 5, least: float = 0.8,
                  recall: float = 0.9999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in every text.

    ``notices`` are pairs of a license name and its wording. Case and punctuation
    are ignored. A notice counts where at least ``least`` of its k-word shingles
    stand together; one of fewer than k words has a single shingle. Returns per
    place found: the id column, ``license``, ``containment double``, and
    ``start`` and ``end``, byte positions in the UTF-8 text. A notice within a
    longer one gives no row. Null and empty texts have none;
    repeated rows give repeated results.
    """
    notices = NOTICES if notices is None else notices
    key = f"notices {hash((tuple(notices), k, least, recall))}"
    names = [id_col, "license", "containment", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = once_per_process(key, lambda: NoticeIndex(notices, k, least, recall))
        for batch in batches:
            for words in word_chunks(batch.column(1), "punctuation"):
                if found := sorted(index.matches(words)):
                    text, notice, first, last, shared = zip(*found)
                    origin = words.offset[list(text)]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array([words.row + t for t in text])), pa.array([index.names[n] for n in notice]),
                        pa.array([s / len(index.shingles[n]) for s, n in zip(shared, notice)]),
                        pa.array(words.start[list(first)] - origin), pa.array(words.end[list(last)] - origin)], names)

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, license string, containment double, start bigint, end bigint")
