"""Periodic runs of words, such as a phrase that a text says over and over.

A run is a stretch in which every word equals the one a fixed number of words
before it. Runs are read off a suffix automaton. The words are appended one by
one, and each gives its colour to the path from its prefix's state to the root,
as a link-cut tree's access does. The segments of other colours that it covers
say where each suffix occurred last. If that is no further back than the suffix
is long, two copies touch, and the stretch around them is a run.

Most texts repeat nothing at such short distance. Sorted hashes of 6, 12, 24, ...
words find the stretches that might, and only these enter an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinefactor.llm.words import Words, mix, shingle_hashes, word_chunks

LEAST_WORDS = 12
WINDOW_WORDS = 1 << 16


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of the states, and the state of every prefix."""
    link, size, follow, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        state = len(size)
        size.append(size[last] + 1)
        link.append(0)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            found = follow[at][word]
            if size[found] != size[at] + 1:
                copy = len(size)
                size.append(size[at] + 1)
                link.append(link[found])
                follow.append(follow[found].copy())
                link[found] = copy
                while at >= 0 and follow[at].get(word) == found:
                    follow[at][word] = copy
                    at = link[at]
                found = copy
            link[state] = found
        prefixes.append(state)
        last = state
    return link, size, prefixes


def _tops(link: list[int], size: list[int]) -> list[int]:
    """The first state of each state's heavy path in the tree of suffix links."""
    order = np.argsort(np.array(size), kind="stable").tolist()
    below = [1] * len(size)
    for state in reversed(order[1:]):
        below[link[state]] += below[state]
    heavy = [0] * len(size)
    for state in order[1:]:
        if not heavy[link[state]] or below[state] > below[heavy[link[state]]]:
            heavy[link[state]] = state
    top = list(range(len(size)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def _runs_in(words: list) -> dict[tuple[int, int], int]:
    """The last word of every run, by its period and first word."""
    link, size, prefixes = _automaton(words)
    top = _tops(link, size)
    # Per heavy path, segments of one colour as (longest length, prefix that passed last), the one next to the root at the end.
    colours: dict[int, list[tuple[int, int]]] = {}
    found = {}
    for now, state in enumerate(prefixes):
        before = -1
        while state > 0:
            longest = size[state]
            path = colours.setdefault(top[state], [])
            covered = []
            while path and path[-1][0] <= longest:
                covered.append(path.pop())
            if path and (not covered or covered[-1][0] < longest):
                covered.append((longest, path[-1][1]))
            path.append((longest, now))
            for common, then in reversed(covered):
                if then != before and common >= now - then:
                    found[now - then, then - common + 1] = now
                before = then
            state = link[top[state]]
    return found


def find_runs(words: list, longest_period: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence, by start and period.

    A run has at least twelve words and two periods, its period is the smallest
    one it has, and no neighbouring word continues it. A long sequence is read
    in windows that overlap by more than two of its longest periods, so memory
    depends on the period, not on how long something goes on.
    """
    step = max(WINDOW_WORDS, 3 * (longest_period or len(words)))
    parts: dict[int, list[list[int]]] = {}
    for at in range(0, max(1, len(words) - step), step):
        for (period, first), last in _runs_in(words[at:at + 2 * step]).items():
            parts.setdefault(period, []).append([at + first, at + last])
    found = []
    for period, spans in parts.items():
        merged: list[list[int]] = []
        for first, last in sorted(spans):
            if merged and first + period <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        found += [(first, last - first + 1, period) for first, last in merged if last - first + 1 >= LEAST_WORDS]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _suspects(words: Words) -> list[tuple[int, int, int]]:
    """``(first, after, bound)`` of all stretches that could hold a run; periods stay below the bound.

    In a run of period q some k words stand again q words later, for a k of 6,
    12, 24, ... with q < 2k. Joining all such places covers every run whole.
    """
    count = len(words.hashes)
    owner = np.repeat(np.arange(len(words)), np.diff(words.first))
    k, place = LEAST_WORDS // 2, np.arange(max(0, count - LEAST_WORDS // 2 + 1))
    grams = shingle_hashes(words.hashes, k)
    change, reach = np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64)
    place = place[owner[place] == owner[place + k - 1]]
    while len(place):
        keys = mix(grams[place] + owner[place].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        here, same = place[order], np.diff(keys[order]) == 0
        near = same & (np.diff(here) < 2 * k)
        np.add.at(change, here[:-1][near], 1)
        np.add.at(change, here[1:][near] + k, -1)
        reach[here[:-1][near]] = 2 * k
        again = np.zeros(len(grams) + k, bool)
        again[here[:-1][same]] = again[here[1:][same]] = True
        place = np.flatnonzero(again[:-k] & again[k:])
        place = place[owner[place] == owner[place + 2 * k - 1]] if len(place) else place
        doubled = np.zeros(len(grams), np.uint64)
        doubled[place] = mix(grams[place] * np.uint64(3) + grams[place + k]) if len(place) else 0
        grams, k = doubled, 2 * k
    inside = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
    first, after = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    out = []
    for a, b in zip(first.tolist(), after.tolist()):
        # Stretches of neighbouring texts may touch.
        inner = words.first[np.searchsorted(words.first, a, "right"):np.searchsorted(words.first, b)]
        for start, end in zip([a, *inner.tolist()], [*inner.tolist(), b]):
            if end - start >= LEAST_WORDS:
                out.append((start, end, int(reach[start:end].max())))
    return out


def collapse_repeats(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    Words are split at ASCII white space and compared as they are. Returns per
    row the id column, ``n_words``, ``runs`` (an array of ``start``, ``length``
    and ``period`` in words, by start and period) and ``collapsed``: the words
    left when each run keeps its first period only, joined by single spaces.

    Null and empty texts have no words and no runs. Repeated rows give a row each.
    Memory beyond the text itself depends on the longest period that repeats, at
    about a kilobyte a word.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(1)):
                runs: dict[int, list[tuple[int, int, int]]] = {}
                for first, after, period in _suspects(words):
                    row = int(np.searchsorted(words.first, first, "right")) - 1
                    found = find_runs([words.data[a:b].tobytes() for a, b in zip(words.start[first:after], words.end[first:after])], period)
                    runs.setdefault(row, []).extend((first - int(words.first[row]) + s, n, q) for s, n, q in found)
                collapsed = []
                for row in range(len(words)):
                    kept = words.data[words.offset[row]:words.offset[row + 1]].tobytes().split()
                    if runs.get(row):
                        drop = np.zeros(len(kept), bool)
                        for start, length, period in runs[row]:
                            drop[start + period:start + length] = True
                        kept = [word for word, gone in zip(kept, drop.tolist()) if not gone]
                    collapsed.append(b" ".join(kept))
                part = batch.slice(words.row, len(words))
                as_dicts = [[dict(zip(("start", "length", "period"), r)) for r in runs.get(row, [])] for row in range(len(words))]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(words.first), pa.int64()), pa.array(as_dicts, pa.list_(run_type)),
                    pa.array(collapsed, pa.string())], [id_col, "n_words", "runs", "collapsed"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
