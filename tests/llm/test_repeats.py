"""Periodic runs against a search of every period, on word sequences made up for the tests."""

import random

import pytest

from cinefactor.llm import repeats


def runs_by_trying_every_period(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        while first + period < len(words):
            after = first
            while after + period < len(words) and words[after] == words[after + period]:
                after += 1
            length = after - first + period
            if after > first and length >= max(12, 2 * period):
                found.setdefault((first, length), period)  # a longer period of the same stretch is no run
            first = max(after, first) + 1
    return sorted(((first, length, period) for (first, length), period in found.items()), key=lambda run: (run[0], run[2]))


def sequences(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = rng.choices("abcdefg"[:rng.choice([1, 2, 3, 7])], k=rng.randint(0, 90))
        if len(words) > 5 and rng.random() < 0.6:
            first, period = rng.randrange(len(words)), rng.randint(1, 20)
            for i in range(first + period, len(words)):
                words[i] = words[i - period]
        yield words


def test_runs_equal_a_search_of_every_period():
    for words in sequences(1, 1500):
        assert repeats.find_runs(words) == runs_by_trying_every_period(words)


def test_windows_do_not_cut_runs(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOW_WORDS", 8)
    for words in sequences(2, 1500):
        wanted = runs_by_trying_every_period(words)
        assert repeats.find_runs(words, max((period for *_, period in wanted), default=1)) == wanted


@pytest.mark.parametrize("partitions", [1, 3])
def test_texts_keep_one_period_of_each_run(spark, partitions):
    texts = [None, "", " \n ", "a", "No no no " * 4, "é 日本 " * 12 + "end", "x" * 50_000, "la " * 300_000, "same  text\x0bhere", "same  text\x0bhere"]
    texts += [" ".join(words) for words in sequences(3, 300)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "b " * 12, None, None)], "doc_id long, text string, runs string, collapsed string")
    found = repeats.collapse_repeats(docs.repartition(partitions)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = ("b " * 12 if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = [(0, 300_000, 1)] if len(words) == 300_000 else runs_by_trying_every_period(words)
        dropped = {i for first, length, period in runs for i in range(first + period, first + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert repeats.collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
