"""The MinHash join against a comparison of all pairs, on texts made up for the tests."""

import random
import re

import pytest

from cinefactor.llm import chosen_path

ODD = [None, "", " \n\t ", "a", "one two", "x" * 30_000, "Same text here twice", "same text HERE twice", "é 日本 \x1c ok"]


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or {tuple(words)} - {()}


def groups_by_comparing_all(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("k, percent, small_node", [(3, 85, 256), (5, 80, 4)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, k, percent, small_node):
    """With nodes of four sets, groups are cut into blocks where the trees end."""
    monkeypatch.setattr(chosen_path, "SMALL_NODE", small_node)
    monkeypatch.setattr(chosen_path, "BLOCK", 4 * small_node)
    monkeypatch.setattr(chosen_path, "LEVELS", 3)
    rng, texts = random.Random(k), list(ODD)
    passage = " ".join(f"p{i}" for i in range(60))
    for size in [1, 2, 2, 3, 5, 8, 90]:
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6, 12])):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10 ** 6)}"
            texts.append(" ".join(words))
    texts += [f"{passage} {' '.join(f'u{rng.randrange(10 ** 6)}' for _ in range(80))}" for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, node string, path string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in chosen_path.near_duplicates(docs.repartition(3), k, percent).collect()}
    sets = [shingles(t, k) for t in texts]
    groups = groups_by_comparing_all(sets, percent)
    assert found == {i: (len(s), groups[i], groups[i] == i) for i, s in enumerate(sets)}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = "these few words stand on three rows"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "alone"), (7, None)], "doc_id long, text string")
    found = sorted(map(tuple, chosen_path.near_duplicates(docs, 3, 85).collect()), key=repr)
    assert found == sorted([(4, 5, 4, True), (4, 5, 4, True), (None, 5, 4, False), (None, 1, None, True), (7, 0, 7, True)], key=repr)
    assert chosen_path.near_duplicates(docs.limit(0), 3, 85).count() == 0


def test_more_trees_for_more_recall():
    assert chosen_path.trees_needed(85, 0.9) < chosen_path.trees_needed(85, 0.999) < chosen_path.trees_needed(60, 0.9999)
