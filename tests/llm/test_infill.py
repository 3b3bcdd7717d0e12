"""Infilling examples against a plain rendering of the same rules, on texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinefactor.llm import infill

ODD = [None, "", " ", "a", "one two", "x" * 40_000, "a. " * 700_000, "é ß İ 日本 𝔸b\x00c", "already <S> marked", "<", "<P", "S>" * 9, "same", "same"]


def example(doc_id, text, seed="1"):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    head, body, tail = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    spm = h[3] % 100 < 20
    output = f"<S>{tail}<P>{head}<M>{body}" if spm else f"<P>{head}<S>{tail}<M>{body}"
    return len(tokens), "spm" if spm else "psm", len(head), len(body), output


def test_examples_follow_the_rules_and_give_the_text_back(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(["ab", "c", " ", "\n", "<", "S>", "é", "日", "7"], k=rng.randint(0, 60))) for _ in range(400)]
    rows = [(None if i == 3 else i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, output string, n string").repartition(3)
    made = infill.fill_in_middle(docs).withColumn("restored", infill.original_text(F.col("output"), F.col("form")))
    found = sorted((tuple(r) for r in made.collect()), key=repr)
    wanted = sorted(((i, *example(i, t), t or "") for i, t, *_ in [*rows, rows[4]]), key=repr)
    assert found == wanted
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_other_marks_and_shares(spark):
    docs = spark.createDataFrame([(i, f"word {i} and <P> more") for i in range(200)], "id long, body string")
    marks = ("[before]", "[after]", "[middle]")
    made = infill.fill_in_middle(docs, "id", "body", seed="x", transformed_percent=100, spm_percent=50, marks=marks)
    back = made.withColumn("restored", infill.original_text(F.col("output"), F.col("form"), marks)).join(docs, "id")
    assert back.where("restored = body").count() == 200
    assert 70 < back.where("form = 'spm'").count() < 130 and back.where("form = 'plain'").count() == 0


def test_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("lengths", [[1] * 5000, [1, 40_000, 1, 1, 9, 100_000, 2], [random.Random(7).choice([1, 1, 3, 8, 900]) for _ in range(20_000)]])
def test_every_boundary_is_predicted_exactly(lengths):
    """Tokens of the given lengths: letters, each ended by a full stop that is a token itself."""
    data = np.frombuffer("".join("a" * n + "." for n in lengths).encode(), np.uint8)
    ends = np.cumsum([n for length in lengths for n in (length, 1)])
    index = infill.BoundaryIndex(data, np.array([len(data)]))
    places = np.concatenate(([0], ends))
    assert (index.offset(np.arange(len(places))) == places).all()
    assert (index.number(places) == np.arange(len(places))).all()
    assert index.residual.nbytes == len(places)
