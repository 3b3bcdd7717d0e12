"""Vector search and web archives against brute force, on rows made up for the tests."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from cinefactor.llm import vector_search, warc

LINE = "\r\n"
INNER = f"WARC/1.1{LINE}WARC-Type: response{LINE}WARC-Record-ID: <urn:page:99>{LINE}Content-Length: 5{LINE}{LINE}hello"


def test_top_products_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(20)]) for i in range(300)]
    rows += [(300, rows[1][1]), (301, rows[1][1]), (301, rows[1][1]), (302, None), (303, [None] * 20), (304, [float("nan")] * 20),
             (350, [float("inf")] * 20), (305, [0.5]), (None, rows[0][1])]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    floats = spark.createDataFrame(rows, "vec_id long, embedding array<float>").collect()
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in floats
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (i, v) in enumerate(usable):
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for other, (j, w) in enumerate(usable) if other != at)
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_few_vectors_give_all_others(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_products(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 65536)]
    assert vector_search.top_products(rows.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("block", ["1m", "700"])
def test_archives_give_back_pages_that_hold_record_magic(spark, block):
    long = "x" * 1200
    rows = [(1, "http://a/ b", long), (2, None, long), (None, "u", long), (3, "u", None), (4, "u", INNER), (5, "u", INNER + LINE * 2),
            (6, "u", "a" + INNER + LINE * 2 + INNER + "b" + warc.MAGIC), (7, "u", warc.MAGIC), (7, "u", warc.MAGIC), (8, "u", "é" * 700),
            (9, "u", long + warc.MAGIC + long), (10, "u", long + warc.MAGIC + long), (11, "u", ("z" * 300 + INNER) * 9)]
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 1000:
            first[html] = max(i, first.get(html, i))
    expected = []
    for i, _, html in rows:
        data, source = (html or "").encode(), first.get(html, i)
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if source == i else ("revisit", source))))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        path = warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2))
        found = [tuple(r) for r in warc.read_pages(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_an_empty_table_gives_an_empty_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_pages(spark, warc.write_pages(pages)).count() == 0
