"""Stages of the corpus pipeline on documents made up for the tests, odd ones included."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def prose(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "site", len(text or ""), 0.5) for i, text in rows], COLUMNS)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose("q", 30)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_a_repeated_id_costs_no_text(spark, folder):
    a, b, c = prose("a"), prose("b"), prose("c")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c + " " + b), (None, a), (4, a + " end"), (5, b), (5, b)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs(spark, rows), folder)
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert found == sorted([(1, a), (2, b), (3, c), (3, c + " " + b), (None, a)], key=repr)


def test_equal_rows_leave_one(spark, folder):
    rows = [(7, prose("d")), (7, prose("d")), (7, None), (8, ""), (8, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs(spark, rows), folder)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(7, prose("d")), (7, None), (8, "")], key=repr)


def test_leaks_go_and_clean_documents_stay(spark, folder):
    rows = [(1, prose("a") + " " + prose("q", 30) + " " + prose("b")), (2, prose("a")), (3, None), (None, prose("c"))]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs(spark, rows), folder)
    assert {r.doc_id for r in kept.collect()} == {2, 3, None}


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, ""), (2, " \n\t"), (3, "x" * 50_000), (3, prose("a")), (4, prose("a"))]])
def test_every_stage_takes_odd_and_empty_tables(spark, folder, rows):
    table = docs(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, table, folder)
        if stage is not corpus_pipeline.encode:
            assert found.columns == table.columns, name
        assert found.count() <= len(rows), name
