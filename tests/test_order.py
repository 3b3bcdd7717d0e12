"""Numbering in a global order, and movie versions with one movie holding most of the updates."""

from cinefactor.functions.order import numbered
from cinefactor.operators.ingest import catalog_change_history


def test_numbers_follow_the_order_across_partitions(spark):
    rows = [(None if i % 50 == 0 else i % 3 // 2, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = [(r["a"], r["b"]) for r in sorted(numbered(df, ["a", "b"]).collect(), key=lambda r: r["number"])]
    assert got == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert numbered(df.where("false"), ["a"]).collect() == []


def test_a_movie_with_most_updates_keeps_its_chain_of_versions(spark):
    # Made up for the test: movie 1 takes a new title on every second line.
    lines = [("a.dat", i, f"1::T{i // 2}::Drama") for i in range(600)] + [("a.dat", 600, "2::New::Comedy"), ("a.dat", 601, "bad")]
    movies = spark.createDataFrame([(1, "T0", "Drama"), (3, "Other", "War")], "movie_id bigint, title string, genres string")
    got = catalog_change_history(movies, spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).collect()
    one = sorted((r["change_no"], r["line_no"], r["previous_title"], r["title"]) for r in got if r["movie_id"] == 1)
    assert one == [(i, 2 * i, f"T{i - 1}", f"T{i}") for i in range(1, 300)]
    assert [(r["change_no"], r["title"], r["previous_title"]) for r in got if r["movie_id"] != 1] == [(1, "New", None)]
