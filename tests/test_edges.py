"""Rows at the edge of what the jobs accept, on small tables made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from cinefactor.functions.columns import dot
from cinefactor.operators import profile, recommend
from cinefactor.operators.ingest import ingest_rating_files
from cinefactor.operators.similarity import co_rated_movie_pairs
from cinefactor.sources.files import read_ratings, read_text_lines
from cinefactor.streaming import ingest

LONGS = (2 ** 63 - 1, -2 ** 63)
RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def _lines(spark):
    rows = [(f"incoming/2026-11-0{i + 1}/r.dat", 1, f"1::{i}::4::{ts}") for i, ts in enumerate((*LONGS, 1793750400))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_batch_ingest_takes_every_64_bit_time_once(spark, scratch):
    paths = [os.path.join(scratch, name) for name in ("ratings", "quarantine", "done")]
    for done in ("a", "b"):
        table = ingest_rating_files(spark, _lines(spark), *paths[:2], paths[2] + done)
        assert sorted(r.ts for r in table.collect()) == sorted((*LONGS, 1793750400))


def test_stream_ingest_takes_every_64_bit_time_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for _ in range(2):
        _lines(spark).write.mode("append").parquet(landing)
        query = ingest.start_rating_ingest(spark, landing, out, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(r.ts for r in ingest.ingested_ratings(spark, out).collect()) == sorted((*LONGS, 1793750400))


def test_scores_use_all_features(spark):
    row = spark.range(1).select(F.array_repeat(F.lit(1.0), 12).alias("u"), F.array_repeat(F.lit(1.0), 8).alias("v"))
    assert row.select(dot("u", "u"), dot("v", "v"), dot("u", "v")).first() == (12.0, 8.0, None)


def test_zero_pairs_fill_the_report_however_many_pairs_share_a_user(spark):
    # 99 pairs share a user: movie 1 with each of 2 to 100, through a user of their own.
    ratings = spark.createDataFrame([(m, x, 4.0, 1) for m in range(2, 101) for x in (1, m)], RATINGS)
    catalog = ratings.select("movie_id").distinct()
    found = co_rated_movie_pairs(ratings, catalog, n=100).collect()
    assert len(found) == 100 and [(r.movie_a, r.movie_b) for r in found if r.n_common == 0] == [(2, 3)]


def test_users_who_rated_everything_count_in_ranking_quality(spark):
    # Times ending in 0 are train, in 9 test; user 1 has nothing left to recommend.
    rows = [(1, 1, 5.0, 10), (1, 2, 5.0, 20), (1, 1, 5.0, 19), (2, 1, 5.0, 10), (2, 2, 5.0, 19)]
    ratings = spark.createDataFrame(rows, RATINGS)
    vectors = spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 8)], "id bigint, features array<float>")
    catalog = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "movie_id bigint, title string, genres string")
    found = {r.user_id: r.n_hits for r in recommend.ranking_quality_at_k(ratings, catalog, vectors, vectors).collect()}
    assert found == {1: 0, 2: 1}


def test_latest_rating_needs_no_sort(spark):
    ratings = spark.createDataFrame([(1, 1, 2.0, 5), (1, 1, 3.0, 5), (1, 1, 5.0, 4)], RATINGS)
    latest = profile.latest_rating_per_pair(ratings)
    assert tuple(latest.first()) == (1, 1, 3.0, 5, 3)
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()


def test_text_lines_end_at_line_feeds_only(spark, scratch):
    path = os.path.join(scratch, "ratings.dat")
    with open(path, "wb") as file:
        file.write("1::2::3::4\r\n1::2::3::é\n".encode("latin-1"))
    assert [r.line for r in read_text_lines(spark, path, "ISO-8859-1").collect()] == ["1::2::3::4\r", "1::2::3::é"]
    with pytest.raises(Exception, match="malformed line"):
        read_ratings(spark, path).collect()


def test_one_user_is_filtered_at_the_scan(spark, data_root):
    from cinefactor.plans.recommendations import recommend_for_user
    plan = recommend_for_user(spark, os.path.join(data_root, "sf0.001"), 100)._jdf.queryExecution().toString()
    assert "EqualTo(user_id,100)" in plan
