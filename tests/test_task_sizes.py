"""Plans of jobs over large tables: lists are scored once, and no task gathers the rows of many."""

import pytest
from pyspark.sql import functions as F

from cinefactor.operators import profile
from cinefactor.operators import recommend as rec
from cinefactor.operators.splits import distinct_rows
from cinefactor.operators.topk import top_k_by_dot


def plan_of(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up ratings with a repeated row and a movie that is not in the catalog.
    ratings = spark.createDataFrame([(1, 10, 4.0, 5), (1, 10, 4.0, 5), (1, 10, 2.0, 3), (2, 11, 5.0, 0), (2, 99, 0.3, 7)],
                                    "user_id bigint, movie_id bigint, rating double, ts bigint")
    catalog = spark.createDataFrame([(10, "A", "Drama|War"), (11, "B", "Comedy"), (12, "C", "War"), (13, "D", "Comedy|Drama")],
                                    "movie_id bigint, title string, genres string")
    vectors = spark.createDataFrame([(i, [1.0, float(i)] + [0.0] * 6) for i in (1, 2, 10, 11, 12, 13)], "id bigint, features array<float>")
    lists = rec.with_titles(rec.recommend_top_k(ratings, catalog, vectors, vectors, k=5), catalog)
    return ratings, catalog, vectors, lists


def test_quality_report_does_not_multiply_rows(tables):
    ratings, catalog, _, _ = tables
    report = profile.rating_quality_report(ratings, catalog)
    assert "Expand" not in plan_of(report)
    assert tuple(report.first()) == (5, 1, 2, 1, 1, 1)


def test_genre_names_filter_scores_lists_once(tables):
    ratings, catalog, _, lists = tables
    kept = rec.filter_by_user_genre_tokens(lists, ratings, catalog)
    assert plan_of(kept).count("FlatMapCoGroupsInPandas") == 1
    assert {(r["user_id"], r["movie_id"]) for r in kept.collect()} == {(1, 12), (1, 13), (2, 13)}


def test_equal_rows_meet_before_they_are_compared(spark):
    rows = spark.range(40).select((F.col("id") % 7).alias("a"), (F.col("id") % 2).alias("b"))
    found = distinct_rows(rows)
    plan = plan_of(found, "sparkPlan") + plan_of(found, "executedPlan")
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.distinct().collect()))


def test_as_many_partitions_as_scoring_groups(tables):
    vectors = tables[2]
    found = top_k_by_dot(vectors, vectors, 2, query_block_rows=1, target_block_rows=1)
    assert "RepartitionByExpression [qb" in plan_of(found) and ", 36" in plan_of(found)
