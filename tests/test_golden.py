"""Hand-computed results on a tiny rating history, catalog and rank-2 model built here."""

import pytest

from cinefactor.operators import recommend as rec
from cinefactor.operators import scoring
from cinefactor.operators.catalog import dedupe_catalog
from cinefactor.operators.ingest import read_movies_strict, read_ratings_strict
from cinefactor.operators.profile import rating_stats, split_counts
from cinefactor.operators.splits import assign_buckets, split_part, split_ratings

RATING_LINES = """1::10::5::1000
1::20::3::1005
2::10::4::1011
2::30::2::1012
3::40::4::1013
3::50::1::1014
1::30::4::1026
2::20::2::1027
3::10::3::1038
3::20::2::1039
4::10::5::1048""".splitlines()

CATALOG_LINES = """10::Alpha (1990)::Action|Comedy
20::Beta: The Return (1991)::Drama
30::"Gamma" Rising (1992)::Action
40::Delta (1993)::Comedy
50::Epsilon (1994)::Drama
60::Zeta (1995)::Action""".splitlines()

USER_FACTORS = [(1, [2.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 0.5])]
MOVIE_FACTORS = [(10, [2.0, 1.0]), (20, [1.0, 1.0]), (30, [1.0, 1.0]), (40, [1.0, 2.0]), (50, [2.0, 0.0])]


def _lines(spark, lines, name="golden.dat"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def golden(spark):
    ratings = read_ratings_strict(_lines(spark, RATING_LINES))
    movies = read_movies_strict(_lines(spark, CATALOG_LINES))
    uf = spark.createDataFrame(USER_FACTORS, "id bigint, features array<float>")
    mf = spark.createDataFrame(MOVIE_FACTORS, "id bigint, features array<float>")
    return ratings, dedupe_catalog(movies), uf, mf


def _user(spark, uid):
    return spark.createDataFrame([(uid,)], "user_id bigint")


def test_counts_and_split(golden):
    ratings, *_ = golden
    assert tuple(rating_stats(ratings).first()) == (11, 4, 5)
    assert {r["split"]: r["n_ratings"] for r in split_counts(ratings).collect()} == \
        {"train": 6, "validation": 2, "test": 3}


def test_validation_and_test_rmse(golden):
    ratings, _, uf, mf = golden
    validation = split_part(split_ratings(ratings), "validation")
    row = scoring.rmse_of(scoring.score_rows(validation, uf, mf, rank=2)).first()
    assert row["rmse"] == pytest.approx(0.707107, abs=1e-6) and row["n_scored"] == 2
    held = scoring.evaluate_holdout(ratings, uf, mf, rank=2).first()
    assert held["rmse"] == pytest.approx(0.5) and held["n_scored"] == 2 and held["n_total"] == 3


def test_unseen_candidates_and_top_k(spark, golden):
    ratings, catalog, uf, mf = golden
    cands = rec.unseen_candidates(ratings, catalog, _user(spark, 1)).collect()
    assert sorted(r["movie_id"] for r in cands) == [40, 50, 60]
    top = rec.recommend_top_k(ratings, catalog, uf, mf, _user(spark, 1), k=50).orderBy("position").collect()
    assert [(r["position"], r["movie_id"], r["score"]) for r in top] == [(1, 40, 4.0), (2, 50, 4.0)]
    assert rec.recommend_top_k(ratings, catalog, uf, mf, _user(spark, 4), k=50).count() == 0


def test_genre_grouping_and_filters(spark, golden):
    ratings, catalog, uf, mf = golden
    users = _user(spark, 1)
    described = rec.with_titles(rec.recommend_top_k(ratings, catalog, uf, mf, users, k=50), catalog)
    groups = {r["genre"]: r["entries"] for r in rec.group_by_genre(described).collect()}
    assert groups == {"Comedy": ["40 Delta (1993)"], "Drama": ["50 Epsilon (1994)"]}
    profile = rec.user_genres(ratings, catalog, users)
    assert sorted(r["genre"] for r in profile.collect()) == ["Action", "Action|Comedy", "Drama"]
    exact = rec.filter_by_user_genres(described, profile).collect()
    assert [r["movie_id"] for r in exact] == [50]
    tokens = rec.filter_by_user_genre_tokens(described, ratings, catalog).collect()
    assert sorted(r["movie_id"] for r in tokens) == [40, 50]
    report = rec.genre_report(rec.filter_by_user_genres(described, profile)).collect()
    assert [(r["genre"], r["titles"]) for r in report] == [("Drama", ["Epsilon (1994)"])]


def test_filter_after_top_one_is_empty_but_genre_first_is_not(spark, golden):
    ratings, catalog, uf, mf = golden
    users = _user(spark, 1)
    top1 = rec.with_titles(rec.recommend_top_k(ratings, catalog, uf, mf, users, k=1), catalog)
    assert rec.filter_by_user_genres(top1, rec.user_genres(ratings, catalog, users)).count() == 0
    in_genres = rec.recommend_in_user_genres(ratings, catalog, uf, mf, users, k=1).collect()
    assert [r["movie_id"] for r in in_genres] == [50]


def test_malformed_lines_fail_the_strict_readers(spark):
    for bad in ["1::10::5", "x::10::5::1000", ""]:
        with pytest.raises(Exception, match="malformed line"):
            read_ratings_strict(_lines(spark, RATING_LINES + [bad])).count()
    with pytest.raises(Exception, match="malformed line"):
        read_movies_strict(_lines(spark, CATALOG_LINES + ["70::No Genre::"])).count()


def test_extra_fields_are_ignored_and_duplicates_keep_greatest(spark):
    parsed = read_ratings_strict(_lines(spark, ["1::10::4.5::1000::extra"])).first()
    assert tuple(parsed) == (1, 10, 4.5, 1000)
    catalog = read_movies_strict(_lines(spark, ["7::Beta::Drama", "7::Alpha::Zed", "7::Beta::Action"])).collect()
    assert [tuple(r) for r in catalog] == [(7, "Beta", "Drama")]


def test_bucket_keeps_the_sign(spark):
    df = spark.createDataFrame([(1, 1, 1.0, -17), (1, 2, 1.0, 2147483648)], "user_id bigint, movie_id bigint, "
                                                                            "rating double, ts bigint")
    rows = split_ratings(assign_buckets(df)).orderBy("movie_id").collect()
    assert [(r["bucket"], r["split"]) for r in rows] == [(-7, "train"), (8, "test")]


def test_repeated_pair_counts_once_per_row(spark, golden):
    _, _, uf, mf = golden
    rows = spark.createDataFrame([(1, 10, 5.0, 1006), (1, 10, 4.0, 1016)],
                                 "user_id bigint, movie_id bigint, rating double, ts bigint")
    assert scoring.rmse_of(scoring.score_rows(rows, uf, mf, rank=2)).first()["n_scored"] == 2


def test_only_cold_pairs_give_null_rmse(spark, golden):
    _, _, uf, mf = golden
    rows = spark.createDataFrame([(9, 10, 5.0, 1006)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    row = scoring.rmse_of(scoring.score_rows(rows, uf, mf, rank=2)).first()
    assert row["rmse"] is None and row["n_scored"] == 0


def test_latin1_catalog_is_decoded(spark, scratch):
    import os
    from cinefactor.sources.files import read_text_lines
    path = os.path.join(scratch, "movies.dat")
    with open(path, "wb") as f:
        f.write("80::Café (1999)::Drama\n".encode("latin-1"))
    lines = read_text_lines(spark, path, encoding="ISO-8859-1")
    movie = read_movies_strict(lines).first()
    assert movie["title"] == "Café (1999)"


def test_text_file_readers_and_custom_separator(spark, scratch):
    import os
    from cinefactor.sources.files import read_movies, read_ratings
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    with open(os.path.join(folder, "ratings.dat"), "w") as f:
        f.write("\n".join(RATING_LINES) + "\n")
    assert read_ratings(spark, folder).count() == 11
    with open(os.path.join(folder, "movies.txt"), "w") as f:
        f.write("5|A (1999)|Drama\n6|B (2000)|Comedy\n")
    with pytest.raises(Exception, match="malformed line"):
        read_movies(spark, os.path.join(folder, "movies.txt")).count()
    assert sorted(map(tuple, read_movies(spark, os.path.join(folder, "movies.txt"), sep="|").collect())) == \
        [(5, "A (1999)", "Drama"), (6, "B (2000)", "Comedy")]


def test_unseen_pairs_are_never_shuffled(spark):
    ratings = spark.createDataFrame([(1, 2), (1, 2), (1, 9), (3, 1)], "user_id bigint, movie_id bigint")
    catalog = spark.range(1, 8).withColumnRenamed("id", "movie_id")
    users = spark.createDataFrame([(1,), (2,), (1,)], "user_id bigint")
    pairs = rec.unseen_candidates(ratings, catalog, users, block_rows=2)
    assert sorted(map(tuple, pairs.collect())) == [(u, m) for u in (1, 2) for m in range(1, 8) if (u, m) != (1, 2)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")
