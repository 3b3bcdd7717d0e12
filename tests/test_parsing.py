"""Rating and catalog line validation, one check at a time."""

import pytest

from cinefactor.operators.ingest import parse_catalog_lines, parse_rating_lines

# Each line is made up for the test; the expected value is the parsed row or the failing field.
RATING_CASES = [
    ("1::10::4::1000", (1, 10, 4.0, 1000)),
    ("1::10::4.0::1000", (1, 10, 4.0, 1000)),
    ("1::10::4.50::1000", (1, 10, 4.5, 1000)),
    ("-3::007::-1::-17", (-3, 7, -1.0, -17)),
    ("1::10::4::9223372036854775807", (1, 10, 4.0, 9223372036854775807)),
    ("1::10::4.5::1000::web", (1, 10, 4.5, 1000)),
    ("", "blank"),
    ("1::10::4", "fewer"),
    ("1:10:4:1000", "fewer"),
    (" 1::10::4::1000", "user"),
    ("2147483648::10::4::1000", "user"),
    ("abc::10::4::1000", "user"),
    ("1::x::4::1000", "movie"),
    ("1::10::4,5::1000", "rating"),
    ("1::10::.5::1000", "rating"),
    ("1::10::5.::1000", "rating"),
    ("1::10::4::1000\r", "timestamp"),
    ("1::10::4::1000 ", "timestamp"),
    ("1::10::4::9223372036854775808", "timestamp"),
    ("1::10::4::", "timestamp"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(RATING_CASES)],
                               "file_name string, line_no bigint, line string")
    return {r["line_no"]: r for r in parse_rating_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(RATING_CASES)))
def test_rating_line(parsed, i):
    line, expected = RATING_CASES[i]
    row = parsed[i]
    if isinstance(expected, tuple):
        assert row["reason"] is None, line
        assert (row["user_id"], row["movie_id"], row["rating"], row["ts"]) == expected
    else:
        assert row["reason"] is not None and expected in row["reason"], (line, row["reason"])
        assert row["user_id"] is None and row["ts"] is None


def test_catalog_lines(spark):
    # Made-up catalog lines covering each check.
    cases = ["5::A (1999)::Drama", "6::B::", "x::C::Drama", "7::D", "", "8::E (2000)::Comedy::extra",
             "9:: Spaced title ::drama|Action"]
    df = spark.createDataFrame([("c", i, line) for i, line in enumerate(cases)],
                               "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in parse_catalog_lines(df).collect()}
    assert (rows[0]["movie_id"], rows[0]["title"], rows[0]["genres"]) == (5, "A (1999)", "Drama")
    assert "empty genres" in rows[1]["reason"]
    assert "movie id" in rows[2]["reason"]
    assert "fewer" in rows[3]["reason"]
    assert "blank" in rows[4]["reason"]
    assert rows[5]["reason"] is None and rows[5]["genres"] == "Comedy"
    assert rows[6]["title"] == " Spaced title " and rows[6]["genres"] == "drama|Action"
