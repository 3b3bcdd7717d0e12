"""Validation and parsing of ``::``-separated rating and catalog text lines.

Every check is a built-in column expression, so parsing runs inside the JVM
on each partition of the input. A line is split on the two characters ``::``;
nothing is trimmed, so a stray space or carriage return makes its field
malformed. Fields after the last one a format needs are ignored.

The patterns anchor on ``\\A`` and ``\\z`` rather than ``^`` and ``$``: in Java
regular expressions ``$`` also matches before a final line terminator, which
would let a trailing carriage return through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Patterns for an integer (optional minus sign and ASCII digits) and a decimal
# (the same, optionally followed by one '.' and more digits).
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _fields(line: Column, sep: str = SEPARATOR) -> Column:
    # Java regex quoting, so any separator is taken literally.
    return F.split(line, "\\Q" + sep + "\\E", -1)


def _int32(field: Column) -> Column:
    """The field as a number when it is a well-formed integer within signed 32 bits, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int").cast("bigint"))


def _int64(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def _decimal(field: Column) -> Column:
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def rating_line_pattern(sep: str = SEPARATOR) -> str:
    """One anchored pattern for a whole well-formed rating line (extra fields after the fourth allowed)."""
    q = "\\Q" + sep + "\\E"
    return (r"(?s)\A-?[0-9]+" + q + r"-?[0-9]+" + q + r"-?[0-9]+(\.[0-9]+)?" + q + r"-?[0-9]+(" + q + r".*)?\z")


def rating_line_columns(line: str | Column = "line", sep: str = SEPARATOR) -> dict[str, Column]:
    """Columns parsed from ``user::movie::rating::ts`` and the first failing check.

    ``reason`` is null for a well-formed line; the value columns are null for a
    malformed one. A line is tested once against the whole-line pattern plus
    the range checks; the field-by-field checks that name a reason run only
    for lines that fail.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = _fields(line, sep)
    user_s, movie_s, rating_s, ts_s = (F.get(parts, i) for i in range(4))
    user = user_s.try_cast("int").cast("bigint")
    movie = movie_s.try_cast("int").cast("bigint")
    rating = rating_s.try_cast("double")
    ts = ts_s.try_cast("bigint")
    ok = line.rlike(rating_line_pattern(sep)) & user.isNotNull() & movie.isNotNull() & ts.isNotNull()
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(line == "", F.lit("blank line"))
              .when(F.size(parts) < 4, F.lit("fewer than 4 fields"))
              .when(_int32(user_s).isNull(), F.lit("user id not an integer within 32 bits"))
              .when(_int32(movie_s).isNull(), F.lit("movie id not an integer within 32 bits"))
              .when(_decimal(rating_s).isNull(), F.lit("rating not a decimal number"))
              .otherwise(F.lit("timestamp not an integer within 64 bits")))
    return {
        "user_id": F.when(ok, user),
        "movie_id": F.when(ok, movie),
        "rating": F.when(ok, rating),
        "ts": F.when(ok, ts),
        "reason": reason,
    }


def catalog_line_columns(line: str | Column = "line", sep: str = SEPARATOR) -> dict[str, Column]:
    """Columns parsed from ``id::title::genres`` and the first failing check."""
    line = F.col(line) if isinstance(line, str) else line
    parts = _fields(line, sep)
    movie = _int32(F.get(parts, 0))
    genres = F.get(parts, 2)
    reason = (F.when(line == "", F.lit("blank line"))
              .when(F.size(parts) < 3, F.lit("fewer than 3 fields"))
              .when(movie.isNull(), F.lit("movie id not an integer within 32 bits"))
              .when(genres == "", F.lit("empty genres")))
    ok = reason.isNull()
    return {
        "movie_id": F.when(ok, movie),
        "title": F.when(ok, F.get(parts, 1)),
        "genres": F.when(ok, genres),
        "reason": reason,
    }


def fail_on_reason(reason: Column, what: Column) -> Column:
    """A filter condition that is true for good rows and fails the job on the first bad one."""
    message = F.concat(F.lit("malformed line ("), reason, F.lit("): "), what)
    return F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
