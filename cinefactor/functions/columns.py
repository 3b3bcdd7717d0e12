"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the three rating splits, in the order the job reports them.
SPLITS = ("train", "validation", "test")

# Split bounds on the timestamp bucket: train below 6, validation below 8, test above.
DEFAULT_BOUNDS = (6, 8)

SECONDS_PER_DAY = 86400
# Days from 1970-01-01 to the first day of year 1 and the last of year 9999.
DATE_RANGE = (-719162, 2932896)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(ts: str | Column = "ts", modulus: int = 10) -> Column:
    """Last digit of the timestamp with its sign kept (truncated remainder: -17 gives -7)."""
    return (col(ts) % F.lit(modulus)).cast("int")


def split_of(bucket_col: str | Column = "bucket", bounds: tuple[int, int] = DEFAULT_BOUNDS) -> Column:
    b = col(bucket_col)
    return (F.when(b < bounds[0], F.lit(SPLITS[0]))
            .when(b < bounds[1], F.lit(SPLITS[1]))
            .otherwise(F.lit(SPLITS[2])))


def split_of_ts(ts: str | Column = "ts", modulus: int = 10, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> Column:
    return split_of(bucket(ts, modulus), bounds)


def dot(u: str | Column, v: str | Column, rank: int = 8) -> Column:
    """Dot product of two factor arrays in double, summed in array order.

    All elements count, whatever ``rank`` says: it is the length to expect, for
    which the sum is unrolled into plain arithmetic that compiles into the
    generated code of the stage. Arrays of different lengths, or with a missing
    element, give null.
    """
    u, v = col(u), col(v)
    total = None
    for i in range(rank):
        term = F.get(u, i).cast("double") * F.get(v, i).cast("double")
        total = term if total is None else total + term
    products = F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double"))
    expected = (F.size(u) == rank) & (F.size(v) == rank)
    return F.when(expected, total).otherwise(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))


def squared_norm(v: str | Column, rank: int = 8) -> Column:
    return dot(v, v, rank)


def utc_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone.

    Null for seconds outside the years 1 to 9999, which any 64-bit value may name.
    """
    day = F.floor(col(ts) / F.lit(SECONDS_PER_DAY))
    return F.when(day.between(*DATE_RANGE), F.date_from_unix_date(day.cast("int")))


def utc_month(ts: str | Column = "ts") -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_date(ts), "month")


def genre_names(genres: str | Column = "genres") -> Column:
    """The names in a pipe-joined genre string, compared exactly as written."""
    return F.split(col(genres), r"\|")


def rmse(err: Column) -> Column:
    """Root mean squared error of an error column; null when no row has one."""
    return F.sqrt(F.avg(err * err))
