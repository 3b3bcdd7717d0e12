"""Parsing landed text lines into typed tables: strict readers, quarantine and incremental ingest.

Input lines come as ``(file_name, line_no, line)`` rows, the form landed
files take once read. Parsing is column expressions only (see
:mod:`cinefactor.functions.parsing`), so it runs in the JVM on each
partition of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinefactor.functions.columns import SECONDS_PER_DAY, utc_date, utc_month
from cinefactor.functions.order import numbered
from cinefactor.functions.parsing import catalog_line_columns, fail_on_reason, rating_line_columns
from cinefactor.operators.catalog import dedupe_catalog
from cinefactor.operators.profile import latest_rating_per_pair
from cinefactor.sources.files import path_exists

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
CATALOG_COLUMNS = ["movie_id", "title", "genres"]


def spread(lines: DataFrame) -> DataFrame:
    """Lines spread over at least one partition per core when the scan gave fewer (a few large files)."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def parse_rating_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Lines with their parsed fields and ``reason`` (null when well-formed)."""
    cols = rating_line_columns("line", sep)
    return lines.select("*", *[c.alias(name) for name, c in cols.items()])


def parse_catalog_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    cols = catalog_line_columns("line", sep)
    return lines.select("*", *[c.alias(name) for name, c in cols.items()])


def well_formed_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings of the well-formed lines, one row per line."""
    return parse_rating_lines(lines).where(F.col("reason").isNull())


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be parsed, with its file, line number, text and the first failing check."""
    return (parse_rating_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def quarantine_catalog_lines(lines: DataFrame) -> DataFrame:
    return (parse_catalog_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def _where(lines: DataFrame) -> F.Column:
    if "file_name" in lines.columns and "line_no" in lines.columns:
        return F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"), F.lit(" "),
                        F.to_json(F.struct("line")))
    return F.to_json(F.struct("line"))


def read_ratings_strict(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Typed ratings, one row per line; any malformed line fails the job, naming it.

    The check is a filter, so it runs on every line even when a later
    projection drops the columns it reads.
    """
    parsed = parse_rating_lines(lines, sep)
    return parsed.where(fail_on_reason(F.col("reason"), _where(parsed))).select(*RATING_COLUMNS)


def read_movies_strict(lines: DataFrame, sep: str = "::") -> DataFrame:
    """One catalog row per id (greatest (title, genres)); any malformed line fails the job, naming it."""
    parsed = parse_catalog_lines(lines, sep)
    checked = parsed.where(fail_on_reason(F.col("reason"), _where(parsed)))
    best = F.max(F.struct("title", "genres")).alias("best")
    return (checked.groupBy("movie_id").agg(best)
            .select("movie_id", F.col("best.title").alias("title"), F.col("best.genres").alias("genres")))


def landing_day(file_name: str = "file_name") -> F.Column:
    """The ``YYYY-MM-DD`` folder of a landed file name, as a date."""
    return F.to_date(F.regexp_extract(F.col(file_name), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_rating_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose ts is before 00:00 UTC of the day before the file landed."""
    parsed = well_formed_ratings(lines).withColumn("landing_day", landing_day())
    cutoff = F.unix_date(F.date_sub("landing_day", 1)).cast("bigint") * F.lit(SECONDS_PER_DAY)
    return (parsed.where(F.col("ts") < cutoff)
            .select("file_name", "line_no", "user_id", "movie_id", "ts",
                    F.datediff("landing_day", utc_date("ts")).alias("lag_days")))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two order-aware content hashes, summed without gathering the file."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"),
                                          F.sum(h2).alias("h2"))


def redelivered_rating_files(lines: DataFrame) -> DataFrame:
    """Files whose content (lines in line-number order) repeats an earlier-named file.

    Files are grouped by a content fingerprint; each is then compared line by
    line with the smallest name in its group, so a hash collision cannot
    report a false copy.
    """
    prints = _fingerprints(lines)
    group = Window.partitionBy("n_lines", "h1", "h2")
    candidates = (prints.withColumn("original", F.min("file_name").over(group))
                  .where(F.col("file_name") != F.col("original")))
    copy_lines = lines.join(candidates.select("file_name", "original"), "file_name")
    orig_lines = lines.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("orig_line"))
    same = (copy_lines.join(orig_lines, ["original", "line_no"])
            .where(F.col("line") == F.col("orig_line"))
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_same")))
    return (candidates.join(same, "file_name").where(F.col("n_same") == F.col("n_lines"))
            .select("file_name", "original", "n_lines"))


def distinct_new_ratings(lines: DataFrame) -> DataFrame:
    """Distinct typed ratings from the well-formed lines (4, 4.0 and 4.00 are one value)."""
    return well_formed_ratings(lines).select(*RATING_COLUMNS).distinct()


def in_months_of(rows: DataFrame) -> F.Column:
    """Condition on ``month`` that holds for the months, or lack of one, that occur in ``rows``."""
    months = [r["month"] for r in rows.select("month").distinct().collect()]
    dated = F.coalesce(F.col("month").isin([m for m in months if m is not None]), F.lit(False))
    return dated | F.col("month").isNull() if None in months else dated


def append_quarantined(bad: DataFrame, path: str) -> None:
    """Add malformed lines to the table at ``path``, except those it already lists by file and line number."""
    key = ["file_name", "line_no"]
    if path_exists(bad.sparkSession, path):
        logged = bad.sparkSession.read.parquet(path).select(*key).join(bad.select(*key), key, "left_semi")
        bad = bad.join(logged, key, "left_anti")
    bad.write.mode("append").parquet(path)


def ingest_rating_files(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str,
                        processed_path: str) -> DataFrame:
    """Append the ratings of newly landed files to a table, quarantining bad lines.

    Files already listed in ``processed_path`` are skipped; new rows are
    anti-joined with what the table already holds before appending, so a
    rerun, or a restart after a crash between the append and the bookkeeping,
    adds nothing twice. The table is partitioned by the UTC month of ``ts``
    (months, not days: late rows reach years back, and day folders would
    scatter them into tiny files), so that check reads only the months the
    new rows fall in. Rows whose ``ts`` is outside the calendar have no month
    and a partition of their own. Returns the table as it stands afterwards.
    """
    if path_exists(spark, processed_path):
        done = spark.read.parquet(processed_path)
        lines = lines.join(done, "file_name", "left_anti")
    lines = spread(lines).persist()
    try:
        append_quarantined(quarantine_rating_lines(lines), quarantine_path)
        fresh = distinct_new_ratings(lines).withColumn("month", utc_month("ts")).persist()
        if path_exists(spark, table_path):
            held = (spark.read.schema(INGESTED_TABLE_SCHEMA).parquet(table_path)
                    .where(in_months_of(fresh)).select(*RATING_COLUMNS))
            seen = held.join(fresh.select(*RATING_COLUMNS), RATING_COLUMNS, "left_semi")
            to_add = fresh.join(seen, RATING_COLUMNS, "left_anti")
        else:
            to_add = fresh
        to_add.write.mode("append").partitionBy("month").parquet(table_path)
        fresh.unpersist()
        lines.select("file_name").distinct().write.mode("append").parquet(processed_path)
    finally:
        lines.unpersist()
    return spark.read.schema(INGESTED_TABLE_SCHEMA).parquet(table_path).select(*RATING_COLUMNS)


INGESTED_TABLE_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, month date"


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user, movie): greatest ts, then greatest rating. Both steps are hash aggregates, so no history is sorted."""
    return latest_rating_per_pair(rows).select("user_id", "movie_id", "rating", "ts")


def merge_ratings_upsert(history: DataFrame, lines: DataFrame) -> DataFrame:
    """History and newly landed ratings merged so each (user, movie) keeps its latest rating."""
    new_rows = well_formed_ratings(lines).select(*RATING_COLUMNS)
    return latest_per_pair(history.select(*RATING_COLUMNS).unionByName(new_rows))


def apply_catalog_updates(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """The catalog after applying update lines: the greatest (file_name, line_no) line wins for an id;
    ids without lines keep the greatest (title, genres) of their catalog rows."""
    updates = parse_catalog_lines(lines).where(F.col("reason").isNull())
    return apply_parsed_catalog_updates(movies, updates)


def apply_parsed_catalog_updates(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """As :func:`apply_catalog_updates`, for updates already parsed into
    ``(movie_id, title, genres, file_name, line_no)``."""
    latest = (updates.groupBy("movie_id")
              .agg(F.max(F.struct("file_name", "line_no", "title", "genres")).alias("u"))
              .select("movie_id", F.col("u.title").alias("title"), F.col("u.genres").alias("genres")))
    base = (movies.groupBy("movie_id").agg(F.max(F.struct("title", "genres")).alias("b"))
            .select("movie_id", F.col("b.title").alias("title"), F.col("b.genres").alias("genres")))
    return latest.unionByName(base.join(latest.select("movie_id"), "movie_id", "left_anti"))


def catalog_change_history(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every change of a movie's title or genres by the update lines, with the version it replaced.

    Lines apply by file name, then line number, to the greatest (title, genres)
    of the movie's catalog rows. Malformed lines and lines that repeat the
    version in force give no row. All lines are put in one order over many
    tasks, so a movie with very many updates does not fill one.
    """
    updates = parse_catalog_lines(lines).where(F.col("reason").isNull()).select("movie_id", "file_name", "line_no", "title", "genres")
    base = dedupe_catalog(movies).join(updates.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "title", "genres")
    versions = numbered(updates.unionByName(base), ["movie_id", "file_name", "line_no", "title", "genres"])
    before = versions.select((F.col("number") + 1).alias("number"), F.col("movie_id").alias("previous_id"),
                             F.col("title").alias("previous_title"), F.col("genres").alias("previous_genres"))
    known = F.col("previous_id").eqNullSafe(F.col("movie_id"))
    changes = versions.join(before, "number", "left").where(F.col("file_name").isNotNull()).select(
        *versions.columns, *[F.when(known, F.col(c)).alias(c) for c in ("previous_title", "previous_genres")])
    changes = changes.where(~(F.col("title").eqNullSafe(F.col("previous_title")) & F.col("genres").eqNullSafe(F.col("previous_genres"))))
    changes = numbered(changes.drop("number"), ["movie_id", "file_name", "line_no", "title", "genres"])
    first = changes.groupBy("movie_id").agg(F.min("number").alias("first"))
    return changes.join(first, "movie_id").select(
        "movie_id", (F.col("number") - F.col("first") + 1).cast("int").alias("change_no"), "file_name", "line_no",
        "title", "genres", "previous_title", "previous_genres")


_WELL_FORMED_SQL = r"""(
  SELECT file_name, line_no, line, p,
         CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id,
         CAST(p[3] AS DOUBLE) AS rating, CAST(p[4] AS BIGINT) AS ts
  FROM (SELECT *, string_split(line, '::') AS p FROM rating_lines)
  WHERE len(p) >= 4
    AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)"""

INGEST_RATING_FILES_SQL = f"SELECT DISTINCT user_id, movie_id, rating, ts FROM {_WELL_FORMED_SQL}"

QUARANTINE_KEYS_SQL = f"""
SELECT file_name, line_no, line FROM rating_lines
EXCEPT ALL SELECT file_name, line_no, line FROM {_WELL_FORMED_SQL}"""

LATE_RATING_LINES_SQL = f"""
SELECT file_name, line_no, user_id, movie_id, ts,
       CAST(CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)
            - (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS lag_days
FROM {_WELL_FORMED_SQL}
WHERE ts < (epoch(CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)) - 86400)"""

REDELIVERED_RATING_FILES_SQL = """
WITH content AS (SELECT file_name, list(line ORDER BY line_no) AS body, count(*) AS n_lines
                 FROM rating_lines GROUP BY file_name)
SELECT c.file_name, min(o.file_name) AS original, any_value(c.n_lines) AS n_lines
FROM content c JOIN content o ON o.body = c.body AND o.file_name < c.file_name
GROUP BY c.file_name"""

MERGE_RATINGS_UPSERT_SQL = f"""
WITH pool AS (SELECT user_id, movie_id, rating, ts FROM movie_ratings
              UNION ALL SELECT user_id, movie_id, rating, ts FROM {_WELL_FORMED_SQL})
SELECT user_id, movie_id, max_by(rating, (ts, rating)) AS rating, max(ts) AS ts FROM pool GROUP BY 1, 2"""

_CATALOG_WELL_FORMED_SQL = """(
  SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS movie_id, p[2] AS title, p[3] AS genres
  FROM (SELECT *, string_split(line, '::') AS p FROM catalog_lines)
  WHERE len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL
    AND p[3] <> '')"""

CATALOG_AFTER_UPDATES_SQL = f"""
WITH upd AS (SELECT movie_id, max_by(title, (file_name, line_no)) AS title,
                    max_by(genres, (file_name, line_no)) AS genres
             FROM {_CATALOG_WELL_FORMED_SQL} GROUP BY movie_id),
base AS (SELECT movie_id, max_by(title, (title, genres)) AS title, max_by(genres, (title, genres)) AS genres
         FROM movies GROUP BY movie_id)
SELECT * FROM upd UNION ALL SELECT * FROM base WHERE movie_id NOT IN (SELECT movie_id FROM upd)"""


CATALOG_CHANGE_HISTORY_SQL = f"""
WITH lines AS (SELECT movie_id, file_name, line_no, title, genres FROM {_CATALOG_WELL_FORMED_SQL}),
versions AS (
  SELECT * FROM lines UNION ALL
  SELECT movie_id, NULL, NULL, max_by(title, (title, genres)), max_by(genres, (title, genres))
  FROM movies WHERE movie_id IN (SELECT movie_id FROM lines) GROUP BY movie_id),
paired AS (
  SELECT *, lag(title) OVER o AS previous_title, lag(genres) OVER o AS previous_genres
  FROM versions WINDOW o AS (PARTITION BY movie_id ORDER BY file_name NULLS FIRST, line_no, title, genres))
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY file_name, line_no, title, genres) AS INTEGER) AS change_no,
       file_name, line_no, title, genres, previous_title, previous_genres
FROM paired WHERE file_name IS NOT NULL AND (title, genres) IS DISTINCT FROM (previous_title, previous_genres)"""
