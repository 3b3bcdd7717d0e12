"""Reading landed text files and checking paths on the cluster's file system.

Paths go through Hadoop's FileSystem API of the running session, so they
may name any file system the cluster can reach (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def ensure_absent(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail when ``path`` exists, unless ``overwrite`` is set (the writer then replaces it)."""
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; pass overwrite=True to replace it")


def read_text_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of the text files under ``path`` as ``(file_name, line)``.

    Lines end at a line feed only; a carriage return stays part of its line.
    Big files are split across tasks. UTF-16 and UTF-32 files, where a line feed
    is more than one byte, are read whole instead; their rows also carry ``line_no``.
    """
    name = encoding.upper().replace("-", "")
    if not name.startswith(("UTF16", "UTF32")):
        raw = spark.read.option("lineSep", "\n").text(path)
        line = F.col("value") if name == "UTF8" else F.decode(F.col("value").cast("binary"), encoding)
        return raw.select(F.col("_metadata.file_path").alias("file_name"), line.alias("line"))
    raw = spark.read.format("binaryFile").load(path)
    text = F.decode(F.col("content"), encoding)
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), r"\n", -1)
    return (raw.select(F.col("path").alias("file_name"), F.posexplode(lines).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Typed ratings ``(user_id, movie_id, rating, ts)`` from ``user::movie::rating::ts`` text files.

    Strict: any malformed line fails the job and names the line.
    """
    from cinefactor.operators.ingest import read_ratings_strict
    return read_ratings_strict(read_text_lines(spark, path), sep)


def read_movies(spark: SparkSession, path: str, sep: str = "::", encoding: str = "UTF-8") -> DataFrame:
    """The catalog ``(movie_id, title, genres)`` from ``id::title::genres`` text files, one row per id.

    Strict: any malformed line fails the job and names the line. An id given
    twice keeps its greatest (title, genres).
    """
    from cinefactor.operators.ingest import read_movies_strict
    return read_movies_strict(read_text_lines(spark, path, encoding), sep)
