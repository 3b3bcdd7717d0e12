"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.storage import stored


def boilerplate_lines(pages: DataFrame, host_col: str, text_col: str = "text", max_ratio: float = 0.05, min_pages: int = 3) -> DataFrame:
    """``site, lines``: per site, the hashes of lines on more than ``max_ratio`` of its pages, and on ``min_pages`` at least.

    Pages of a site with equal texts count as one: copies say nothing about how
    many different pages share a line. A line counts once a page. Only hashes
    are shuffled, keyed by site and text, then by site and line, so neither a
    site nor a text with a third of all pages falls to one task. The result
    has at most (lines per page) / ``max_ratio`` hashes a site.
    """
    hashes = F.array_distinct(F.transform(
        F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(line)))
    pages = pages.where(F.col(host_col).isNotNull() & F.col(text_col).isNotNull())
    pages = pages.select(F.col(host_col).alias("site"), F.xxhash64(text_col).alias("page"), hashes.alias("hashes"))
    pages = pages.groupBy("site", "page").agg(F.first("hashes").alias("hashes"))
    counts = pages.select("site", F.explode("hashes").alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages"))
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    common = counts.where(F.col("pages") >= min_pages).join(totals, "site").where(F.col("pages") > max_ratio * F.col("total"))
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_ratio: float = 0.05,
                     min_pages: int = 3) -> DataFrame:
    """Drop the lines that too large a share of a site's pages contain.

    Returns every row and column, the text without its boilerplate lines, and a
    new column ``lines_dropped bigint`` (replacing one of that name). Lines end
    at a line feed; blank lines are never boilerplate. Null texts stay null.
    Rows without a host belong to no site and keep their text. Copies of a text
    count as one page of their site and lose the same lines.
    """
    columns = [c for c in pages.columns if c != "lines_dropped"]
    found = stored(boilerplate_lines(pages, host_col, text_col, max_ratio, min_pages), "boilerplate-lines")
    rows = pages.select(F.struct(*columns).alias("page"), F.col(host_col).alias("site")).join(found, "site", "left")
    old = F.split(F.col("page")[text_col], "\n")
    kept = F.filter(old, lambda line: ~F.array_contains("lines", F.xxhash64(line)))
    rows = rows.select("page", F.when(F.col("lines").isNotNull(), kept).alias("kept"), F.size(old).alias("before"))
    text = F.when(F.col("kept").isNull(), F.col("page")[text_col]).otherwise(F.array_join("kept", "\n"))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.col("before") - F.size("kept"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("page")[c].alias(c) for c in columns],
                       dropped.cast("bigint").alias("lines_dropped"))
