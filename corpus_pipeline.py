"""A corpus pipeline: from raw documents to token ids for training.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before it kept, and all but the last return them with the same columns.
``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefactor.llm import boilerplate, bpe, contamination, jaccard, quality, queries
from cinefactor.llm.bitmap import drop_matching
from cinefactor.llm.storage import stored

MIN_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as learnt from the ``labels`` table."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.train_quality_model(docs, labels)
    scored = quality.score_quality(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.where(F.col("score") >= MIN_QUALITY).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many documents; ``n_chars`` follows the text."""
    cleaned = boilerplate.drop_boilerplate(docs, host_col="source")
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so a repeated id costs no text that stands
    nowhere else. Of rows that are equal in both, one is kept; of different
    texts of a group under its smallest id, the one with the smallest hash.
    Rows without an id stay.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    row = F.struct("doc_id", text_hash.alias("text_hash"))
    named = docs.where("doc_id is not null").select(row.alias("row"), "text")
    groups = jaccard.near_duplicates(named, k=5, percent=80, id_col="row")
    rows = groups.groupBy("row").agg(F.count("*").alias("copies"), F.min("component_id").alias("first"))
    rows = stored(rows.where("copies > 1 or first != row").select(
        F.xxhash64("row.doc_id", "row.text_hash").alias("row_hash"), (F.col("first") == F.col("row")).alias("stays")), "duplicates")
    row_hash = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", text_hash))
    kept = drop_matching(docs, row_hash, rows, "row_hash")
    again = rows.where("stays")
    if not again.isEmpty():
        copies = docs.withColumn("row_hash", row_hash).join(again, "row_hash", "left_semi").dropDuplicates(["row_hash"])
        kept = kept.unionByName(copies.select(*docs.columns))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the ``benchmark`` table."""
    key = F.xxhash64("text")
    found = contamination.find_passages(docs.select(key.alias("text_key"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                                        id_col="text_key")
    leaks = stored(found.select("text_key").distinct(), "leaks")
    return drop_matching(docs, key, leaks, "text_key")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left, with digests of the ids and of the text decoded from them."""
    return bpe.encode_and_decode(docs, queries.word_vocabulary(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
