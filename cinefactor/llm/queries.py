"""The operators applied to a folder of tables: ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefactor.llm import boilerplate, bpe, chosen_path, contamination, infill, jaccard, licenses, pii, quality, secrets, vector_search, warc


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def word_vocabulary() -> str:
    """Path of the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text, per document."""
    return bpe.encode_and_decode(_table(spark, base_dir, "documents"), word_vocabulary())


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt without the quarter of documents that is held out."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, base_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.train_quality_model(documents, labels)
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return contamination.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(_table(spark, base_dir, "documents"), k=3, percent=90)


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return boilerplate.drop_boilerplate(_table(spark, base_dir, "documents"), host_col="source")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return vector_search.top_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(pii.spans_as_text(F.col("base")), 256).alias("base_sha256"),
                        pii.spans_as_text(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in documents."""
    return licenses.find_licenses(_table(spark, base_dir, "documents"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings in documents that are probably credentials."""
    return secrets.find_secrets(_table(spark, base_dir, "documents"), path_col="source")


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back: size, digest and kind of each record."""
    archive = warc.write_pages(_table(spark, base_dir, "pages"))
    return warc.read_pages(spark, archive)


def infilling_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut for infilling: form, lengths, and digests of the example and of the text rebuilt from it."""
    made = infill.fill_in_middle(_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_without_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one of each group to keep."""
    return chosen_path.near_duplicates(_table(spark, base_dir, "documents"), k=3, percent=85)
