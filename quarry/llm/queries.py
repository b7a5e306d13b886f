"""The corpus jobs over a data folder: each reads its whole tables and returns one result.

Results that would be large, such as texts and token ids, are reduced to digests, so that
two runs or two corpora can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encoding_digests
from quarry.llm.decontamination import contaminated
from quarry.llm.labelled import fold
from quarry.llm.licenses import license_notices
from quarry.llm.passages import without_repeats
from quarry.llm.quality import quality_scores
from quarry.llm.shards import interleaved_shards
from quarry.llm.simhash import simhash_groups
from quarry.llm.tables import written
from quarry.llm.toxicity import toxicity_scores
from quarry.llm.urls import url_verdicts
from quarry.llm.vectors import nearest_vectors, quantized

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th embedding, by inner product of components in 64ths."""
    vectors = quantized(table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the token ids and the decoded text of every document."""
    return encoding_digests(table(spark, data_dir, "documents"), vocabulary_file())


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once 13-word windows of earlier documents are removed."""
    return without_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three label folds; 0.7 and more counts as toxic."""
    held_out = fold("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    return toxicity_scores(table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four of five label folds; 0.3 and more is good enough."""
    held_out = fold("doc_id", 5) == 0
    labels = table(spark, data_dir, "labels").where(~held_out)
    return quality_scores(table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the group of near duplicates that each is in."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle=4, radius=4)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording in every document."""
    return license_notices(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the URL rules and the verdicts of its other addresses."""
    return url_verdicts(table(spark, data_dir, "pages"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, checksum and place of every document in 16 shards of equal mixture; ``law`` says that row counts are even."""
    text = F.col("text").cast("binary")
    documents = written(table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32")), "documents")
    return interleaved_shards(documents, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
