"""From raw documents to token ids: five stages, each working on what the one before kept.

``run(spark, data_dir)`` applies them to the documents table.  Each stage is a function of
(spark, documents, data_dir); its result is written as Parquet and read again for the next.
All stages but the last return the columns of documents.

Ids must be unique: stages keep or drop all rows of an id together, and of rows with one id
but different texts only one stays, no matter which.  Exact repeats of a row are harmless.
Documents without an id can't be told apart: no stage drops or changes them.  Documents with
null, empty or blank texts are near duplicates of each other, so the first of them stays.
Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encoded
from quarry.llm.decontamination import contaminated
from quarry.llm.passages import without_repeats
from quarry.llm.quality import quality_scores
from quarry.llm.queries import table, vocabulary_file
from quarry.llm.simhash import simhash_groups
from quarry.llm.tables import written

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality_scores(documents, table(spark, data_dir, "labels"))
    rejected = scores.where(F.col("score") < LEAST_QUALITY).select("doc_id").distinct()
    return documents.join(written(rejected, "rejected"), "doc_id", "left_anti")


def distinct_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    groups = simhash_groups(documents.select("doc_id", "text"), shingle=4, radius=4)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.where("doc_id is not null").join(written(copies, "copies"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null"))


def fresh_text(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents of which nothing is left go.

    Documents that lose nothing keep their text as it is; n_chars follows the text.
    """
    cleaned = without_repeats(documents).where("n_removed = 0 or kept <> ''")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    other = {name: F.col(f"others.`{name}`") for name in documents.columns if name not in ("doc_id", "text")}
    if "n_chars" in other:
        other["n_chars"] = F.when(F.col("n_removed") == 0, other["n_chars"]).otherwise(F.length("kept"))
    columns = {"doc_id": F.col("doc_id"), "text": text} | other
    return cleaned.select(*[columns[name].alias(name) for name in documents.columns])


def clean_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = contaminated(documents, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return documents.join(written(leaks, "leaks"), "doc_id", "left_anti")


def token_ids(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids as little-endian 32-bit integers, and the text they decode to."""
    return encoded(documents, vocabulary_file()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("substring dedup", fresh_text),
    ("benchmark decontamination", clean_documents),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    documents = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, data_dir), name.replace(" ", "-").lower())
    return documents
