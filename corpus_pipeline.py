"""From raw documents to packed training sequences, one written table after another.

Each stage takes ``(spark, docs, root)``, where ``root`` also holds the tables ``labels`` and
``benchmark``, and returns the documents it keeps; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.decontaminate import find_leaks
from cardlife.llm.line_chunks import drop_repeated_lines
from cardlife.llm.near_copies import keep_one_of_each_group
from cardlife.llm.packing import pack, tokenize, vocabulary_path
from cardlife.llm.tables import read_table, store
from cardlife.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without line chunks that an earlier one has; ``n_chars``, if there, follows the text."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned.select(docs.columns)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any exact window of a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, root, "benchmark"), proximity=False)
    return docs.join(leaks.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their place in the training sequences."""
    return pack(tokenize(docs, vocabulary_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, root), f"stage-{number}")
    return docs
