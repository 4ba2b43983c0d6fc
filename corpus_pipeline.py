"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
each result as Parquet and reads it again for the next stage, so a lost executor
costs a stage no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mktlens.llm.contamination import drop_leaks
from mktlens.llm.line_dedup import remove_repeated_lines
from mktlens.llm.native import words
from mktlens.llm.near_duplicates import drop_near_duplicates
from mktlens.llm.packing import pack
from mktlens.llm.quality import FEWEST_WORDS, keep_good
from mktlens.llm.tokens import tokenizer_path
from mktlens.session import checkpoint_root, fresh_subdir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs of earlier ones; those left with too few words for the quality rules go.

    A near copy of an earlier document would otherwise stay as the few lines in which it differs.
    """
    left = remove_repeated_lines(docs).where((F.col("lines_removed") == 0) | (F.size(words(F.col("text"))) >= FEWEST_WORDS))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark table."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; results stay in a new folder beside the session's checkpoints.

    Null and empty texts fail the quality rules, and of repeated rows one stays.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = fresh_subdir(checkpoint_root(spark), "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
