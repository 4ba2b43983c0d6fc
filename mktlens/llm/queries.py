"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mktlens.llm.contamination import find_leaks
from mktlens.llm.fill_in_middle import fill_in_middle, restored
from mktlens.llm.languages import identify_languages, train
from mktlens.llm.line_dedup import remove_repeated_lines
from mktlens.llm.near_duplicates import near_duplicates
from mktlens.llm.packing import pack
from mktlens.llm.quality import rate_documents
from mktlens.llm.repeated_passages import remove_repeated_passages
from mktlens.llm.secrets import find_secrets
from mktlens.llm.tokens import count_tokens, tokenizer_path
from mktlens.llm.vector_search import nearest


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; held_out marks the rest."""
    docs = _documents(spark, folder).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    return identify_languages(docs.select("doc_id", "held_out", "text"), *train(docs.where("NOT held_out")))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    return remove_repeated_passages(_documents(spark, folder), window=35, keep_text=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the verdict by its language's and source's limits."""
    return rate_documents(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return pack(_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose four-word shingles agree with another's by 80 % or more."""
    return near_duplicates(_documents(spark, folder), shingle=4, percent=80).drop("row_hash")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 1024."""
    return count_tokens(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier document holds."""
    return remove_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark table."""
    return find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("row_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text rebuilt from it."""
    made = fill_in_middle(_documents(spark, folder).select("doc_id", "text"))
    back = restored(F.col("example"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
