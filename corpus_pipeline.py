"""Prepares a corpus for training: documents in, packed token sequences out.

Each stage gets what the one before kept, written to shared storage and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, jobs, ngram_join, packing, quality, secret_scan, suffix_dedup
from reviewlens.session import work_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the folder's labels and the documents given."""
    labels = jobs.read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where(~jobs.held_out()))
    return quality.accepted(docs, model).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without an id stay."""
    groups = ngram_join.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing is left go."""
    found = suffix_dedup.remove_repeats(docs, carry=("lang", "source"))
    text = F.expr("try_validate_utf8(kept)")
    rest = F.coalesce(text, F.regexp_replace(F.expr("make_valid_utf8(kept)"), "\N{REPLACEMENT CHARACTER}", ""))
    return (found.withColumn("text", rest).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document, with its place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, bpe.default_vocabulary(), with_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.read(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
