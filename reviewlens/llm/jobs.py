"""Jobs that apply the training-data operators to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (bpe, embedding_dedup, hamming_search, ngram_join, packing, page_text, quality,
                            secret_scan, suffix_dedup)

FOLDS = 5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to."""
    vocabulary = bpe.default_vocabulary()
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, folder, "documents"), bpe.default_vocabulary()))


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a row belongs to the fifth that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def learnt_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a folder: word vectors from all documents, labels from four fifths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and the decision that follows from it."""
    scored = quality.score(read(spark, folder, "documents"), learnt_quality(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page and its length."""
    found = page_text.main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    found = suffix_dedup.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to: three-word shingles, 90 of 100 in common."""
    return ngram_join.near_duplicates(read(spark, folder, "documents"), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    return hamming_search.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of a label with a cosine of 0.93 or more, and the groups they form."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))
