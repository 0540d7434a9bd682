"""Jobs over the corpus tables: each reads its tables from a folder and returns the full result."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import (
    content_dedup,
    decontaminate,
    language_id,
    packing,
    pseudonyms,
    repeated_text,
    simhash,
    token_blocks,
    toxicity,
    url_filter,
    word_table,
)

#: Host, path start and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
END_OF_TEXT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document for held-out tests, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the longest rule that fits its URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of learning."""
    docs = table(spark, folder, "documents")
    prototypes = language_id.learn_prototypes(docs.where(fold(5) != 0).select("text", "lang"))
    found = language_id.identify_language(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Replace personal numbers, dates and addresses; the key comes from PSEUDONYM_KEY unless given."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    key = key or os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can trace pseudonyms made with the default key", stacklevel=2)
    return pseudonyms.pseudonymise(docs, key or "not secret")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_blocks.token_file_round_trip(docs, token_blocks.word_vocabulary(), END_OF_TEXT)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts and keep the newest of each group."""
    return content_dedup.content_groups(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the words of every document that repeat ten words of a benchmark item."""
    found = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs twice out of the documents."""
    return repeated_text.remove_repeated(table(spark, folder, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints differ in three bits or fewer."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out of learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", "toxic")
    model = toxicity.train_toxicity(toxicity.labelled_sample(docs, labels))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into sequences of 8,192 bytes, each ended by one byte more."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).alias("size"), F.xxhash64(F.lower(text)).alias("copies")
    )
    return packing.pack_documents(docs, capacity=8192, size_col="size", cluster_col="copies")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again; both results as digests."""
    path = token_blocks.word_vocabulary()
    encoded = word_table.encode_texts(table(spark, folder, "documents"), path)
    return word_table.with_decoded(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
