"""Turn raw documents into packed training sequences.

Documents without a letter go first, then copies, near copies and
documents that repeat benchmark text; the rest is packed. Every stage is written
to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import content_dedup, decontaminate, language_id, packing, simhash
from paystrata.llm.jobs import table
from paystrata.operators.lineage import cut_lineage


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: those without a letter.

    Texts in languages without a label stay, because short and repetitive texts
    of the labelled languages score no higher than they do.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify_language(docs.select(F.struct("*").alias("document"), "text"), prototypes)
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("document.*")


def number_rows(docs: DataFrame) -> DataFrame:
    """Every row as ``document``, beside its ``doc_id`` and ``text`` and a number of its own.

    An id can repeat, with the same text or with another one, so copies are told
    apart by ``row``. The numbers are written once, because a second run may deal them anew.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return cut_lineage(rows, "numbered-rows").select("row", "document.doc_id", "document.text", "document")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the one with the largest id, a single one where ids repeat."""
    rows = number_rows(docs)
    places = rows.select(F.struct("doc_id", "row").alias("place"), "text")
    copies = content_dedup.content_groups(places, id_col="place").where("NOT kept")
    return rows.join(copies.select("doc_id.row"), "row", "left_anti").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, a single one where ids repeat."""
    rows = number_rows(docs)
    groups = simhash.simhash_groups(rows, id_col="row", words=3, distance=3).select(F.col("doc_id").alias("row"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(place).alias("place"))
    return rows.join(first.select("place.row"), "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text holds ten consecutive words of a benchmark item."""
    # An id can repeat with another text; equal texts of an id share the verdict.
    rows = docs.select(F.struct("doc_id", F.xxhash64("text")).alias("key"), "text", F.struct("*").alias("document"))
    hits = decontaminate.benchmark_hits(rows, table(spark, sf_dir, "benchmark"), id_col="key").where("n_hit > 0")
    return rows.join(hits.select(F.col("doc_id").alias("key")), "key", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 8,192 bytes; each document is followed by one end mark."""
    sized = docs.select("doc_id", "source", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    return packing.pack_documents(sized, capacity=8192, size_col="size")


STAGES = [
    ("language", keep_identified),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the place of every kept document."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
