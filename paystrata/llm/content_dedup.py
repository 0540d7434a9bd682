"""Exact deduplication by sorting the documents on their content.

Sampled splitters deal the normalised texts out in ranges, each range is sorted
outside memory, and equal texts end up next to each other, where whole texts are
compared with their neighbours. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_bytes: int | None = None) -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text is empty.
    The row with the largest id of a group stays. Texts are ordered by their first
    characters, length and content, so copies stand side by side and are compared
    as a whole. Only texts whose copies exceed ``range_bytes`` together (by default an
    even share of the table, at most 64 MB) are dealt to several ranges; one row of
    each then meets the others and is compared as a whole too. Rows without an id
    are left out; of repeated ids that stay, every row is marked as kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest, size = F.xxhash64(lower_ascii(text)), F.octet_length(text)
    known = docs.where(F.col(id_col).isNotNull())
    copies = cut_lineage(known.groupBy(digest.alias("digest")).agg(F.sum(size + 64).alias("bytes")), "copies")
    if range_bytes is None:
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        range_bytes = min(64 << 20, max(1, (copies.agg(F.sum("bytes")).first()[0] or 0) // tasks))
    # Each of these texts fills a range or more, so there are no more of them than ranges.
    copied = copies.select("digest", F.ceil(F.col("bytes") / range_bytes).alias("ranges")).where("ranges > 1")
    rows = known.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        lower_ascii(F.left(text, F.lit(16))).alias("head"),
        size.alias("size"),
        digest.alias("digest"),
    )
    rows = rows.join(F.broadcast(copied), "digest", "left").withColumn("split", F.col("ranges").isNotNull())
    rows = rows.withColumn("range", F.when(F.col("split"), F.pmod(F.xxhash64("doc_id"), "ranges")).otherwise(0)).drop("ranges")
    # Sampling the splitters reads the rows once more, so the text is normalised behind the exchange.
    rows = rows.repartitionByRange("head", "size", "digest", "range").withColumn("text", lower_ascii(F.col("text")))
    same = Window.partitionBy("head", "size", "digest", "range", "text")
    first = F.row_number().over(same.orderBy("doc_id")) == 1
    runs = rows.select(
        "doc_id",
        "range",
        "split",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count("*").over(same).alias("group_size"),
        F.when(F.col("split") & first, F.col("text")).alias("text"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
    )
    runs = cut_lineage(runs, "equal-runs")

    of_text = Window.partitionBy("text")
    run = ["text_sha256", "range", "keep_id"]
    joined = runs.where("text IS NOT NULL").select(
        *run, F.max("keep_id").over(of_text).alias("last"), F.sum("group_size").over(of_text).alias("total")
    )
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    spread = runs.where("split").join(joined, run).select("doc_id", F.col("last").alias("keep_id"), F.col("total").alias("group_size"), "text_sha256")
    found = runs.where("NOT split").select(columns).unionByName(spread)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
