"""Benchmark decontamination as a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document holds
a window only if it holds the window's rarest word, so that one word (the prefix
for exact containment) is the join key, and the words are ordered by how often
they occur in all documents. The key's place in the window and the document's
length bound where a match can lie, and the words around the key are compared
one by one. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm.content_dedup import lower_ascii
from paystrata.operators.lineage import cut_lineage

#: What separates words once A-Z are lower-cased: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``item_id`` and ``window`` (its words) for every run of ``size`` words; a shorter item is one window."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.expr(f"explode(sequence(1, greatest(1, size(words) - {size - 1})))")
    cut = words.select("item_id", "words", starts.alias("start"))
    return cut.select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct()


def _in(words: list[str]) -> str:
    """The words as a SQL list; a dash, which is no word, stands for none."""
    return "(" + ",".join(f"'{w}'" for w in words or ["-"]) + ")"


def _scan(rows: DataFrame, windows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """One block of windows against all documents.

    Returns the documents with the surroundings of every key word, and the
    occurrences: ``doc_id``, ``digest``, ``start``, ``n`` and ``item_id``.
    """
    windows = cut_lineage(windows, "benchmark-windows")
    vocabulary = [r[0] for r in windows.select(F.explode("window").alias("w")).distinct().orderBy("w").collect()]
    known = rows.select(F.explode(F.expr(f"filter(words, w -> w IN {_in(vocabulary)})")).alias("w"))
    counts = known.groupBy("w").agg(F.count("*").alias("count"))
    # One row for each word of the block, which block_words bounds; a join by word would gather common ones in a task.
    placed = windows.select("item_id", "window", F.posexplode("window").alias("at", "w")).join(F.broadcast(counts), "w")
    rank = F.row_number().over(Window.partitionBy("item_id", "window").orderBy("count", "w", "at"))
    first = placed.withColumn("rank", rank).where("rank = 1")
    keyed = cut_lineage(first.select("item_id", "window", "at", F.col("w").alias("key")), "window-keys")
    keys = [r[0] for r in keyed.select("key").distinct().orderBy("key").collect()]
    places = f"filter(transform(words, (w, i) -> if(w IN {_in(keys)}, i, -1)), i -> i >= 0)"
    around = (
        "transform(places, p -> struct(p AS place, words[p] AS key, "
        f"least(p, {size - 1}) AS before, slice(words, greatest(p - {size - 1}, 0) + 1, {2 * size - 1}) AS around))"
    )
    scanned = rows.withColumn("places", F.expr(places))
    scanned = scanned.select("doc_id", "digest", F.size("words").alias("n_words"), F.expr(around).alias("found"))
    scanned = cut_lineage(scanned, "key-words")
    met = scanned.select("doc_id", "digest", "n_words", F.explode("found").alias("f")).select("*", "f.*").join(keyed, "key")
    met = met.withColumn("n", F.size("window")).where("place >= at AND place - at + n <= n_words")
    met = met.where("slice(around, before - at + 1, n) = window")
    return scanned, met.select("doc_id", "digest", (F.col("place") - F.col("at")).alias("start"), "n", "item_id")


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    block_words: int = 200_000,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` for every row of ``docs``.

    ``n_hit`` counts the words that lie in an occurrence of any benchmark window,
    and ``items`` lists, as sorted strings, the ids of the items with occurring
    windows. Null texts have no words. Benchmarks of more than ``block_words``
    words are taken in several blocks, each against all documents, so the words
    named in a plan stay bounded. Items without an id still mark words; rows of
    ``docs`` with null or repeated ids are each judged by themselves.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), words_of(F.col(text_col)).alias("words")
    )
    total = items.select(F.sum(F.size(words_of(F.col(item_text_col))))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    windows = item_windows(items, item_id_col, item_text_col, window_words)
    scans = [
        _scan(rows, windows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), window_words)
        for block in range(blocks)
    ]
    documents = scans[0][0].select("doc_id", "digest", "n_words")
    hits = cut_lineage(functools.reduce(DataFrame.unionByName, [found for _, found in scans]), "benchmark-hits")
    words = hits.select("doc_id", "digest", F.explode(F.expr("sequence(start, start + n - 1)")).alias("word")).distinct()
    words = words.groupBy("doc_id", "digest").agg(F.count("*").alias("n_hit"))
    held = hits.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    for part in (words, held):
        part = part.withColumnsRenamed({"doc_id": "d", "digest": "g"})
        documents = documents.join(part, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("g")), "left").drop("d", "g")
    none = F.array().cast("array<string>")
    return documents.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )
