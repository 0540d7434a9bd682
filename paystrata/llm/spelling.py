"""Spelling variants: link rare words to frequent ones that differ by one letter.

A word is described by how often it uses each letter group. One inserted, deleted
or replaced letter makes at most one count larger and one smaller, so words are
kept in a trie over these counts, and a search through it may spend a surplus of
one and a deficit of one. Words in the leaves it reaches are compared letter by
letter.

The first counts also say which task holds a word, and which other tasks can hold
words near it, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage

#: Letters that are counted together; all others share the groups at the end by code point.
LETTER_GROUPS = ("e", "n", "t", "i", "a", "r", "o", "h", "u", "s", "c", "l", "d", "gp", "bv", "mk", "fwj", "zyxq")
OTHER_GROUPS = 4
#: So many of the first groups choose the task.
SHARD_GROUPS = 5

_GROUP_OF = {letter: k for k, letters in enumerate(LETTER_GROUPS) for letter in letters}


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other letter as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_words(docs: DataFrame, text_col: str = "text", letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """``docs`` with one row for every run of letters in the text, as ``word``, with A to Z in lower case.

    Null and empty texts have no words. The text itself is dropped.
    """
    others = [c for c in docs.columns if c not in (text_col, "word")]
    runs = docs.select(*others, F.explode(F.regexp_extract_all(text_col, F.lit(letters), F.lit(0))).alias("word"))
    return runs.withColumn("word", lower_ascii(F.col("word")))


def letter_counts(word: str) -> tuple[int, ...]:
    counts = [0] * (len(LETTER_GROUPS) + OTHER_GROUPS)
    for letter in word:
        counts[_GROUP_OF.get(letter, len(LETTER_GROUPS) + ord(letter) % OTHER_GROUPS)] += 1
    return tuple(counts)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def shards_in_reach(counts: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """From the own shard upwards: each that can hold near words, with the surplus and deficit left to spend there.

    Every pair of shards is met from its smaller side only.
    """
    own = counts[:SHARD_GROUPS]
    yield own, 1, 1
    for k in range(SHARD_GROUPS):
        more = (*own[:k], own[k] + 1, *own[k + 1 :])
        yield more, 0, 1
        for other in range(k + 1, SHARD_GROUPS):
            if own[other]:
                yield (*more[:other], own[other] - 1, *more[other + 1 :]), 0, 0


class CountTrie:
    """Words under their successive letter-group counts."""

    def __init__(self, words: dict[str, tuple[int, ...]]):
        self.root: dict = {}
        for word, counts in words.items():
            node = self.root
            for count in counts[:-1]:
                node = node.setdefault(count, {})
            node.setdefault(counts[-1], []).append(word)

    def within(self, counts: tuple[int, ...], surplus: int, deficit: int) -> list[str]:
        """Words with at most ``surplus`` letters more and ``deficit`` fewer, summed over the groups."""
        found: list[str] = []

        def search(node, at: int, surplus: int, deficit: int) -> None:
            if at == len(counts):
                found.extend(node)
                return
            count = counts[at]
            if count in node:
                search(node[count], at + 1, surplus, deficit)
            if surplus and count + 1 in node:
                search(node[count + 1], at + 1, surplus - 1, deficit)
            if deficit and count - 1 in node:
                search(node[count - 1], at + 1, surplus, deficit - 1)

        search(self.root, 0, surplus, deficit)
        return found


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word in its own shard, and as a visitor in the others that can hold near words."""
    for batch in batches:
        rows = [
            ("".join(map(chr, (48 + c for c in shard))), word, n, surplus, deficit, surplus + deficit == 2)
            for word, n in zip(batch["word"], batch["n"])
            for shard, surplus, deficit in shards_in_reach(letter_counts(word))
        ]
        yield pd.DataFrame(rows, columns=["shard", "word", "n", "surplus", "deficit", "home"])


def _near_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a shard and each visitor: how many near words it met here, and the most frequent one."""
    n_of = dict(zip(rows["word"], rows["n"].tolist()))
    rest = {word: letter_counts(word)[SHARD_GROUPS:] for word in rows["word"]}
    trie = CountTrie({word: rest[word] for word in rows["word"][rows["home"]]})
    alike = defaultdict(list)
    for word, surplus, deficit, home in zip(rows["word"], rows["surplus"].tolist(), rows["deficit"].tolist(), rows["home"].tolist()):
        alike[rest[word], surplus, deficit, home].append(word)
    number: dict[str, int] = defaultdict(int)
    best: dict[str, tuple[int, str]] = {}
    for (counts, surplus, deficit, home), words in alike.items():
        candidates = trie.within(counts, surplus, deficit)
        for word in words:
            for other in candidates:
                # Two words of the shard find each other twice and count once.
                if (not home or word < other) and one_edit_apart(word, other):
                    for a, b in ((word, other), (other, word)):
                        number[a] += 1
                        best[a] = min(best.get(a, (0, "")), (-n_of[b], b))
    return pd.DataFrame([(w, k, -best[w][0], best[w][1]) for w, k in number.items()], columns=["word", "n_near", "form_n", "form"])


def spelling_forms(words: DataFrame, word_col: str = "word", least_letters: int = 6, least_n: int = 5, times_as_frequent: int = 5) -> DataFrame:
    """Every distinct word with the more frequent spelling it probably stands for.

    ``words`` has a row for each occurrence. Words of at least ``least_letters``
    code points and ``least_n`` occurrences are compared; two are near if one
    inserted, deleted or replaced code point separates them. Returns ``word``,
    ``form`` (the most frequent near word, of equal ones the first in code-point
    order, if it is ``times_as_frequent`` times as frequent; else null), ``root``
    (the last word reached by following forms), ``n``, ``n_near`` and ``form_n``.
    Null words do not count, other columns are not read, an empty table gives none.
    """
    word = F.col(word_col)
    counted = words.where(F.length(word) >= least_letters).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    known = cut_lineage(counted.where(F.col("n") >= least_n), "words")

    placed = known.mapInPandas(_place, "shard string, word string, n long, surplus int, deficit int, home boolean")
    near = placed.groupBy("shard").applyInPandas(_near_in_shard, "word string, n_near long, form_n long, form string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    found = known.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    chosen = F.col("form_n") >= times_as_frequent * F.col("n")
    found = found.select("word", "n", "n_near", *(F.when(chosen, F.col(c)).alias(c) for c in ("form", "form_n")))
    found = cut_lineage(found, "spelling-forms")

    # A form is several times as frequent as its word, which bounds the steps to a root; each round doubles them.
    most = known.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(max(most / least_n, 1), times_as_frequent) + 1e-9))
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
