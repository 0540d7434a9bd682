"""Spelling forms against a comparison of all pairs; all words are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from paystrata.llm import spelling


def all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    """Form, root, n, near words and the form's n of every word, from comparing each word with each other."""

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    found = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {w: min(own, key=lambda o: (-counts[o], o), default=None) for w, own in found.items()}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(found[w]), counts[form[w]] if form[w] else None)
    return out


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    words: list[str] = []
    for k in range(120):
        word = "".join(rng.choice(list("etaoinéßz"), rng.integers(6, 10)))
        for step in range(4):  # a chain of ever rarer misspellings
            words += [word] * int(5 * 6 ** (3 - step) * rng.integers(1, 3))
            at = rng.integers(len(word))
            word = [word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "x" + word[at + 1 :]][rng.integers(3)]
    words += ["banana"] * 5 + ["bananas"] * 25 + ["bandana"] * 25 + ["short"] * 99 + ["seldom"] * 4
    counts = {w: n for w, n in Counter(words).items() if n >= 5 and len(w) >= 6}
    rows = spark.createDataFrame([(w, "n", "s") for w in words] + [(None, "n", "s")] * 9, "word string, form string, shard string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(rows.repartition(4)).collect()}
    assert got == all_pairs(counts)
    assert got["banana"][0] == "bananas" and any(form and form != root for form, root, *_ in got.values())


def test_words_of_texts(spark):
    rows = [(1, "Don't STOP, Éa", "x"), (1, "Don't STOP, Éa", "x"), (2, None, "x"), (3, "", "x"), (4, "12 _ 日本", "x"), (5, "long" * 9000, "x")]
    found = spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert sorted(map(tuple, found.collect())) == sorted([(1, w) for w in ("don", "t", "stop", "Éa")] * 2 + [(5, "long" * 9000)])


def test_empty_table(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
