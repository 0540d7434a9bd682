"""Encoding by distinct words against the tokenizer itself; all texts are made up for the tests."""

from __future__ import annotations

import pytest

from paystrata.llm import word_table
from paystrata.llm.token_blocks import word_vocabulary

TEXTS = [
    (1, "The end, the END... the end."), (2, None), (3, ""), (3, "same id, other text"), (None, "no id"), (5, "same id, other text"),
    (6, "<|endoftext|> Stays! <|ENDOFTEXT|> is split."), (7, "it's we'll O'Neil's 12.50 (a) b?!"), (8, "Ünï çödé É. é.  \x1c x\u0085y \t\n\x0b"),
    (9, "word " * 5000), (10, "x" * 3000), (11, "日本語、テスト。 🙂🙂!"), (12, "»a.« b,c;d"), (12, "»a.« b,c;d"),
]


@pytest.mark.parametrize("block_words", [3, 2_000_000])
def test_ids_and_decoded_text_equal_the_tokenizers(spark, block_words):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(word_vocabulary())
    docs = spark.createDataFrame([(k, t, "a", [1]) for k, t in TEXTS], "doc_id long, text string, words string, ids array<int>").repartition(3)
    encoded = word_table.encode_texts(docs, word_vocabulary(), block_words=block_words)
    got = [(r["doc_id"], r["ids"], r["decoded"]) for r in word_table.with_decoded(encoded, word_vocabulary()).collect()]
    ids = [plain.encode(t or "", add_special_tokens=False).ids for _, t in TEXTS]
    want = [(k, own, plain.decode(own, skip_special_tokens=False)) for (k, _), own in zip(TEXTS, ids)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_table.encode_texts(docs, word_vocabulary()).count() == 0
