"""Corpus operators against brute force on small rows; all texts and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paystrata.llm import (
    content_dedup,
    decontaminate,
    files,
    language_id,
    packing,
    pseudonyms,
    repeated_text,
    simhash,
    token_blocks,
    toxicity,
    url_filter,
)
from paystrata.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component string, size string"
SYLLABLES = {"en": "the and ing ion ent her for tha nth was".split(), "fr": "eau oui ment que les une dans eux oir".split()}


def words(seed: int, n: int, lang: str = "en") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


def corpus() -> list[tuple]:
    """Plain, copied, nested, repetitive, very long, empty and null texts, with extra columns whose names clash."""
    shared = words(1, 60)
    texts = [words(k, 30 + 7 * k, "fr" if k % 3 == 0 else "en") for k in range(2, 24)]
    texts += [texts[3], texts[3].upper(), texts[4] + " tail", "start " + texts[5]]
    texts += [f"{words(50, 9)} {shared} {words(51, 12)}", f"{words(52, 20)} {shared}", "ha " * 400, "é" * 300]
    texts += ["", None, None, "   \n", "?!", "a", words(60, 4000), "x" * 199, "<|endoftext|> THE end's.", "Ünï çödé, 12.5 \x1c!?"]
    return [(k, t, None if k % 5 == 0 else ("fr" if k % 3 == 1 else "en"), None if k % 4 == 0 else "s", None, "s", "c", "z") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


TEXTS = {row[0]: row[1] or "" for row in corpus()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.net", "", "allow")]
    cases = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/EN/": ("a.example.net", "/EN/", "net/", "block"),
        "http://b.net/en/": ("b.net", "/en/", "b.net", "allow"),
        "http://xb.net/en/": ("xb.net", "/en/", "net/", "block"),
        "http://knet/": ("knet", "/", None, "allow"),
        "http://x.net?a=/": ("x.net", "", None, "allow"),
        "x.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, "old") for k in [*cases, None]], "url string, rule string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(cases) + 1
    for row in found:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[row["url"]]


def test_language_profiles(docs, empty):
    prototypes = language_id.learn_prototypes(docs)
    assert set(prototypes) == {"en", "fr"}
    found = {r["doc_id"]: r for r in language_id.identify_language(docs, prototypes).collect()}
    assert len(found) == len(TEXTS)
    for doc_id, text in TEXTS.items():
        assert (found[doc_id]["lang_pred"] == "und") == (not any(c.isalpha() for c in text))
        assert 0 <= found[doc_id]["score"] <= 1
    assert language_id.identify_language(empty, language_id.learn_prototypes(empty)).count() == 0


def test_language_accuracy_on_held_out_texts(spark):
    rows = [(k, words(k, 60, lang), lang) for k, lang in enumerate(["en", "fr"] * 60)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.learn_prototypes(data.where("doc_id < 60"))
    found = language_id.identify_language(data.where("doc_id >= 60"), prototypes)
    assert found.where("lang = lang_pred").count() >= 57


def test_pseudonyms_keep_formats_and_links(spark):
    text = (
        "Card 4111 1111 1111 1111 or 4111111111111111, no card 4111111111111112; call +1 (017) 555-7713, "
        "host 10.1.2.3, not 300.1.2.3, born 1984-02-29, not 1985-02-29; Jo.X@mail.example.com"
    )
    rows = [(1, text, "x"), (2, "again 4111111111111111 end", "x"), (3, None, "x"), (4, "", "x"), (5, "plain", "x")]
    data = spark.createDataFrame(rows, "doc_id long, text string, n_found string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(data, "key").collect()}
    new = found[1]["text"]
    shape = r"Card (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), no card 4111111111111112; call \+1 \((\d{3})\) \d{3}-\d{4}, "
    shape += r"host ([\d.]+), not 300.1.2.3, born (\d{4}-\d\d-\d\d), not 1985-02-29; (\S+)@mail.example.com"
    parts = re.fullmatch(shape, new)
    assert parts and parts[1].replace(" ", "") == parts[2] and found[2]["text"] == f"again {parts[2]} end"
    digits = [int(c) for c in reversed(parts[2])]
    assert sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits)) % 10 == 0
    assert all(int(x) <= 255 for x in parts[4].split(".")) and np.datetime64(parts[5])
    for old in ("4111111111111111", "017", "10.1.2.3", "1984-02-29", "Jo.X"):
        assert old not in new
    assert (found[3]["text"], found[4]["text"], found[5]["text"], found[5]["n_replaced"]) == (None, "", "plain", 0)


def permuted(value: int, high: int, low: int, key: str, kind: str) -> int:
    """The keyed permutation, step by step."""
    x, y = divmod(value, low)
    for turn in range(8):
        half = y if turn % 2 == 0 else x
        shift = int(hashlib.sha256(f"{key}|{kind}|{turn}|{half}".encode()).hexdigest()[:15], 16)
        x, y = ((x + shift) % high, y) if turn % 2 == 0 else (x, (y + shift) % low)
    return x * low + y


def test_pseudonyms_of_further_formats(spark):
    # Numbers from public format examples and made-up ones.
    found = {
        "+49 30 1234567": r"\+49 3\d \d{7}",
        "+49301234567": r"\+493\d{8}",
        "3782 822463 10005": r"\d{4} \d{6} \d{5}",
        "1984-02-29": r"\d{4}-\d\d-\d\d",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d",
        "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
        "2001:db8::8a2e:370:7334": r"[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}",
        "2001:0db8:0:0:0:8a2e:0370:7334": r"[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}",
    }
    clear = ["DE89 3704 0044 0532 0130 01", "std::vector", "10:30:15", "+12 34", "3782 822463 10006", "Nr. 12345"]
    rows = [(k, f"at {t}{'T10:00' if t[4:5] == '-' else ''}, end") for k, t in enumerate([*found, *clear])] * 2
    rows.append((99, "x " * 200_000 + "017-555-7713"))
    out = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len(out) == len(rows) and len({(r["doc_id"], r["text"]) for r in out}) == len(found) + len(clear) + 1
    texts = {r["doc_id"]: r["text"] for r in out}
    new = [re.fullmatch(r"at (.*?)(T10:00)?, end", texts[k])[1] for k in range(len(found) + len(clear))]
    for old, value, shape in zip(found, new, found.values()):
        assert re.fullmatch(shape, value) and value != old, (old, value)
    assert new[len(found) :] == clear
    assert new[0].replace(" ", "") == new[1] and new[6] == new[7]
    for value in new[4:6]:
        plain = value.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert new[1] == f"+493{permuted(1234567, 10**4, 10**4, 'key', 'phone4938'):08}"
    assert texts[99].endswith(re.sub(r"(...)(...)(....)", r"\1-\2-\3", f"{permuted(175557713, 10**5, 10**5, 'key', 'phone'):010}"))
    assert pseudonyms.pseudonymise(spark.createDataFrame([], "doc_id long, text string"), "key").count() == 0


def test_keyed_permutation_is_one_to_one(spark):
    value = pseudonyms.keyed_permutation(F.col("id"), F.lit(19), F.lit(23), "key", F.lit("kind"))
    assert sorted(r[0] for r in spark.range(19 * 23).select(value).collect()) == list(range(19 * 23))


def test_token_blocks_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 1023, 1024, 5000):
        for top in (1, 2, 49_000, 1 << 32):
            ids = rng.integers(0, top, n).astype(np.uint32)
            ids[: n // 50] = (1 << 32) - 1
            lengths = np.array([(5, n // 2), (9, n - n // 2)], token_blocks.DOCUMENT)
            back, documents = token_blocks.decode_file(token_blocks.encode_file(ids, lengths))
            assert (back == ids).all() and (documents == lengths).all()


def test_token_files_match_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    path = token_blocks.word_vocabulary()
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in token_blocks.token_file_round_trip(docs, path, 2).collect()}
    for doc_id, text in sorted(TEXTS.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        want = (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(found[doc_id]) == want
        start += len(ids)
    assert token_blocks.token_file_round_trip(empty, path, 2).count() == 0


def test_equal_texts(docs, empty):
    groups: dict[str, list[int]] = {}
    for doc_id, text in TEXTS.items():
        groups.setdefault(lower(text), []).append(doc_id)
    found = content_dedup.content_groups(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = lower(TEXTS[row["doc_id"]])
        own = groups[text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(row) == (row["doc_id"], max(own), len(own), row["doc_id"] == max(own), digest)
    assert content_dedup.content_groups(empty).count() == 0


@pytest.mark.parametrize("range_bytes", [300, 64 << 20, None])
def test_copies_are_grouped_however_many_ranges_hold_them(spark, range_bytes):
    # Made-up texts: copies in other case, a large group, equal beginnings and lengths, repeated rows and ids.
    texts = ["Same Text", "same text", "SAME TEXT É", "same text É", "same text é", None, "", "a" * 5000 + "b", "a" * 5000 + "c"]
    rows = [(k, texts[k % 9], "x") for k in range(90)] + [(1000 + k, "copied", "x") for k in range(300)] + [(7, "other", "x"), (7, "other", "x")]
    want = {}
    for k, text, _ in rows:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        want.setdefault(plain, []).append(k)
    want = sorted((k, max(own), len(own), k == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in want.items() for k in own)
    docs = spark.createDataFrame(rows + [(None, "copied", "x")], "doc_id long, text string, digest string").repartition(5)
    assert sorted(map(tuple, content_dedup.content_groups(docs, range_bytes=range_bytes).collect())) == want


def test_files_reach_the_shared_folder_however_it_is_written(spark, tmp_path):
    for folder in (f"file:{tmp_path}/a", f"file://{tmp_path}/b", f"{tmp_path}/c"):
        assert files.arrow_uri(spark, folder) == f"file://{tmp_path}/{folder[-1]}"
        docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
        written = token_blocks.write_token_files(docs, token_blocks.word_vocabulary(), folder, 2)
        assert sorted(r["n_tokens"] for r in token_blocks.read_token_files(written, folder).collect())[0] == 1


@pytest.mark.parametrize("block_words", [200_000, 20])
def test_benchmark_hits(spark, docs, empty, block_words):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    items = [(0, words(1, 60)), (1, TEXTS[3][:90].upper()), (2, "a"), (3, None), (4, "?!"), (5, words(99, 30)), (6, "ha " * 12), (None, words(60, 11))]
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = split(lower(text or ""))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).update([] if item is None else [str(item)])
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.benchmark_hits(docs, bench, block_words=block_words).collect()}
    assert len(found) == len(TEXTS)
    for doc_id, text in TEXTS.items():
        own, hit, held = split(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if (window := tuple(own[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    held |= windows[window]
        assert tuple(found[doc_id]) == (doc_id, len(own), len(hit), sorted(held))
    assert decontaminate.benchmark_hits(empty, bench).count() == 0
    assert decontaminate.benchmark_hits(docs, bench.where("false")).where("n_hit > 0").count() == 0


@pytest.mark.parametrize(("size", "grams"), [(200, (100, 180)), (20, (10,)), (20, ())])
def test_repeated_strings(docs, empty, size, grams):
    data = {doc_id: text.encode() for doc_id, text in TEXTS.items()}
    seen = Counter(t[k : k + size] for t in data.values() for k in range(len(t) - size + 1))
    found = {r["doc_id"]: r for r in repeated_text.remove_repeated(docs, size=size, grams=grams).collect()}
    assert len(found) == len(data)
    for doc_id, text in data.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k : k + size] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(text), gone.sum(), spans, kept)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_text.remove_repeated(empty).count() == 0


def test_packing_respects_size_source_and_cluster(docs, empty):
    sized = docs.select("doc_id", "source", F.length("text").alias("bytes"), F.lower("text").alias("copies"), "size")
    placed = packing.pack_documents(sized, 500, "bytes", cluster_col="copies", lot_pieces=20).collect()
    total, bins = Counter(), {}
    for row in placed:
        total[row["doc_id"]] += row["n_tokens"]
        bins.setdefault((row["lot"], row["bin"]), []).append(row)
    assert total == Counter({k: len(t) for k, t in TEXTS.items() if t})
    sources = {row[0]: row[3] for row in corpus()}
    for rows in bins.values():
        rows.sort(key=lambda r: r["bin_offset"])
        ends = [r["bin_offset"] + r["n_tokens"] for r in rows]
        assert [r["bin_offset"] for r in rows] == [0, *ends[:-1]] and ends[-1] <= 500
        assert max(Counter(sources[r["doc_id"]] for r in rows if sources[r["doc_id"]]).values(), default=0) <= 2
        assert len({lower(TEXTS[r["doc_id"]]) for r in rows}) == len(rows)
    assert packing.pack_documents(empty.withColumn("bytes", F.lit(1)), 500, "bytes").count() == 0


def reachable(keys: np.ndarray, distance: int) -> np.ndarray:
    """The smallest position that each key reaches, by trying all pairs again and again."""
    near, label = np.bitwise_count(keys[:, None] ^ keys[None]) <= distance, np.arange(len(keys))
    while True:
        new = np.where(near, label[None], len(keys)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_near_fingerprints_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    for _ in range(5):
        keys = np.append(keys, keys[:60] ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)))
        keys[-60:] ^= np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)
    keys = np.unique(keys)
    prints = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys.view(np.int64))], "fingerprint long, id long")
    found = connected_components(simhash.near_fingerprints(prints, 3))
    found = {r["node"]: r["component"] for r in found.collect()}
    assert [found.get(i, i) for i in range(len(keys))] == reachable(keys, 3).tolist()


def test_simhash_groups(docs, empty):
    prints = {}
    for doc_id, text in sorted(TEXTS.items()):
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = reachable(np.array(list(prints.values()), np.uint64), 3)
    found = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    for doc_id, key in prints.items():
        assert tuple(found[doc_id]) == (doc_id, f"{key:016x}", want[doc_id])
    assert simhash.simhash_groups(empty).count() == 0


def test_toxicity_learns_many_rare_abusive_words(spark):
    # Made-up words: each of the 150 abusive ones occurs in about 3 % of the toxic texts.
    draw = np.random.default_rng(5)

    def invent(n: int) -> list[str]:
        return ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), draw.integers(5, 10))) for _ in range(n)]

    ordinary, abusive, rows = invent(2000), invent(150), []
    for k in range(2400):
        toxic = int(k % 4 == 0)
        own = [*draw.choice(ordinary, 60), *draw.choice(abusive, 4 * toxic)]
        rows.append((k, " ".join(draw.permutation(own)), toxic))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = toxicity.score_toxicity(data.where("doc_id >= 2000"), toxicity.train_toxicity(data.where("doc_id < 2000")))
    found = held.groupBy("toxic").agg(F.avg("predicted").alias("share"))
    share = {r["toxic"]: r["share"] for r in found.collect()}
    assert share[1] >= 0.8 and share[0] <= 0.05


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(600):
        own, toxic = words(1000 + k, 80).split(), int(k % 4 == 0)
        for _ in range(4 * toxic):
            own[rng.integers(len(own))] = str(rng.choice(["blockhead", "numbskull"]))
        rows.append((k, " ".join(own), toxic))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(data.where("doc_id < 400"))
    held = toxicity.score_toxicity(data.where("doc_id >= 400"), model)
    assert held.where("toxic = predicted").count() >= 190
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty.withColumn("toxic", F.lit(1)))).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    placed = {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert placed <= set(texts) and len(placed) > 0.8 * len(texts)
    kept = [lower(texts[k]) for k in placed]
    assert len(set(kept)) == len(kept)


def test_pipeline_decides_by_row_where_ids_repeat(spark, tmp_path):
    import corpus_pipeline

    a, b, c, d, e, f, g = (words(300 + k, 60 + k) for k in range(7))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (4, d), (4, e), (6, f), (5, f + "  "), (6, g), (6, g + " ")]
    docs = spark.createDataFrame([(k, t, "en", None) for k, t in rows], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, e)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id", "lot", "bin", "bin_offset").agg(F.sum("n_tokens")).collect()
    found = sorted((r[0], r[4] - 1) for r in placed)
    assert found[:-1] == [(1, len(a)), (2, len(c)), (3, len(b)), (4, len(d)), (5, len(f) + 2)]
    assert found[-1][0] == 6 and found[-1][1] in (len(g), len(g) + 1)


def test_pipeline_keeps_unlabelled_texts(spark, docs):
    import corpus_pipeline

    kept = corpus_pipeline.keep_identified(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k, t in TEXTS.items() if any(c.isalpha() for c in t)]


def test_pipeline_keeps_texts_in_languages_without_a_label(spark):
    import corpus_pipeline

    other = ["Все люди рождаются свободными", "όλοι οι άνθρωποι", "すべての人間は", "כל בני האדם", "모든 인간은", "सभी मनुष्यों", "ทุกคน", "всі люди"]
    rows = [(0, words(400, 60), "en"), *((k, text, None) for k, text in enumerate(other, 1)), (99, "12 ?!", None)]
    kept = corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(other) + 1))


def test_copies_do_not_outweigh_other_texts_in_learning(spark):
    rows = [(words(500 + k, 40) + " blockhead" * (k % 2), "en", k % 2) for k in range(60)]
    plain = spark.createDataFrame(rows, "text string, lang string, toxic int")
    copied = spark.createDataFrame(rows + rows[:2] * 200, plain.schema)
    one, other = (language_id.learn_prototypes(data)["en"] for data in (plain, copied))
    assert np.allclose(one, other)
    one, other = (toxicity.train_toxicity(data) for data in (plain, copied))
    assert (one.ordinary, one.toxic) == (other.ordinary, other.toxic) and np.allclose(one.weights, other.weights)
