"""Jobs over the corpus tables: URL rules by a plain loop, held-out folds, digests and column types."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from paystrata.llm import decontaminate, jobs


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_url_verdicts_equal_a_loop_over_the_rules(spark, folder):
    urls = {r["page_id"]: r["url"] for r in jobs.table(spark, folder, "pages").select("page_id", "url").collect()}
    found = jobs.url_verdicts(spark, folder).collect()
    assert sorted(r["page_id"] for r in found) == sorted(urls)
    for row in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row["page_id"]] or "")
        host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [
            (len(name + start), name + start, verdict)
            for name, start, verdict in jobs.URL_RULES
            if f".{host}".endswith(f".{name}") and path.startswith(start)
        ]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(row)[1:5] == (host, path, rule, verdict)


def test_folds_digests_and_types(spark, folder):
    ids = sorted(r[0] for r in jobs.table(spark, folder, "documents").select("doc_id").collect())
    for job, folds, held in ((jobs.document_languages, 5, 0), (jobs.toxicity_scores, 4, 2)):
        rows = job(spark, folder).collect()
        assert sorted(r["doc_id"] for r in rows) == ids
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) for r in rows)
        assert all(0 <= r["score"] <= 1 for r in rows)
    hits = jobs.benchmark_overlap(spark, folder)
    assert [t for _, t in hits.dtypes] == ["bigint", "bigint", "bigint", "bigint", "string", "boolean"]
    docs, items = (jobs.table(spark, folder, name) for name in ("documents", "benchmark"))
    held = {r["doc_id"]: r["items"] for r in decontaminate.benchmark_hits(docs, items).collect()}
    for row in hits.collect():
        assert row["items_sha256"] == hashlib.sha256(",".join(held[row["doc_id"]]).encode()).hexdigest()
        assert row["n_items"] == len(held[row["doc_id"]]) and row["contaminated"] == (row["n_hit"] > 0)
