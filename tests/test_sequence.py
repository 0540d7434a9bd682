"""Previous-row linking across range partitions, checked against a plain sort."""

from __future__ import annotations

import random

from row_checks import assert_same_rows
from paystrata import jobs
from paystrata.operators.sequence import previous_in_key
from paystrata.plans import audits


def test_raise_history_matches_reference_sql(spark, sf01, duck):
    assert_same_rows(jobs.salary_raise_history(spark, sf01), duck, audits.SALARY_RAISE_HISTORY_SQL)


def test_hot_key_split_over_partitions_with_copies(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)  # one key holds most rows
        rows.append((key, rnd.randint(0, 50), i, float(rnd.randint(1, 9))))
    rows += rows[:200]  # exact copies
    df = spark.createDataFrame(rows, "k long, d int, id long, v double")
    got = previous_in_key(df, "k", ["d", "id"], ["v"], num_partitions=16, drop_copies=True)
    result = sorted((r.k, r.d, r.id, r.prev_id, r.prev_v) for r in got.collect())
    want = []
    by_key: dict = {}
    for r in sorted(set(rows)):
        by_key.setdefault(r[0], []).append(r)
    for k, items in by_key.items():
        prev = None
        for r in items:
            want.append((k, r[1], r[2], prev[2] if prev else None, prev[3] if prev else None))
            prev = r
    assert result == sorted(want)
