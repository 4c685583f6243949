"""Shuffled shards: every record once, equal shards, a uniform and repeatable order; all rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from loginlens.llm.shuffled_shards import fisher_yates, write_shards

SCHEMA = "doc_id bigint, text string, slot string, Shard int"


def dealt(df):
    return sorted(((r.shard, r.slot, r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i, f"{i} " * (i % 50), "x", 9) for i in range(1003)] + [(None, None, None, None)] * 3 + [(5, "", "x", 9)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_hold_every_record_and_differ_by_one_row(records):
    got = write_shards(records, 8, bucket_bytes=5000)
    assert got.columns == ["doc_id", "text", "slot", "shard"]
    rows = got.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in records.collect())
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {126}


def test_order_depends_on_the_seed_and_not_on_the_splits(records):
    first = dealt(write_shards(records, 4, bucket_bytes=5000))
    assert dealt(write_shards(records.repartition(7, "text"), 4, bucket_bytes=5000)) == first
    assert dealt(write_shards(records, 4, bucket_bytes=5000, seed=1)) != first
    ids = np.array([r[2] for r in first if r[2] is not None], float)
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.12


def test_repeated_records_are_spread_over_all_shards(spark, records):
    same = spark.createDataFrame([(7, "word " * 20, None, None)] * 4000, SCHEMA)
    got = write_shards(records.unionByName(same), 4, bucket_bytes=20_000)
    parts = Counter(r.shard for r in got.where("text = repeat('word ', 20)").collect())
    assert sum(parts.values()) == 4000
    assert all(900 < n < 1100 for n in parts.values())


def test_fewer_records_than_shards(records):
    assert write_shards(records.limit(0), 8).collect() == []
    few = write_shards(records.where("doc_id < 3"), 8).collect()
    assert sorted(r.doc_id for r in few) == [0, 1, 2] and {r.slot for r in few} == {0}


def test_every_order_is_equally_likely():
    random = np.random.default_rng(1)
    seen = Counter(tuple(fisher_yates(3, random)) for _ in range(6000))
    assert len(seen) == 6 and all(850 < n < 1150 for n in seen.values())
