"""Shards by jump hashing: stable, even, gapless, and few rows move when one is added."""

from __future__ import annotations

from collections import Counter

import numpy as np

from stockflow.llm import sharding


def plain_jump(key, shards):
    last, jump = -1, 0
    while jump < shards:
        last = jump
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        jump = int((last + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return last


def test_same_shards_as_one_key_at_a_time():
    keys = np.array([0, 1, 2**64 - 1, 2**63, *np.random.default_rng(1).integers(0, 2**63, 3000)], np.uint64)
    for shards in (1, 2, 24):
        now, grown = sharding.jump_hash(keys, shards)
        assert now.tolist() == [plain_jump(int(k), shards) for k in keys]
        assert grown.tolist() == [plain_jump(int(k), shards + 1) for k in keys]
        assert set(grown[grown != now].tolist()) <= {shards}


def test_slots_are_gapless_and_do_not_depend_on_the_order_of_rows(spark):
    rows = [(k, "t", k) for k in range(3000)] + [(7, "again", 1), (7, "again", 1), (None, None, 2), (None, "x", 3)]
    docs = spark.createDataFrame(rows, "id long, text string, slot int")
    found = sharding.assign(docs.repartition(7), "id", 5).collect()
    again = sharding.assign(docs.repartition(2), "id", 5).collect()
    assert {(r.id, r.shard, r.slot) for r in found} == {(r.id, r.shard, r.slot) for r in again}
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and set(sizes) == set(range(5)) and min(sizes.values()) > 500
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert len({r.shard for r in found if r.id == 7}) == 1
    moved = [r for r in found if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {5} and 350 < len(moved) < 650
    assert sharding.assign(docs.limit(0), "id", 5).collect() == []


def test_written_shards_hold_all_rows_in_files_of_bounded_size(spark, tmp_path):
    folder = str(tmp_path / "shards")
    sharding.write_shards(spark.range(1000).withColumnRenamed("id", "key"), folder, "key", 3, rows_per_file=100)
    back = spark.read.parquet(folder)
    assert back.select("key").distinct().count() == 1000
    assert max(r["count"] for r in back.selectExpr("input_file_name() f").groupBy("f").count().collect()) <= 100
