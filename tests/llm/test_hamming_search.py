"""Nearest codes against a comparison with every row."""

from __future__ import annotations

import random

import pytest

from stockflow.llm import hamming_search


@pytest.mark.parametrize("block", [131_072, 70])
def test_matches_all_distances(spark, monkeypatch, block):
    monkeypatch.setattr(hamming_search, "BLOCK_CODES", block)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", block)
    pick = random.Random(3)
    codes = [pick.getrandbits(64) for _ in range(200)] + [0] * 40
    codes += [c ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for c in codes[:60]]
    rows = [(k, c - (1 << 64) if c >> 63 else c) for k, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[0], (None, 5), (9999, None)], "vec_id long, code long")
    found = hamming_search.nearest(table.where("vec_id % 5 = 0"), table, k=7).collect()
    wanted = {q: sorted(((codes[q] ^ c).bit_count(), k) for k, c in enumerate(codes))[:7] for q in range(0, len(codes), 5)}
    got: dict = {}
    for row in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(row.query_id, []).append((row.distance, row.neighbour_id))
    assert got == wanted


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [-1.0] * 64)], "vec_id long, v array<double>").select(
        "vec_id", hamming_search.sign_code("v").alias("code"))
    found = hamming_search.nearest(table, table, k=5).collect()
    assert sorted((r.query_id, r.neighbour_id, r.distance) for r in found) == [(1, 1, 0), (1, 2, 64), (2, 1, 64), (2, 2, 0)]
    assert hamming_search.nearest(table, table.limit(0)).collect() == []
