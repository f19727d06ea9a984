"""Shelf transfers and FEFO picks against a plain sequential model on random inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockflow.operators import batches as B
from stockflow.operators import listings, transfers
from tests.builders import table

BASE = dt.datetime(2024, 1, 1)


def random_case(seed: int):
    rng = random.Random(seed)
    inventory, batches, requests = [], [], []
    for p in range(1, 7):
        for s in rng.sample(range(1, 5), rng.randint(0, 3)):
            stored = rng.choice([None, 0, rng.randint(0, 40)])
            inventory.append({"inventory_id": 10 * p + s, "product_id": p, "store_id": s,
                              "quantity_on_hand": rng.choice([None, rng.randint(-3, 20)]),
                              "quantity_stored": stored, "last_updated": BASE})
        for _ in range(rng.randint(0, 6)):
            b = len(batches) + 1
            batches.append({"batch_id": b, "product_id": p, "store_id": rng.randint(1, 4),
                            "expiry_date": rng.choice([None, BASE + dt.timedelta(days=rng.randint(0, 5))]),
                            "received_quantity": 10, "remaining_quantity": rng.randint(0, 12),
                            "received_date": BASE, "status": rng.choice(["Active", "Active", "Expired", None])})
    for seq in rng.sample(range(1, 500), 60):
        requests.append({"seq": seq, "ts": BASE + dt.timedelta(minutes=seq), "kind": "transfer",
                         "product_id": rng.choice([None, 1, 2, 3, 4, 5, 6, 7]),
                         "quantity": rng.choice([None, -1, 0, 1, 2, 3, 5, 8, 13])})
    return inventory, batches, requests


def model(inventory, batches, requests):
    """Apply requests one by one, exactly as the rules read."""
    primary = {}
    for r in sorted(inventory, key=lambda r: (r["store_id"], r["inventory_id"])):
        primary.setdefault(r["product_id"], r)
    stored = {p: (r["quantity_stored"] or 0) for p, r in primary.items()}
    on_hand = {p: r["quantity_on_hand"] for p, r in primary.items()}
    remaining = {b["batch_id"]: b["remaining_quantity"] for b in batches}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        p, q = r["product_id"], r["quantity"]
        if q is None or q < 1:
            out[r["seq"]] = ("rejected", "bad quantity", None)
            continue
        if p not in primary:
            out[r["seq"]] = ("rejected", "no inventory", None)
            continue
        if q > stored[p]:
            out[r["seq"]] = ("rejected", "too little stored", None)
            continue
        store = primary[p]["store_id"]
        cands = [b for b in batches if b["product_id"] == p and b["store_id"] == store
                 and b["status"] == "Active" and remaining[b["batch_id"]] >= q]
        cands.sort(key=lambda b: (b["expiry_date"] is not None, b["expiry_date"] or BASE, b["batch_id"]))
        pick = cands[0]["batch_id"] if cands else None
        if pick is not None:
            remaining[pick] -= q
        stored[p] -= q
        if on_hand[p] is not None:
            on_hand[p] += q
        out[r["seq"]] = ("accepted", None, pick)
    return out


def test_requests_that_cannot_fit_are_left_out(spark):
    rows = [(seq, 1, 1 + seq % 3, 60) for seq in range(5000)] + [(seq, 2, 7, 3) for seq in range(5000, 5010)]
    asked = spark.createDataFrame(rows, "seq long, product_id long, quantity int, stored int")
    left = transfers.could_fit(asked, ["product_id"], F.col("stored")).collect()
    assert len(left) == 60 + 30 + 20
    assert [r.seq for r in sorted(left) if r.quantity == 3] == list(range(2, 62, 3))


def first_fit(inventory, batches, requests):
    primary = {}
    for r in sorted(inventory, key=lambda r: (r["store_id"], r["inventory_id"])):
        primary.setdefault(r["product_id"], r)
    out = {}
    for r in requests:
        p, q = r["product_id"], r["quantity"]
        if p is None or q is None or q < 1:
            continue
        pick = None
        if p in primary:
            cands = [b for b in batches if b["product_id"] == p and b["store_id"] == primary[p]["store_id"]
                     and b["status"] == "Active" and b["remaining_quantity"] >= q]
            cands.sort(key=lambda b: (b["expiry_date"] is not None, b["expiry_date"] or BASE, b["batch_id"]))
            pick = cands[0]["batch_id"] if cands else None
        out[r["seq"]] = pick
    return out


@pytest.mark.parametrize("seed", range(6))
def test_transfers_match_sequential_model(spark, seed):
    inventory, batches, requests = random_case(seed)
    inv = table(spark, "inventory", inventory)
    bat = table(spark, "batches", batches)
    req = table(spark, "requests", requests)
    led = table(spark, "inventory_transactions", [])
    post = transfers.post_shelf_transfers(req, inv, bat, led)
    got = {r.seq: (r.status, r.reason, r.batch_id) for r in post.results.collect()}
    assert got == model(inventory, batches, requests)
    accepted = sum(1 for v in got.values() if v[0] == "accepted")
    assert post.ledger.count() == accepted
    assert post.inventory.count() == len(inventory)


@pytest.mark.parametrize("seed", range(6))
def test_fefo_pick_matches_first_fit(spark, seed):
    inventory, batches, requests = random_case(seed)
    inv = table(spark, "inventory", inventory)
    bat = table(spark, "batches", batches)
    req = (table(spark, "requests", requests)
           .filter("product_id is not null and quantity >= 1").select("seq", "product_id", "quantity"))
    got = {r.seq: r.batch_id for r in
           B.pick_batches(req, listings.primary_inventory(inv), bat).collect()}
    assert got == first_fit(inventory, batches, requests)


def hot_case(seed: int):
    inventory, batches, _ = random_case(seed)
    rng = random.Random(seed + 100)
    for r in inventory:
        if r["product_id"] == 1:
            r["quantity_stored"] = rng.randint(50, 400)
    requests = [{"seq": seq, "ts": BASE, "kind": "transfer",
                 "product_id": 1 if rng.random() < 0.7 else rng.randint(2, 6),
                 "quantity": rng.choice([1, 2, 3, 5, 8, 40, 90])}
                for seq in rng.sample(range(1, 5000), 400)]
    return inventory, batches, requests


@pytest.mark.parametrize("seed", range(3))
def test_hot_product_across_small_arrow_batches(spark, seed):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        inventory, batches, requests = hot_case(seed)
        post = transfers.post_shelf_transfers(table(spark, "requests", requests),
                                              table(spark, "inventory", inventory),
                                              table(spark, "batches", batches),
                                              table(spark, "inventory_transactions", []))
        got = {r.seq: (r.status, r.reason, r.batch_id) for r in post.results.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == model(inventory, batches, requests)
