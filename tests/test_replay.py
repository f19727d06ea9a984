"""The replay of mixed requests against applying them one at a time."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from stockflow.operators.replay import Shop, replay, replay_report
from tests.builders import table

BASE = dt.datetime(2024, 1, 1)
STORES, PRODUCTS, SUPPLIERS, USERS = range(1, 4), range(1, 5), range(1, 5), range(1, 9)


def made_up_shop(pick):
    inventory = [{"inventory_id": 10 * p + s, "product_id": p, "store_id": s, "quantity_on_hand": pick.choice([None, 0, 7]),
                  "quantity_stored": pick.choice([None, 0, 10, 40]), "last_updated": BASE}
                 for p in PRODUCTS for s in STORES if pick.random() < 0.6]
    batches = [{"batch_id": b, "product_id": pick.choice(PRODUCTS), "store_id": pick.choice(STORES), "received_quantity": 20,
                "expiry_date": pick.choice([None, BASE + dt.timedelta(days=pick.randrange(9))]), "received_date": BASE,
                "remaining_quantity": pick.choice([0, 3, 6, 12]), "status": pick.choice(["Active", "Active", "Expired", None])} for b in range(1, 30)]
    invoices = [{"invoice_id": 1, "invoice_number": "I", "invoice_type": "Purchase", "invoice_date": BASE, "payment_method": "Cash", "user_id": 1,
                 "store_id": 1, "supplier_id": 1, "total_amount": Decimal(2),
                 "lines": [{"line_no": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal(1), "subtotal": Decimal(2)}]}]
    ledger = [{"transaction_id": t, "transaction_type": "Sale", "product_id": 1, "quantity": -1, "created_by_id": 1 + t, "created_at": BASE} for t in (1, 2, 3)]
    staff = [{"user_id": u, "user_name": f"u{u}", "user_role": "Stock", "is_active": True, "created_at": BASE} for u in USERS]
    return inventory, batches, invoices, ledger, staff


def made_up_requests(pick, inventory, count=220):
    out = []
    for seq in range(1, count + 1):
        kind = pick.choice(["sale", "purchase", "return", "transfer", "transfer", "transfer", "transfer", "stock_count", "stock_count", "batch_expire",
                            "batch_deplete", "inventory_delete", "supplier_delete", "staff_delete", "ledger_delete", "refund"])
        product, store = pick.choice(PRODUCTS), pick.choice(STORES)
        row = {"seq": seq, "ts": BASE + dt.timedelta(minutes=seq), "kind": kind, "user_id": pick.choice(USERS) if pick.random() < 0.2 else 1,
               "store_id": store, "product_id": product, "quantity": pick.choice([None, 0, 1, 2, 3, 5, 8])}
        if kind == "sale":
            row |= {"cart": [{"line_no": 1, "product_id": product, "quantity": 2, "unit_price": Decimal(30)}], "customer_id": 1}
        elif kind == "purchase":
            row |= {"supplier_id": pick.choice(SUPPLIERS), "items_json": json.dumps([{"ProductId": str(product), "Quantity": 6, "UnitCost": 2}])}
        elif kind == "return":
            row |= {"invoice_id": 1}
        elif kind == "stock_count":
            row |= {"quantity_on_hand": pick.choice([4, 9, -1]), "quantity_stored": pick.choice([0, 5, 15])}
        elif kind == "inventory_delete":
            row |= {"target_id": pick.choice(inventory)["inventory_id"]}
        else:
            row |= {"target_id": pick.choice({"supplier_delete": SUPPLIERS, "staff_delete": USERS, "ledger_delete": range(1, 5)}.get(kind, range(1, 32))),
                    "actor_role": "Admin"}
        out.append(row)
    return out


def one_at_a_time(inventory, batches, requests):
    """Final stock rows by product and store, final batches, rejects and loyalty points."""
    rows = {(r["product_id"], r["store_id"]): dict(r) for r in inventory}
    batches = [dict(b) for b in batches]
    suppliers, bought, users, ledger, points = set(SUPPLIERS), {1}, set(USERS), {1: 2, 2: 3, 3: 4}, 0
    active_users, rejects = {1}, []
    for r in requests:
        kind, seq, q, pair = r["kind"], r["seq"], r["quantity"], (r["product_id"], r["store_id"])
        row, reason = rows.get(pair), None
        if kind == "sale":
            points += 6
            if row and row["quantity_on_hand"] is not None:
                row["quantity_on_hand"] -= 2
        elif kind == "purchase":
            if r["supplier_id"] not in suppliers:
                reason = "unknown key"
            else:
                bought.add(r["supplier_id"])
                row = rows.setdefault(pair, {"inventory_id": None, "quantity_on_hand": 0, "quantity_stored": 0})
                if row["quantity_on_hand"] is not None:
                    row["quantity_on_hand"] += 6
                row["last_updated"] = r["ts"]
                batches.append({"batch_id": 1000 + seq, "product_id": pair[0], "store_id": pair[1], "expiry_date": None, "remaining_quantity": 6, "status": "Active"})
        elif kind == "return":
            if pair[0] != 1 or q is None:
                reason = "no matching line"
            elif row and row["quantity_on_hand"] is not None:
                row["quantity_on_hand"] += q
        elif kind == "stock_count":
            if r["quantity_on_hand"] < 0:
                reason = "invalid count"
            elif row is None:
                reason = "unknown stock row"
            else:
                row |= {"quantity_on_hand": r["quantity_on_hand"], "quantity_stored": r["quantity_stored"], "last_updated": r["ts"]}
        elif kind == "transfer":
            stocked = [s for p, s in rows if p == pair[0]]
            if q is None or q < 1:
                reason = "bad quantity"
            elif not stocked:
                reason = "no inventory"
            else:
                store = min(stocked)
                row = rows[pair[0], store]
                if q > (row["quantity_stored"] or 0):
                    reason = "too little stored"
                else:
                    row["quantity_stored"] -= q
                    row["last_updated"] = r["ts"]
                    if row["quantity_on_hand"] is not None:
                        row["quantity_on_hand"] += q
                    fits = [b for b in batches if (b["product_id"], b["store_id"], b["status"]) == (pair[0], store, "Active") and b["remaining_quantity"] >= q]
                    if fits:
                        min(fits, key=lambda b: (b["expiry_date"] is not None, b["expiry_date"] or BASE, b["batch_id"]))["remaining_quantity"] -= q
        elif kind in ("batch_expire", "batch_deplete"):
            batch = next((b for b in batches if b["batch_id"] == r["target_id"]), None)
            if batch is None:
                reason = "unknown batch"
            elif kind == "batch_deplete" and batch["remaining_quantity"]:
                reason = "stock remains"
            else:
                batch["status"] = "Expired" if kind == "batch_expire" else "Depleted"
        elif kind == "inventory_delete":
            named = [p for p, x in rows.items() if x["inventory_id"] == r["target_id"]]
            if named:
                del rows[named[0]]
            else:
                reason = "not found"
        elif kind == "supplier_delete":
            reason = "unknown supplier" if r["target_id"] not in suppliers else "has purchases" if r["target_id"] in bought else None
            if reason is None:
                suppliers.remove(r["target_id"])
        elif kind == "staff_delete":
            used = r["target_id"] in active_users | set(ledger.values())
            reason = "unknown user" if r["target_id"] not in users else "has history" if used else None
            if reason is None:
                users.remove(r["target_id"])
        elif kind == "ledger_delete":
            reason = None if ledger.pop(r["target_id"], None) else "not found"
        else:
            reason = "unknown kind"
        if reason:
            rejects.append((seq, kind, reason))
        elif kind in ("sale", "purchase", "return", "transfer"):
            active_users.add(r["user_id"])
    stock = {p: (x["inventory_id"], x["quantity_on_hand"], x["quantity_stored"], x["last_updated"]) for p, x in rows.items()}
    left = sorted((b["batch_id"], b["product_id"], b["store_id"], b["remaining_quantity"], b["status"]) for b in batches
                  if b["batch_id"] < 1000), sorted((b["product_id"], b["store_id"], b["remaining_quantity"]) for b in batches if b["batch_id"] > 1000)
    return stock, left, sorted(rejects), points, users, suppliers


@pytest.mark.parametrize("seed", range(3))
def test_replay_matches_one_request_at_a_time(spark, seed):
    pick = random.Random(seed)
    inventory, batches, invoices, ledger, staff = made_up_shop(pick)
    requests = made_up_requests(pick, inventory)
    shop = Shop(
        table(spark, "stores", [{"store_id": s, "store_name": "S"} for s in STORES]), table(spark, "categories", []),
        table(spark, "suppliers", [{"supplier_id": s, "supplier_name": "S"} for s in SUPPLIERS]),
        table(spark, "products", [{"product_id": p, "product_name": "P", "category_id": 1, "unit_cost": Decimal(1), "unit_price": Decimal(2),
                                   "reorder_level": 1, "is_deleted": False} for p in PRODUCTS]),
        table(spark, "customers", [{"customer_id": 1, "full_name": "C", "loyalty_points": 5, "is_active": True, "created_at": BASE}]),
        table(spark, "staff", staff), table(spark, "inventory", inventory), table(spark, "batches", batches), table(spark, "invoices", invoices),
        table(spark, "inventory_transactions", ledger))
    log = table(spark, "requests", requests + pick.sample(requests, 20)).repartition(3)
    done = replay(log, shop)
    stock, (old, new), rejects, points, users, suppliers = one_at_a_time(inventory, batches, requests)
    report = replay_report(done, shop).collect()

    assert sorted((r.record_id, r.kind, r.reason) for r in report if r.table_name == "rejects") == rejects
    assert {(r.product_id, r.store_id): (r.record_id, r.quantity_on_hand, r.quantity_stored, r.last_updated)
            for r in report if r.table_name == "inventory"} == stock
    found = [r for r in report if r.table_name == "batches"]
    assert sorted((r.record_id, r.product_id, r.store_id, r.remaining_quantity, r.status) for r in found if r.record_id) == old
    assert sorted((r.product_id, r.store_id, r.remaining_quantity) for r in found if r.record_id is None) == new
    assert [r.loyalty_points for r in report if r.table_name == "customers"] == [5 + points]
    assert {r.user_id for r in done.shop.staff.collect()} == users
    assert {r.supplier_id for r in done.shop.suppliers.collect()} == suppliers
    for name, key in (("invoices", "invoice_id"), ("ledger", "transaction_id"), ("inventory", "inventory_id"), ("batches", "batch_id")):
        keys = [r[0] for r in getattr(done.shop, name).select(key).collect()]
        assert len(keys) == len(set(keys))
