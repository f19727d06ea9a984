"""Small hand-checked cases: reports, batches, alerts and postings on a tiny shop."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import alerts as A
from stockflow.operators import batches as B
from stockflow.operators import listings, purchasing, reports as R, returns, transfers
from tests.builders import D, Example, T, table


@pytest.fixture(scope="module")
def ex(spark):
    return Example(spark)


def test_report_status_filters(ex):
    def run(status):
        df = R.inventory_report(ex.products, ex.inventory, ex.stores, ex.categories, status=status)
        return sorted((r.product_id, r.store_name) for r in df.collect())
    assert run("Low") == [(1, "North"), (2, "North")]
    assert run("Critical") == [(1, "North")]
    assert run("OK") == [(1, "South"), (3, "North")]
    assert run("OutOfStock") == [(2, "South"), (4, "N/A")]
    statuses = {(r.product_id, r.store_name): r.stock_status for r in
                R.inventory_report(ex.products, ex.inventory, ex.stores, ex.categories).collect()}
    assert statuses[(5, "North")] == "Critical"
    assert statuses[(4, "N/A")] == "Out of Stock"


def test_report_sorted_by_status_then_name(ex):
    rows = R.inventory_report(ex.products, ex.inventory, ex.stores, ex.categories).collect()
    keys = [(r.stock_status, r.product_name) for r in rows]
    assert keys == sorted(keys)


def test_summary_and_breakdown(ex):
    s = R.inventory_summary(ex.products, ex.inventory).first()
    assert (s.total_products, s.total_value, s.low_count, s.critical_count, s.out_count) == \
        (5, D("605.97"), 2, 1, 1)
    s2 = R.inventory_summary(ex.products, ex.inventory, store=2).first()
    assert (s2.total_products, s2.total_value, s2.low_count, s2.critical_count, s2.out_count) == \
        (2, D("150.00"), 0, 0, 1)
    rows = [tuple(r) for r in R.category_breakdown(ex.categories, ex.products, ex.inventory).collect()]
    assert rows == [("Tools", 2, 7, D("350.00"), 1), ("Dairy", 3, 21, D("255.97"), 4)]


def test_two_status_scales_differ(ex):
    levels = {(r.product_id, r.store_id): r.stock_status for r in
              R.stock_levels(ex.inventory, ex.products, ex.categories, ex.stores).collect()}
    assert levels[(1, 2)] == "Low" and levels[(3, 1)] == "OK" and levels[(1, 1)] == "Critical"
    assert (4, 1) not in levels and (4, 2) not in levels


def test_counts(ex):
    assert R.low_stock_count(ex.inventory, ex.products).first()[0] == 4
    assert tuple(R.product_count(ex.products).first()) == (5, 4)


def test_batch_order_and_expiry(ex):
    order = [r.batch_id for r in B.batch_list(ex.batches, ex.products, ex.stores).collect()]
    assert order == [4, 6, 1, 5, 3, 2]
    assert B.expiring_batch_count(ex.batches, ex.AS_OF).first()[0] == 3
    shown = {r.batch_id: r.status for r in B.batch_list(ex.batches, ex.products, ex.stores).collect()}
    assert shown[6] == "Active"
    assert B.batch_list(ex.batches, ex.products, ex.stores, status="Active").filter("batch_id = 6").count() == 0


def test_days_left_truncates_toward_zero(spark, ex):
    late = table(spark, "batches", [
        {"batch_id": 1, "product_id": 1, "store_id": 1, "expiry_date": T("2024-01-09 01:00:00"),
         "received_quantity": 1, "remaining_quantity": 0, "received_date": ex.AS_OF, "status": "Active"}])
    r = B.batch_expiry_status(late, ex.products, ex.stores, ex.AS_OF).first()
    assert (r.days_left, r.expiry_state, r.can_mark_expired, r.can_mark_depleted) == (0, "expiring", False, True)


def test_expiry_alerts(ex):
    rows = {r.reference_id: r.message for r in
            A.expiry_alerts(ex.batches, ex.products, ex.alerts, ex.AS_OF).collect()}
    assert sorted(rows) == [2, 3, 5]
    assert rows[3] is None
    assert rows[2] == "Batch #B10 of Milk expires on 09/02/2024."


def test_expiry_warnings_and_substring_suppression(spark, ex):
    got = A.expiry_warnings(ex.batches, ex.alerts, ex.AS_OF).collect()
    assert sorted(r.message for r in got) == [
        "Batch B1 expires on Jan 10, 2024", "Batch B10 expires on Feb 09, 2024",
        "Batch N/A expires on Jan 20, 2024"]
    warned = table(spark, "alerts", [
        {"alert_id": 1, "alert_type": "Expiry Warning", "message": "batch b10 expires soon",
         "created_at": T("2024-01-09 23:00:00"), "is_read": True, "store_id": 1, "product_id": 1}])
    left = A.expiry_warnings(ex.batches, warned, ex.AS_OF).collect()
    assert [r.message for r in left] == ["Batch N/A expires on Jan 20, 2024"]


def test_alert_rerun_adds_nothing(spark, ex):
    first = A.nightly_alert_run(ex.inventory, ex.products, ex.batches, ex.alerts, ex.AS_OF)
    counts = {r.alert_type: r.new_alerts for r in first.counts.collect()}
    assert counts == {"LowStock": 4, "Expiry": 3, "Expiry Warning": 3}
    appended = ex.alerts.unionByName(first.new_alerts)
    again = A.nightly_alert_run(ex.inventory, ex.products, ex.batches, appended, ex.AS_OF)
    assert {r.new_alerts for r in again.counts.collect()} == {0}
    ids = [r.alert_id for r in first.new_alerts.collect()]
    assert len(set(ids)) == len(ids) == 10


def test_transfers_follow_request_order(ex):
    reqs = ex.requests([{"seq": s, "kind": "transfer", "product_id": 1, "quantity": q, "user_id": 3}
                        for s, q in ((1, 6), (2, 6), (3, 3))]
                       + [{"seq": 4, "kind": "transfer", "product_id": 2, "quantity": 1}])
    post = transfers.post_shelf_transfers(reqs, ex.inventory, ex.batches, ex.ledger)
    res = {r.seq: (r.status, r.reason, r.batch_id) for r in post.results.collect()}
    assert res == {1: ("accepted", None, 2), 2: ("rejected", "too little stored", None),
                   3: ("accepted", None, 4), 4: ("rejected", "too little stored", None)}
    inv = {(r.product_id, r.store_id): (r.quantity_on_hand, r.quantity_stored)
           for r in post.inventory.collect()}
    assert inv[(1, 1)] == (14, 1) and inv[(1, 2)] == (15, 0)
    rem = {r.batch_id: r.remaining_quantity for r in post.batches.collect()}
    assert rem[2] == 0 and rem[4] == 0 and rem[1] == 4
    notes = sorted(r.notes for r in post.ledger.collect())
    assert notes == ["Moved 3 items from warehouse to shelf", "Moved 6 items from warehouse to shelf"]


def test_pick_batches_without_drawdown(ex):
    reqs = ex.requests([{"seq": s, "kind": "transfer", "product_id": 1, "quantity": q}
                        for s, q in ((1, 6), (2, 3), (3, 7), (4, 4))])
    primary = listings.primary_inventory(ex.inventory)
    got = {r.seq: r.batch_id for r in
           B.pick_batches(reqs.select("seq", "product_id", "quantity"), primary, ex.batches).collect()}
    assert got == {1: 2, 2: 4, 3: None, 4: 1}


def test_return_refund_from_original_line(spark, ex):
    inv = table(spark, "invoices", [{
        "invoice_id": 7, "invoice_number": "INV-7", "invoice_type": "Sale", "invoice_date": ex.AS_OF,
        "payment_method": "Cash", "user_id": 1, "store_id": 1, "total_amount": D("19.99"),
        "lines": [{"line_no": 2, "product_id": 2, "quantity": 1, "unit_price": D("18.00"),
                   "subtotal": D("18.00"), "cost_at_sale": None},
                  {"line_no": 1, "product_id": 2, "quantity": 1, "unit_price": D("19.99"),
                   "subtotal": D("19.99"), "cost_at_sale": None}]}])
    reqs = ex.requests([{"seq": 1, "kind": "return", "invoice_id": 7, "product_id": 2, "quantity": 3,
                         "store_id": 2, "notes": "damaged"},
                        {"seq": 2, "kind": "return", "invoice_id": 7, "product_id": 1, "quantity": 1}])
    post = returns.post_returns(reqs, inv, ex.inventory, ex.ledger)
    res = {r.seq: r for r in post.results.collect()}
    assert res[1].refund_amount == D("59.97") and res[1].store_id == 2
    assert res[2].reason == "no matching line"
    stock = {(r.product_id, r.store_id): (r.quantity_on_hand, r.last_updated) for r in post.inventory.collect()}
    assert stock[(2, 2)] == (3, T("2024-01-01 00:00:00"))
    header = post.returns.first()
    assert (header.reason, header.processed_by_user_id, header.total_refund_amount) == ("damaged", 0, D("59.97"))
    led = post.ledger.first()
    assert (led.transaction_type, led.quantity, led.reference_id, led.notes) == \
        ("Return", 3, res[1].return_id, "Customer Return")


def test_purchase_merges_items_and_inserts_stock(spark, ex):
    suppliers = table(spark, "suppliers", [{"supplier_id": 1, "supplier_name": "Acme"}])
    # Item lists below are made up for the test, including a lone object and a bad id.
    items = ('[{"ProductId": "4", "Quantity": 10, "UnitCost": 0.50},'
             ' {"productId": " 4 ", "quantity": 5, "unitCost": 0.60}]')
    reqs = ex.requests([
        {"seq": 1, "kind": "purchase", "user_id": 2, "supplier_id": 1, "store_id": 2, "items_json": items},
        {"seq": 2, "kind": "purchase", "user_id": 2, "supplier_id": 1, "store_id": 2,
         "items_json": '{"ProductId": "4", "Quantity": 1, "UnitCost": 1}'},
        {"seq": 3, "kind": "purchase", "user_id": 2, "supplier_id": 1, "store_id": 2,
         "items_json": '[{"ProductId": "x4", "Quantity": 1, "UnitCost": 1}]'},
        {"seq": 4, "kind": "purchase", "supplier_id": 1, "store_id": 2, "items_json": items},
        {"seq": 5, "kind": "purchase", "user_id": 2, "supplier_id": 0, "store_id": 2, "items_json": items}])
    post = purchasing.post_purchase_orders(reqs, suppliers, ex.stores, ex.products, ex.inventory,
                                           ex.invoices, ex.batches, ex.ledger)
    res = {r.seq: r for r in post.results.collect()}
    assert (res[1].status, res[1].line_count, res[1].total_amount, res[1].payment_method) == \
        ("accepted", 1, D("7.50"), "Cash")
    assert [res[s].reason for s in (2, 3, 4, 5)] == ["bad items", "bad product id", "no user", "bad header"]
    lines = [(r.product_id, r.quantity, r.unit_cost) for r in post.lines.collect()]
    assert lines == [(4, 15, D("0.50"))]
    stock = {(r.product_id, r.store_id): (r.quantity_on_hand, r.quantity_stored) for r in post.inventory.collect()}
    assert stock[(4, 2)] == (15, 0)
    new_batches = post.batches.collect()
    assert len(new_batches) == 1 and new_batches[0].expiry_date is None
    assert new_batches[0].batch_id > 6 and new_batches[0].status == "Active"
    b = new_batches[0]
    assert b.batch_number == f"BATCH-20240110000000-4-{b.batch_id}"
    inv = post.invoices.first()
    assert inv.invoice_number == f"PO-20240110000000-{inv.invoice_id}"
    assert (inv.invoice_type, inv.total_tax, b.supplier_invoice_id) == ("Purchase", None, inv.invoice_id)
    notes = [r.notes for r in post.ledger.collect()]
    assert notes == [f"Purchase from supplier - Invoice #{inv.invoice_number}"]


def test_ledger_history_repeats_per_store(spark, ex):
    led = table(spark, "inventory_transactions", [{
        "transaction_id": 1, "transaction_type": "Sale", "product_id": 1, "quantity": -1,
        "created_by_id": 1, "created_at": ex.AS_OF}])
    staff = table(spark, "staff", [])
    rows = listings.ledger_history(led, ex.products, ex.batches, staff, ex.inventory, ex.stores).collect()
    assert sorted(r.store_name for r in rows) == ["North", "South"]


def test_money_rounding_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.75"),)], "t decimal(18,2)")
    from stockflow.functions.expressions import money
    assert df.select(money(F.col("t") * F.lit(Decimal("0.14")))).first()[0] == Decimal("0.11")


def test_lookups_and_store_limited_alerts(spark, ex):
    customers = table(spark, "customers", [
        {"customer_id": 1, "full_name": "Ann", "loyalty_points": 0, "is_active": True,
         "created_at": T("2023-01-01 00:00:00")},
        {"customer_id": 2, "full_name": "Ben", "loyalty_points": 0, "is_active": False,
         "created_at": T("2023-02-01 00:00:00"), "address": ""}])
    assert [r.customer_id for r in listings.customer_directory(customers).collect()] == [1]
    keys = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    found = listings.customer_directory(customers, keys).collect()
    assert [(r.customer_id, r.address) for r in found] == [(2, "")]
    north = A.low_stock_alerts(ex.inventory, ex.products, ex.alerts, ex.AS_OF, stores=[1]).collect()
    assert sorted((r.product_id, r.store_id) for r in north) == [(1, 1), (2, 1), (5, 1)]


def test_ledger_date_range_ends_at_last_whole_second(spark, ex):
    led = table(spark, "inventory_transactions", [
        {"transaction_id": i, "transaction_type": "Sale", "product_id": 4, "quantity": -1,
         "created_by_id": 1, "created_at": T(ts)}
        for i, ts in enumerate(["2024-01-09 00:00:00", "2024-01-10 23:59:59",
                                "2024-01-10 23:59:59.500000", "2024-01-08 23:59:59"], start=1)])
    staff = table(spark, "staff", [])
    rows = listings.ledger_history(led, ex.products, ex.batches, staff, ex.inventory, ex.stores,
                                   date_from="2024-01-09", date_to="2024-01-10").collect()
    assert sorted(r.transaction_id for r in rows) == [1, 2]
    assert all(r.store_name is None for r in rows)


def test_staff_directory_for_a_viewer_without_store(spark, ex):
    staff = table(spark, "staff", [
        {"user_id": 1, "user_name": "a", "user_role": "Admin", "is_active": True, "created_at": ex.AS_OF},
        {"user_id": 2, "user_name": "b", "user_role": "Cashier", "store_id": 1, "is_active": True,
         "created_at": ex.AS_OF}])
    assert listings.staff_directory(staff, ex.stores, "Manager", None).count() == 0
    assert [r.user_id for r in listings.staff_directory(staff, ex.stores, "Manager", 1).collect()] == [2]
    assert listings.staff_directory(staff, ex.stores, "Admin", None).count() == 2


def test_transfer_notes_and_stock_time(spark, ex):
    reqs = ex.requests([
        {"seq": 1, "kind": "transfer", "product_id": 1, "quantity": 2, "notes": "restock aisle 3",
         "ts": T("2024-01-10 08:00:00")},
        {"seq": 2, "kind": "transfer", "product_id": 1, "quantity": 1, "notes": "",
         "ts": T("2024-01-10 09:00:00")},
        {"seq": 3, "kind": "transfer", "product_id": 1, "quantity": 50, "ts": T("2024-01-10 10:00:00")}])
    post = transfers.post_shelf_transfers(reqs, ex.inventory, ex.batches, ex.ledger)
    notes = {r.quantity: r.notes for r in post.ledger.collect()}
    assert notes == {2: "restock aisle 3", 1: "Moved 1 items from warehouse to shelf"}
    row = post.inventory.filter("product_id = 1 and store_id = 1").first()
    assert (row.quantity_on_hand, row.quantity_stored, row.last_updated) == (8, 7, T("2024-01-10 09:00:00"))
    after = {r.seq: (r.stored_after, r.on_hand_after) for r in post.results.collect()}
    assert after == {1: (8, 7), 2: (7, 8), 3: (None, None)}


def test_item_lists_must_be_one_array_and_overflow_rejects_its_order_only(spark, ex):
    # Broken item lists, made up for the test.
    suppliers = table(spark, "suppliers", [{"supplier_id": 1, "supplier_name": "Acme"}])
    item = '{"ProductId":"1","Quantity":%d,"UnitCost":2}'
    good, big = "[" + item % 3 + "]", "[" + item % 2_000_000_000 + "," + item % 2_000_000_000 + "]"
    texts = [good, " \n\t" + good + "\r\n", good + " junk", good + "," + good, good + ',"b":[]', "[" + good[:-1], "{}", big, good]
    reqs = ex.requests([{"seq": k, "kind": "purchase", "user_id": 1, "supplier_id": 1, "store_id": 1, "items_json": t}
                        for k, t in enumerate(texts)])
    post = purchasing.post_purchase_orders(reqs, suppliers, ex.stores, ex.products, ex.inventory, ex.invoices, ex.batches, ex.ledger)
    assert {r.seq: r.reason for r in post.results.collect()} == {
        0: None, 1: None, 2: "bad items", 3: "bad items", 4: "bad items", 5: "bad items", 6: "bad items", 7: "bad items", 8: None}
