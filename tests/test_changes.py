"""Hand-checked master-data changes: products, price log, customers, staff and suppliers."""

from __future__ import annotations

import pytest

from stockflow.operators import catalog_changes as C
from stockflow.operators import masterdata as M
from tests.builders import D, Example, T, table


@pytest.fixture(scope="module")
def ex(spark):
    return Example(spark)


def prod(name="Tea", barcode=None, category=1, cost="1.00", price="2.00", reorder=None):
    return {"product_name": name, "barcode": barcode, "category_id": category, "manufacturer": "M",
            "unit_cost": D(cost) if cost is not None else None,
            "unit_price": D(price) if price is not None else None, "reorder_level": reorder}


def test_product_changes(ex):
    reqs = ex.requests([
        {"seq": 1, "kind": "product_create", "product": prod(barcode="NEW1")},
        {"seq": 2, "kind": "product_create", "product": prod(barcode="new1")},      # claimed by seq 1
        {"seq": 3, "kind": "product_create", "product": prod(barcode="bc1")},       # held by product 1
        {"seq": 4, "kind": "product_create", "product": prod(name="  ")},
        {"seq": 5, "kind": "product_create", "product": prod(cost="3.00", price="2.00")},
        {"seq": 6, "kind": "product_create", "product": prod(category=99)},
        {"seq": 7, "kind": "product_update", "target_id": 1, "user_id": 9,
         "product": prod(name="Milk 1L", barcode="BC1", price="11.00", cost="6.00", reorder=8)},
        {"seq": 8, "kind": "product_update", "target_id": 1, "product": prod(name="Milk 1L", barcode="BC1",
                                                                             price="11.00", cost="6.00")},
        {"seq": 9, "kind": "product_update", "target_id": 1, "product": prod(name="Milk 2L", barcode="BC1",
                                                                             price="12.50", cost="6.00")},
        {"seq": 10, "kind": "product_update", "target_id": 42, "product": prod()},
        {"seq": 11, "kind": "product_delete", "target_id": 2},
        {"seq": 12, "kind": "product_restore", "target_id": 3},
        {"seq": 13, "kind": "product_create", "product": prod(barcode="")},
    ])
    ch = C.apply_product_changes(reqs, ex.products, ex.categories, ex.stores, ex.inventory)
    rejects = {r.seq: r.reason for r in ch.rejects.collect()}
    assert rejects == {2: "barcode taken", 3: "barcode taken", 4: "bad name", 5: "price below cost",
                       6: "bad category", 10: "unknown product"}
    table_ = {r.product_id: r for r in ch.products.collect()}
    assert len(table_) == 7
    assert (table_[1].product_name, table_[1].unit_price, table_[1].reorder_level) == ("Milk 2L", D("12.50"), 10)
    assert table_[2].is_deleted and not table_[3].is_deleted
    created = [r for pid, r in table_.items() if pid > 5]
    assert sorted(r.barcode.startswith("2024") for r in created) == [False, True]
    blank = [r for r in created if r.barcode != "NEW1"][0]
    assert blank.barcode == f"20240110000000000-{blank.product_id}" and blank.reorder_level == 10
    assert ch.new_inventory.count() == 2 * 2
    log = [(r.seq, r.old_price, r.new_price, r.changed_by_user_id) for r in ch.price_log.orderBy("seq").collect()]
    assert log == [(7, D("10.00"), D("11.00"), 9), (9, D("11.00"), D("12.50"), None)]


def test_customer_changes(spark, ex):
    reqs = ex.requests([
        {"seq": 1, "kind": "customer_create", "person": {"full_name": "Bo", "phone_number": "+20 (10) 555-12 ext. 4"}},
        {"seq": 2, "kind": "customer_create", "person": {"full_name": " ", "phone_number": None}},
        # made-up malformed phone numbers for the test
        {"seq": 3, "kind": "customer_create", "person": {"full_name": "Cy", "phone_number": "555-CALL"}},
        {"seq": 4, "kind": "customer_create", "person": {"full_name": "Di", "phone_number": "--"}},
        {"seq": 5, "kind": "customer_update", "target_id": 1,
         "person": {"full_name": "Ann B", "phone_number": "", "address": None}},
        {"seq": 6, "kind": "customer_deactivate", "target_id": 1},
        {"seq": 7, "kind": "customer_update", "target_id": 77, "person": {"full_name": "X"}},
    ])
    ch = C.apply_customer_changes(reqs, ex.customers)
    assert {r.seq: r.reason for r in ch.rejects.collect()} == {
        2: "bad name", 3: "bad phone", 4: "bad phone", 7: "unknown customer"}
    rows = {r.customer_id: r for r in ch.customers.collect()}
    assert (rows[1].full_name, rows[1].phone_number, rows[1].is_active, rows[1].updated_at) == \
        ("Ann B", "", False, ex.AS_OF)
    new = [r for cid, r in rows.items() if cid != 1]
    assert len(new) == 1 and new[0].loyalty_points == 0 and new[0].is_active and new[0].updated_at is None


def staff_table(spark):
    emp = {"employee_id": 1, "store_id": 1, "hire_date": T("2023-01-01 00:00:00"), "employment_type": "Full-time",
           "shift": "Morning", "position": "Clerk", "can_process_returns": False,
           "created_at": T("2023-01-01 00:00:00")}
    return table(spark, "staff", [
        {"user_id": 1, "user_name": "admin", "user_role": "Admin", "is_active": True,
         "created_at": T("2023-01-01 00:00:00")},
        {"user_id": 2, "user_name": "Cash_1", "user_role": "Cashier", "store_id": 1, "is_active": True,
         "created_at": T("2023-01-01 00:00:00"), "employee": emp},
        {"user_id": 3, "user_name": "idle", "user_role": "Stock", "store_id": 2, "is_active": False,
         "created_at": T("2023-01-01 00:00:00")}])


def acct(name, role="Cashier", store=1, email=None, phone=None):
    return {"user_name": name, "user_role": role, "store_id": store, "user_email": email, "user_phone": phone,
            "is_active": True}


def test_create_staff_rules(spark, ex):
    reqs = ex.requests([
        {"seq": 1, "kind": "staff_create", "actor_role": "Admin", "account": acct("new_one")},
        {"seq": 2, "kind": "staff_create", "actor_role": "Admin", "account": acct("NEW_ONE")},
        {"seq": 3, "kind": "staff_create", "actor_role": "Admin", "account": acct("bad name")},
        {"seq": 4, "kind": "staff_create", "actor_role": "Admin", "account": acct("x", role="")},
        {"seq": 5, "kind": "staff_create", "actor_role": "Admin", "account": acct("y", store=None)},
        {"seq": 6, "kind": "staff_create", "actor_role": "Admin", "account": acct("boss", role="Admin", store=None)},
        {"seq": 7, "kind": "staff_create", "actor_role": "Admin", "account": acct("z", email="a@b@c")},
        {"seq": 8, "kind": "staff_create", "actor_role": "Manager", "store_id": 2, "account": acct("w")},
        {"seq": 9, "kind": "staff_create", "actor_role": "Admin", "account": acct("cash_1")},
    ])
    res = {r.seq: r for r in M.create_staff(reqs, staff_table(spark), ex.stores).results.collect()}
    assert {s: r.reason for s, r in res.items()} == {
        1: None, 2: "name taken", 3: "bad user name", 4: "no role", 5: "bad store", 6: None,
        7: "bad contact", 8: "other store", 9: "name taken"}
    assert res[1].has_employee and res[1].hire_date == ex.AS_OF and res[1].user_id > 3
    assert not res[6].has_employee and res[6].hire_date is None
    assert res[2].user_id is None and not res[2].has_employee


def test_delete_and_toggle_staff(spark, ex):
    staff = staff_table(spark)
    invoices = table(spark, "invoices", [
        {"invoice_id": 1, "invoice_number": "I1", "invoice_type": "Sale", "invoice_date": ex.AS_OF,
         "payment_method": "Cash", "user_id": 2, "store_id": 1, "total_amount": D("1.00"), "lines": []}])
    dels = ex.requests([
        {"seq": 1, "kind": "staff_delete", "actor_role": "Manager", "target_id": 3},
        {"seq": 2, "kind": "staff_delete", "actor_role": "Admin", "target_id": 2},
        {"seq": 3, "kind": "staff_delete", "actor_role": "Admin", "target_id": 3},
        {"seq": 4, "kind": "staff_delete", "actor_role": "Admin", "target_id": 3},
        {"seq": 5, "kind": "staff_delete", "actor_role": "Admin", "target_id": None}])
    out = M.delete_staff(dels, staff, invoices, ex.ledger)
    assert {r.seq: r.reason for r in out.results.collect()} == {
        1: "not allowed", 2: "has history", 3: None, 4: "unknown user", 5: "unknown user"}
    assert sorted(r.user_id for r in out.staff.collect()) == [1, 2]
    toggles = ex.requests([
        {"seq": 1, "kind": "staff_toggle", "actor_role": "Admin", "target_id": 2},
        {"seq": 2, "kind": "staff_toggle", "actor_role": "Manager", "target_id": 2},
        {"seq": 3, "kind": "staff_toggle", "actor_role": "Cashier", "target_id": 3},
        {"seq": 4, "kind": "staff_toggle", "actor_role": "Admin", "target_id": 3},
        {"seq": 5, "kind": "staff_toggle", "actor_role": "Admin", "target_id": 99}])
    ch = M.toggle_staff(toggles, staff)
    assert {(r.user_id, r.is_active, r.flips) for r in ch.table.collect()} == {
        (1, True, 0), (2, True, 2), (3, True, 1)}
    assert {r.seq: r.reason for r in ch.rejects.collect()} == {3: "not allowed", 5: "unknown user"}


def test_staff_edit_upserts_and_drops_employee(spark, ex):
    reqs = ex.requests([
        {"seq": 1, "kind": "staff_update", "actor_role": "Admin", "target_id": 3,
         "account": {**acct("ignored", role="Stock", store=2), "position": "Driver"}},
        {"seq": 2, "kind": "staff_update", "actor_role": "Admin", "target_id": 2,
         "account": acct("ignored", role="Admin", store=None)},
        {"seq": 3, "kind": "staff_toggle", "actor_role": "Admin", "target_id": 3},
        {"seq": 4, "kind": "staff_update", "actor_role": "Manager", "store_id": 1, "target_id": 3,
         "account": acct("ignored", role="Stock", store=2)},
    ])
    ch = M.apply_staff_changes(reqs, staff_table(spark), ex.stores, ex.invoices, ex.ledger)
    rows = {r.user_id: r for r in ch.staff.collect()}
    assert rows[3].user_name == "idle" and rows[3].employee.position == "Driver"
    assert rows[3].employee.employee_id == 2 and rows[3].is_active is False
    assert rows[2].user_role == "Admin" and rows[2].employee is None
    assert {r.seq: r.reason for r in ch.rejects.collect()} == {4: "other store"}


def test_supplier_changes(spark, ex):
    suppliers = table(spark, "suppliers", [{"supplier_id": 1, "supplier_name": "Acme"},
                                           {"supplier_id": 2, "supplier_name": "Bolt"}])
    invoices = table(spark, "invoices", [
        {"invoice_id": 1, "invoice_number": "P1", "invoice_type": "Purchase", "invoice_date": ex.AS_OF,
         "payment_method": "Cash", "user_id": 2, "store_id": 1, "supplier_id": 1,
         "total_amount": D("1.00"), "lines": []}])
    reqs = ex.requests([
        {"seq": 1, "kind": "supplier_update", "target_id": 1, "person": {"full_name": "Acme Ltd", "email": None}},
        {"seq": 2, "kind": "supplier_delete", "target_id": 1},
        {"seq": 3, "kind": "supplier_delete", "target_id": 2},
        {"seq": 4, "kind": "supplier_update", "target_id": 2, "person": {"full_name": "Late"}},
        {"seq": 5, "kind": "supplier_delete", "target_id": 9}])
    ch = M.apply_supplier_changes(reqs, suppliers, invoices)
    assert [(r.supplier_id, r.supplier_name) for r in ch.table.collect()] == [(1, "Acme Ltd")]
    assert {r.seq: r.reason for r in ch.rejects.collect()} == {
        2: "has purchases", 4: "unknown supplier", 5: "unknown supplier"}
