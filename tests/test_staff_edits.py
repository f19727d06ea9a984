"""Employee records after any sequence of edits, against applying them one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stockflow.operators import masterdata
from tests.builders import table

BASE = dt.datetime(2024, 1, 1)


def record_after(record, edits):
    """(store, hire date, shift) of the record once the edits have applied in turn."""
    for edit in edits:
        account = edit["account"]
        if account["user_role"] == "Admin":
            record = None
        elif account["store_id"] is not None:
            hired = account["hire_date"] or (record[1] if record else edit["ts"])
            record = (account["store_id"], hired, account["shift"])
    return record


@pytest.mark.parametrize("seed", range(3))
def test_record_follows_every_edit(spark, seed):
    pick = random.Random(seed)
    users = range(1, 41)
    staff = [{"user_id": u, "user_name": f"u{u}", "user_role": "Cashier", "is_active": True, "created_at": BASE, "store_id": 1,
              "employee": None if u % 4 == 0 else {"employee_id": u, "store_id": 1, "hire_date": BASE, "shift": "old", "created_at": BASE}} for u in users]
    edits = [{"seq": seq, "ts": BASE + dt.timedelta(days=seq), "kind": "staff_update", "target_id": pick.choice(users), "actor_role": "Admin",
              "account": {"user_role": pick.choice(["Admin", "Cashier", "Stock"]), "store_id": pick.choice([None, 1, 2]), "is_active": True,
                          "shift": f"s{seq}", "hire_date": pick.choice([None, BASE - dt.timedelta(days=seq)])}} for seq in range(1, 161)]
    changed = masterdata.apply_staff_changes(
        table(spark, "requests", edits), table(spark, "staff", staff), table(spark, "stores", [{"store_id": s, "store_name": "S"} for s in (1, 2)]),
        table(spark, "invoices", []), table(spark, "inventory_transactions", []))
    rows = {r.user_id: r.employee for r in changed.staff.collect()}
    for user in staff:
        old = user["employee"] and (1, BASE, "old")
        wanted = record_after(old, [e for e in edits if e["target_id"] == user["user_id"]])
        found = rows[user["user_id"]]
        assert (found and (found.store_id, found.hire_date, found.shift)) == wanted
    ids = [r.employee_id for r in rows.values() if r]
    assert len(ids) == len(set(ids)) and None not in ids


def test_name_of_a_deleted_user_is_free(spark):
    staff = [{"user_id": 1, "user_name": "Ann", "user_role": "Cashier", "is_active": True, "created_at": BASE}]
    account = {"user_name": "ann", "user_role": "Admin"}
    requests = [{"seq": 1, "ts": BASE, "kind": "staff_create", "actor_role": "Admin", "account": account},
                {"seq": 2, "ts": BASE, "kind": "staff_delete", "actor_role": "Admin", "target_id": 1},
                {"seq": 3, "ts": BASE, "kind": "staff_create", "actor_role": "Admin", "account": account}]
    changed = masterdata.apply_staff_changes(
        table(spark, "requests", requests), table(spark, "staff", staff), table(spark, "stores", []),
        table(spark, "invoices", []), table(spark, "inventory_transactions", []))
    assert [(r.user_name, r.user_id) for r in changed.staff.collect()] == [("ann", 2)]
    assert [tuple(r) for r in changed.rejects.collect()] == [(1, "name taken")]
