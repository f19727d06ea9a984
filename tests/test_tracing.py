"""Batch tracing against a model that settles one sale after another."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from stockflow.operators.tracing import Line, trace_batches
from stockflow.plans import reporting
from stockflow.sources.tables import Tables
from tests.builders import table


def one_by_one(batches, invoices) -> dict:
    """Units per (invoice, product, batch, store, customer), sale by sale."""
    shelves: dict = {}
    for b in batches:
        shelves.setdefault((b["product_id"], b["store_id"]), []).append([b["expiry_date"] or dt.datetime.min, b["batch_id"], b, b["received_quantity"]])
    for shelf in shelves.values():
        shelf.sort(key=lambda b: b[:2])
    out: dict = {}
    for sale in sorted((i for i in invoices if i["invoice_type"] == "Sale"), key=lambda i: (i["invoice_date"], i["invoice_id"])):
        wanted: dict = {}
        for line in sale["lines"] or []:
            if line["product_id"] is not None and (line["quantity"] or 0) >= 1:
                wanted[line["product_id"]] = wanted.get(line["product_id"], 0) + line["quantity"]
        for product, units in wanted.items():
            for batch in shelves.get((product, sale["store_id"]), []):
                good = batch[2]["expiry_date"] is None or batch[2]["expiry_date"] > sale["invoice_date"]
                taken = min(units, batch[3]) if good and batch[2]["received_date"] <= sale["invoice_date"] else 0
                if taken > 0:
                    batch[3] -= taken
                    units -= taken
                    out[sale["invoice_id"], product, batch[1], sale["store_id"], sale["customer_id"]] = taken
    return out


def traced(rows) -> dict:
    found = rows.collect()
    out = {tuple(r)[:5]: r.units for r in found}
    assert len(out) == len(found)
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    rows = lambda df: [r.asDict(recursive=True) for r in df.collect()]
    invoices = rows(t.invoices.select("invoice_id", "invoice_type", "invoice_date", "store_id", "customer_id", "lines"))
    assert traced(reporting.trace_batches(spark, base)) == one_by_one(rows(t.batches), invoices)


def test_no_rows(spark):
    assert trace_batches(table(spark, "batches", []), table(spark, "invoices", [])).collect() == []


def test_line_takes_the_first_free_places():
    pick = random.Random(2)
    for _ in range(300):
        line, free = Line(), set(range(80))
        for _ in range(12):
            start, units = pick.randrange(50), pick.randint(1, 15)
            end = start + pick.randint(1, 30)
            first = sorted(p for p in free if start <= p < end)[:units]
            taken = [p for a, b in line.take(start, end, units) for p in range(a, b)]
            assert taken == first
            free -= set(first)
            assert all(a < b for a, b in zip(line.starts, line.ends)) and all(b < a for b, a in zip(line.ends, line.starts[1:]))
