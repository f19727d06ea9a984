"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from stockflow.plans import reporting
from tests.oracle import duck


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers_within_five_percent(spark, base):
    exact = duck(base).sql("SELECT store_id, count(*), count(DISTINCT customer_id) FROM invoices "
                           "WHERE invoice_type = 'Sale' GROUP BY 1").fetchall()
    got = {r.store_id: r for r in reporting.approx_distinct_buyers_by_store(spark, base).collect()}
    assert set(got) == {store for store, _, _ in exact}
    for store, invoices, buyers in exact:
        assert got[store].invoice_count == invoices
        assert abs(got[store].estimated_customers - buyers) <= 0.05 * buyers


def test_basket_quantiles_within_one_percent_of_ranks(spark, base):
    exact = duck(base).sql("SELECT store_id, list_sort(list(total_amount)) FROM invoices "
                           "WHERE invoice_type = 'Sale' GROUP BY 1").fetchall()
    got = {r.store_id: r for r in reporting.approx_basket_value_quantiles(spark, base).collect()}
    assert set(got) == {store for store, _ in exact}
    for store, totals in exact:
        n = len(totals)
        for q, value in ((0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)):
            first, last = bisect_left(totals, value) + 1, bisect_right(totals, value)
            assert first <= last
            assert first - 0.01 * n <= math.ceil(q * n) <= last + 0.01 * n


def test_best_sellers_are_complete_and_close(spark, base):
    exact = dict(duck(base).sql("SELECT l.product_id, coalesce(sum(l.quantity), 0) FROM (SELECT unnest(lines) AS l "
                                "FROM invoices WHERE invoice_type = 'Sale') GROUP BY 1").fetchall())
    got = {r.product_id: r.estimated_quantity for r in reporting.approx_top_selling_products(spark, base).collect()}
    total = sum(exact.values())
    assert {p for p, units in exact.items() if units >= 0.01 * total} <= set(got)
    for product, estimate in got.items():
        assert exact[product] >= 0.005 * total
        assert abs(estimate - exact[product]) <= 0.01 * exact[product]
