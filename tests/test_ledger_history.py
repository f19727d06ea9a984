"""The movement history repeats each movement for every store that stocks its product."""

from __future__ import annotations

from stockflow.plans import reporting


def test_movements_are_put_in_order_before_they_are_repeated(spark, sf0001):
    history = reporting.ledger_history(spark, sf0001)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("rangepartitioning")
    rows = history.select("created_at", "transaction_id").collect()
    assert rows == sorted(rows, reverse=True)
