"""Forecasts held against what was sold, and reports that read only the days they need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockflow.operators import analysis, listings, reports
from stockflow.plans import operations, reporting
from stockflow.sources.tables import Tables


def test_forecast_beats_repeating_the_last_weeks(spark, sf001):
    start = reporting.FORECAST_AS_OF
    lines = (Tables(spark, sf001).invoices.filter("invoice_type = 'Sale'").select("store_id", "invoice_date", F.explode("lines").alias("l"))
             .filter("l.product_id is not null and l.quantity >= 1").select("store_id", "l.product_id", "invoice_date", "l.quantity"))
    month = dt.timedelta(days=28)
    units = lambda a, b: F.coalesce(F.sum(F.when((F.col("invoice_date") >= F.lit(a)) & (F.col("invoice_date") < F.lit(b)), F.col("quantity"))), F.lit(0))
    pairs = lines.groupBy("store_id", "product_id").agg(
        units(start, start + month).alias("sold"), units(start - month, start).alias("recent"), units(dt.datetime(2000, 1, 1), start).alias("past"))
    rows = reporting.forecast_demand(spark, sf001).join(pairs, ["store_id", "product_id"]).collect()
    assert len(rows) == pairs.filter("past > 0").count() and min(r.forecast_units for r in rows) >= 0
    days = (start - dt.datetime(2023, 1, 1)).days
    miss = lambda guess: sum((r.sold - guess(r)) ** 2 for r in rows)
    assert miss(lambda r: r.forecast_units) < min(miss(lambda r: r.recent), 1.05 * miss(lambda r: r.past / days * 28))
    later = Tables(spark, sf001).invoices.filter(F.col("invoice_date") < F.lit(start))
    assert abs(analysis.forecast_demand(later, start).agg(F.sum("forecast_units")).first()[0] - sum(r.forecast_units for r in rows)) < 1e-6


def filters(rows) -> str:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("PartitionFilters"):].split("PushedFilters")[0]


def test_reports_read_only_their_days(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    operations.write_invoices_by_day(spark, sf0001, str(tmp_path / "invoices"))
    by_day = spark.read.parquet(str(tmp_path / "invoices"))
    sales = reports.daily_sales(by_day, reporting.SALES_AS_OF)
    assert "invoice_day" in filters(sales)
    assert sales.collect() == reports.daily_sales(t.invoices, reporting.SALES_AS_OF).collect()

    operations.write_ledger_by_day(spark, sf0001, str(tmp_path / "ledger"))
    by_day = spark.read.parquet(str(tmp_path / "ledger"))
    found = [listings.ledger_history(ledger, t.products, t.batches, t.staff, t.inventory, t.stores, date_from="2024-03-01", date_to="2024-03-09")
             for ledger in (by_day, t.ledger)]
    assert found[0].count() == found[1].count() > 0
    assert "created_date" in found[0]._jdf.queryExecution().executedPlan().toString().split("PartitionFilters", 1)[1]
