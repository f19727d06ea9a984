"""Writer jobs: every output written, and a rerun leaves each row exactly once."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stockflow.plans import changes, operations, posting
from stockflow.sources.tables import Tables


def test_checkout_writer_is_rerun_safe(spark, sf0001, tmp_path):
    out = str(tmp_path / "checkouts")
    posting.write_checkouts(spark, sf0001, out)
    first = spark.read.parquet(f"{out}/invoices").select("invoice_id").collect()
    posting.write_checkouts(spark, sf0001, out)
    again = spark.read.parquet(f"{out}/invoices")
    assert sorted(first) == sorted(again.select("invoice_id").collect())
    existing = Tables(spark, sf0001).invoices.agg(F.max("invoice_id")).first()[0]
    assert again.agg(F.min("invoice_id")).first()[0] > existing
    results = spark.read.parquet(f"{out}/results")
    accepted = results.filter("status = 'accepted'").count()
    assert accepted == again.count()
    assert results.count() == results.select("seq").distinct().count()
    for name in ("lines", "inventory", "customers", "ledger", "rejects"):
        assert os.path.isdir(f"{out}/{name}")


def test_purchase_writer_links_batches_and_ledger(spark, sf0001, tmp_path):
    out = str(tmp_path / "purchases")
    posting.write_purchase_orders(spark, sf0001, out)
    lines = spark.read.parquet(f"{out}/lines").count()
    batches = spark.read.parquet(f"{out}/batches")
    ledger = spark.read.parquet(f"{out}/ledger")
    assert batches.count() == lines == ledger.count()
    assert batches.filter(F.col("expiry_date").isNotNull()).count() == 0
    assert ledger.join(batches, "batch_id", "left_anti").count() == 0


def test_ledger_export_by_day(spark, sf0001, tmp_path):
    out = str(tmp_path / "ledger")
    operations.write_ledger_by_day(spark, sf0001, out)
    operations.write_ledger_by_day(spark, sf0001, out)
    written = spark.read.parquet(out)
    source = Tables(spark, sf0001).ledger
    assert written.count() == source.count() == written.select("transaction_id").distinct().count()
    assert written.filter(F.col("created_date") != F.to_date("created_at")).count() == 0


def test_nightly_alert_run_appends_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "alerts")
    operations.write_nightly_alert_run(spark, sf0001, out)
    n = spark.read.parquet(f"{out}/new_alerts").count()
    operations.write_nightly_alert_run(spark, sf0001, out)
    again = spark.read.parquet(f"{out}/new_alerts")
    assert again.count() == n == again.select("alert_id").distinct().count()
    counts = {r.alert_type: r.new_alerts for r in operations.nightly_alert_run(spark, sf0001).collect()}
    assert sum(counts.values()) == n and set(counts) == {"LowStock", "Expiry", "Expiry Warning"}


def test_later_alert_runs_remember_earlier_ones(spark, sf0001, tmp_path):
    out = str(tmp_path / "alerts")
    for day in (1, 2):
        operations.write_nightly_alert_run(spark, sf0001, out, dt.datetime(2025, 1, day))
    operations.write_refreshed_alerts(spark, sf0001, out, dt.datetime(2025, 1, 2))
    operations.write_expiry_warnings(spark, sf0001, out, dt.datetime(2025, 1, 2))
    made = spark.read.parquet(f"{out}/new_alerts")
    low = made.filter("alert_type = 'LowStock'")
    assert made.select("alert_id").distinct().count() == made.count()
    assert low.select("product_id", "store_id").distinct().count() == low.count() > 0
    assert made.filter("run like 'refresh%' or run like 'warnings%'").count() == 0


def test_change_jobs_write_tables_and_rejects(spark, sf0001, tmp_path):
    source = Tables(spark, sf0001)
    for job, name, rows in ((changes.write_customer_changes, "customers", changes.apply_customer_changes(spark, sf0001)),
                            (changes.write_supplier_changes, "suppliers", changes.apply_supplier_changes(spark, sf0001)),
                            (changes.write_delivery_updates, "deliveries", changes.apply_delivery_updates(spark, sf0001)),
                            (changes.write_batch_status_changes, "batches", source.batches)):
        for _ in range(2):
            job(spark, sf0001, str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name / name)).count() == rows.count()
        assert spark.read.parquet(str(tmp_path / name / "rejects")).columns == ["seq", "reason"]


def test_request_routing(spark, sf0001, tmp_path):
    out = str(tmp_path / "intake")
    operations.write_ingested_requests(spark, sf0001, out)
    routed = spark.read.parquet(f"{out}/routed")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct = Tables(spark, sf0001).requests.select("seq").distinct().count()
    assert routed.count() + quarantine.count() == distinct
    assert quarantine.filter(F.col("reason") != "unknown kind").count() == 0


def test_change_writers(spark, sf0001, tmp_path):
    out = str(tmp_path / "changes")
    changes.write_product_changes(spark, sf0001, f"{out}/products")
    changes.write_record_deletes(spark, sf0001, f"{out}/deletes")
    products = spark.read.parquet(f"{out}/products/products")
    assert products.count() == products.select("product_id").distinct().count()
    inv = spark.read.parquet(f"{out}/products/inventory")
    assert inv.count() == inv.select("inventory_id").distinct().count()


def test_alert_runs_keep_each_other(spark, sf0001, tmp_path):
    import datetime as dt
    out = str(tmp_path / "alerts")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        operations.write_nightly_alert_run(spark, sf0001, out, as_of=dt.datetime(2025, 1, 1))
        operations.write_nightly_alert_run(spark, sf0001, out, as_of=dt.datetime(2025, 1, 2))
        runs = {r.run for r in spark.read.parquet(f"{out}/new_alerts").select("run").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert runs == {"20250101T000000", "20250102T000000"}


@pytest.fixture(scope="module")
def backlog(spark, sf0001, tmp_path_factory):
    """A shop whose streamed tables have arrived in three files each."""
    from stockflow.schemas import TABLES

    base = tmp_path_factory.mktemp("backlog")
    for name in TABLES:
        parts = 3 if name in ("requests", "invoices", "inventory_transactions") else 1
        getattr(Tables(spark, sf0001), name).repartition(parts).write.parquet(str(base / f"{name}.parquet"))
    return str(base)
