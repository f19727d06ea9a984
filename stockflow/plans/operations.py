"""Named operational jobs: alert runs, request intake and the day-partitioned ledger export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expressions import DAY_COLUMNS
from stockflow.functions.stages import reliable
from stockflow.operators import alerts as A
from stockflow.operators.replay import Shop, replay, replay_report
from stockflow.plans.reporting import REPORT_AS_OF
from stockflow.schemas import TABLES
from stockflow.sources.requests import ingest_requests as ingest, write_routed
from stockflow.sources.tables import Tables, read_written, write_table


def refresh_alerts(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return A.refresh_alerts(t.inventory, t.products, t.batches, t.alerts, as_of)


def refresh_expiry_warnings(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF,
                            user: int = 1) -> DataFrame:
    t = Tables(spark, base)
    return A.expiry_warnings(t.batches, t.alerts, as_of, user)


def nightly_alert_run(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF,
                      user: int = 1) -> DataFrame:
    t = Tables(spark, base)
    return A.nightly_alert_run(t.inventory, t.products, t.batches, t.alerts, as_of, user).counts


def _run_stamp(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def alerts_before(t: Tables, out_dir: str, run: str) -> DataFrame:
    """The alerts table with what all runs but ``run`` appended to it."""
    schema = T.StructType([*TABLES["alerts"], T.StructField("run", T.StringType())])
    appended = read_written(t.spark, f"{out_dir}/new_alerts", schema).filter(F.col("run") != run)
    return t.alerts.unionByName(appended.drop("run"))


def _append_alerts(rows: DataFrame, out_dir: str, run: str) -> None:
    """Write a run's alerts as its own partition, which a rerun after a stop replaces."""
    # Stored first: the rows were derived from the folder that they go to.
    write_table(reliable(rows).withColumn("run", F.lit(run)), f"{out_dir}/new_alerts", partition_by=["run"])


def write_nightly_alert_run(spark: SparkSession, base: str, out_dir: str,
                            as_of: dt.datetime = REPORT_AS_OF, user: int = 1) -> None:
    """Append the alerts of all three kinds that earlier runs have not raised yet.

    The new rows land in ``out_dir/new_alerts/run=<as_of>``.
    """
    t, run = Tables(spark, base), _run_stamp(as_of)
    made = A.nightly_alert_run(t.inventory, t.products, t.batches, alerts_before(t, out_dir, run), as_of, user)
    _append_alerts(made.new_alerts, out_dir, run)


def write_refreshed_alerts(spark: SparkSession, base: str, out_dir: str,
                           as_of: dt.datetime = REPORT_AS_OF) -> None:
    """Append new low-stock and batch-expiry alerts under ``out_dir/new_alerts``."""
    t, run = Tables(spark, base), f"refresh-{_run_stamp(as_of)}"
    alerts = alerts_before(t, out_dir, run)
    _append_alerts(A.keyed_alerts(A.refresh_alerts(t.inventory, t.products, t.batches, alerts, as_of), alerts), out_dir, run)


def write_expiry_warnings(spark: SparkSession, base: str, out_dir: str,
                          as_of: dt.datetime = REPORT_AS_OF, user: int = 1) -> None:
    """Append new expiry warnings under ``out_dir/new_alerts``."""
    t, run = Tables(spark, base), f"warnings-{_run_stamp(as_of)}"
    alerts = alerts_before(t, out_dir, run)
    _append_alerts(A.keyed_alerts(A.expiry_warnings(t.batches, alerts, as_of, user), alerts), out_dir, run)


def ingest_requests(spark: SparkSession, base: str) -> DataFrame:
    return ingest(Tables(spark, base).requests)


def write_ingested_requests(spark: SparkSession, base: str, out_dir: str) -> None:
    write_routed(Tables(spark, base).requests, out_dir)


def export_ledger_by_day(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).ledger
    return ledger.withColumn(DAY_COLUMNS["created_at"], F.to_date("created_at"))


def write_ledger_by_day(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the ledger partitioned by creation day.

    Dynamic partition overwrite rewrites whole day partitions, so restarting
    after a stop leaves each transaction exactly once.
    """
    write_table(export_ledger_by_day(spark, base), out_dir, partition_by=[DAY_COLUMNS["created_at"]])


def write_invoices_by_day(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the invoices partitioned by day, so that reports on a day or a span read only that."""
    invoices = Tables(spark, base).invoices
    write_table(invoices.withColumn(DAY_COLUMNS["invoice_date"], F.to_date("invoice_date")), out_dir, partition_by=[DAY_COLUMNS["invoice_date"]])


def shop_of(t: Tables) -> Shop:
    return Shop(t.stores, t.categories, t.suppliers, t.products, t.customers, t.staff, t.inventory,
                t.batches, t.invoices, t.ledger)


def replay_request_log(spark: SparkSession, base: str) -> DataFrame:
    """Final inventory, batches, customers and products after the whole log, and its rejects."""
    t = Tables(spark, base)
    shop = shop_of(t)
    return replay_report(replay(t.requests, shop), shop)


def write_replay(spark: SparkSession, base: str, out_dir: str) -> None:
    """Replay the log and write all final tables, the new records and the rejects.

    The same input gives the same rows and ids, so a run that stopped can simply start again.
    """
    t = Tables(spark, base)
    done = replay(t.requests, shop_of(t))
    for name in ("inventory", "batches", "customers", "products", "staff", "suppliers", "ledger"):
        write_table(getattr(done.shop, name), f"{out_dir}/{name}")
    for name in ("deliveries", "invoices", "returns", "return_lines", "price_history", "rejects"):
        write_table(getattr(done, name), f"{out_dir}/{name}")
