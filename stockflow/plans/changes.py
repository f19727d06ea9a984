"""Named master-data jobs: each reads the request log and the current tables.

The ``apply_*`` functions return the new state (or the view of it a screen shows); the
``write_*`` jobs write the new tables and the rejects. Outputs are pure
functions of the input snapshot, so a rerun rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.stages import lazy, reliable
from stockflow.operators import catalog_changes as C
from stockflow.operators import masterdata as M
from stockflow.sources.requests import requests_of
from stockflow.sources.tables import Tables, write_table

PRODUCT_KINDS = ("product_create", "product_update", "product_delete", "product_restore")
CUSTOMER_KINDS = ("customer_create", "customer_update", "customer_deactivate")


def _products(t: Tables, materialize=lazy) -> C.ProductChanges:
    return C.apply_product_changes(requests_of(t.requests, *PRODUCT_KINDS), t.products,
                                   t.categories, t.stores, t.inventory, materialize=materialize)


def apply_product_changes(spark: SparkSession, base: str) -> DataFrame:
    return _products(Tables(spark, base)).products


def price_change_log(spark: SparkSession, base: str) -> DataFrame:
    return _products(Tables(spark, base)).price_log


def write_product_changes(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    ch = _products(t, reliable)
    write_table(ch.products, f"{out_dir}/products")
    write_table(t.inventory.unionByName(ch.new_inventory), f"{out_dir}/inventory")
    write_table(ch.price_log, f"{out_dir}/price_history")
    write_table(ch.rejects, f"{out_dir}/rejects")


def apply_customer_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.apply_customer_changes(requests_of(t.requests, *CUSTOMER_KINDS), t.customers).customers


def write_customer_changes(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    ch = C.apply_customer_changes(requests_of(t.requests, *CUSTOMER_KINDS), t.customers)
    write_table(ch.customers, f"{out_dir}/customers")
    write_table(ch.rejects, f"{out_dir}/rejects")


def _write_change(change: M.Change, out_dir: str, name: str) -> None:
    write_table(change.table, f"{out_dir}/{name}")
    write_table(change.rejects, f"{out_dir}/rejects")


def write_supplier_changes(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    _write_change(M.apply_supplier_changes(requests_of(t.requests, "supplier_update", "supplier_delete"),
                                           t.suppliers, t.invoices), out_dir, "suppliers")


def write_delivery_updates(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    _write_change(M.apply_delivery_updates(requests_of(t.requests, "delivery_status"), t.invoices), out_dir, "deliveries")


def write_batch_status_changes(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    _write_change(M.apply_batch_status_changes(requests_of(t.requests, "batch_expire", "batch_deplete"),
                                               t.batches), out_dir, "batches")


def apply_supplier_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.apply_supplier_changes(requests_of(t.requests, "supplier_update", "supplier_delete"),
                                    t.suppliers, t.invoices).table


def apply_delivery_updates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.apply_delivery_updates(requests_of(t.requests, "delivery_status"), t.invoices).table


def apply_batch_status_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ch = M.apply_batch_status_changes(requests_of(t.requests, "batch_expire", "batch_deplete"),
                                      t.batches)
    return ch.table.select("batch_id", "status", "remaining_quantity", "changed")


def apply_record_deletes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.apply_record_deletes(requests_of(t.requests, "inventory_delete", "ledger_delete"),
                                  t.inventory, t.ledger).results


def write_record_deletes(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    res = M.apply_record_deletes(requests_of(t.requests, "inventory_delete", "ledger_delete"),
                                 t.inventory, t.ledger)
    write_table(res.inventory, f"{out_dir}/inventory")
    write_table(res.ledger, f"{out_dir}/inventory_transactions")
    write_table(res.results.filter(F.col("status") == "rejected").select("seq", "reason"),
                f"{out_dir}/rejects")


def create_staff(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.create_staff(requests_of(t.requests, "staff_create"), t.staff, t.stores).results


def toggle_staff(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ch = M.toggle_staff(requests_of(t.requests, "staff_toggle"), t.staff)
    return ch.table.select("user_id", "is_active", "flips")


def delete_staff(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.delete_staff(requests_of(t.requests, "staff_delete"), t.staff, t.invoices, t.ledger).results


STAFF_KINDS = ("staff_create", "staff_update", "staff_toggle", "staff_delete")


def apply_staff_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.apply_staff_changes(requests_of(t.requests, *STAFF_KINDS), t.staff, t.stores,
                                 t.invoices, t.ledger, materialize=reliable).staff


def write_staff_changes(spark: SparkSession, base: str, out_dir: str) -> None:
    t = Tables(spark, base)
    ch = M.apply_staff_changes(requests_of(t.requests, *STAFF_KINDS), t.staff, t.stores,
                               t.invoices, t.ledger, materialize=reliable)
    write_table(ch.staff, f"{out_dir}/staff")
    write_table(ch.rejects, f"{out_dir}/rejects")
