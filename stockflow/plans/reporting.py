"""Named read-only jobs: reports, listings, batch views and audits.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame. Parameters default to the values a nightly run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.stages import reliable
from stockflow.operators import analysis, audits, batches as B, listings as L, reports as R, tracing
from stockflow.sources.requests import requests_of
from stockflow.sources.tables import Tables, write_table

# Moment for the sales dashboards and the report time for batch and alert work.
SALES_AS_OF = dt.datetime(2024, 12, 31, 12, 0, 0)
REPORT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# Four weeks before the history ends, so that a forecast can be held against what was sold.
FORECAST_AS_OF = dt.datetime(2024, 12, 4)


# --- inventory report -----------------------------------------------------------------

def inventory_report(spark: SparkSession, base: str, store: int | None = None,
                     category: int | None = None, status: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return R.inventory_report(t.products, t.inventory, t.stores, t.categories, store, category, status)


def inventory_summary(spark: SparkSession, base: str, store: int | None = None,
                      category: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return R.inventory_summary(t.products, t.inventory, store, category)


def category_breakdown(spark: SparkSession, base: str, store: int | None = None,
                       category: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return R.category_breakdown(t.categories, t.products, t.inventory, store, category)


def write_inventory_report(spark: SparkSession, base: str, out_dir: str, store: int | None = None,
                           category: int | None = None, status: str | None = None) -> None:
    """Write items, summary and breakdown from one snapshot of the inputs.

    The three plans share the same table scans (file listings are taken once
    when the DataFrames are created), so all three see the same files.
    """
    t = Tables(spark, base)
    items = R.inventory_report(t.products, t.inventory, t.stores, t.categories, store, category, status)
    summary = R.inventory_summary(t.products, t.inventory, store, category)
    breakdown = R.category_breakdown(t.categories, t.products, t.inventory, store, category)
    write_table(items, f"{out_dir}/items")
    write_table(summary, f"{out_dir}/summary")
    write_table(breakdown, f"{out_dir}/category_breakdown")


def stock_levels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.stock_levels(t.inventory, t.products, t.categories, t.stores)


def catalog_stock_levels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.catalog_stock_levels(t.products, t.inventory, t.categories)


def low_stock_count(spark: SparkSession, base: str, store: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return R.low_stock_count(t.inventory, t.products, store)


def product_count(spark: SparkSession, base: str) -> DataFrame:
    return R.product_count(Tables(spark, base).products)


def daily_sales(spark: SparkSession, base: str, as_of: dt.datetime = SALES_AS_OF) -> DataFrame:
    return R.daily_sales(Tables(spark, base).invoices, as_of)


def dashboard_kpis(spark: SparkSession, base: str, as_of: dt.datetime = SALES_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return R.dashboard_kpis(t.products, t.inventory, t.invoices, t.customers, as_of)


def store_dashboard_kpis(spark: SparkSession, base: str,
                         as_of: dt.datetime = SALES_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return R.store_dashboard_kpis(t.stores, t.inventory, t.products, t.invoices, as_of)


def inventory_summary_by_store(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.inventory_summary_by_store(t.stores, t.inventory, t.products)


def category_breakdown_by_store(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.category_breakdown_by_store(t.inventory, t.products, t.categories)


def daily_sales_by_store(spark: SparkSession, base: str) -> DataFrame:
    return R.daily_sales_by_store(Tables(spark, base).invoices)


# --- listings ---------------------------------------------------------------------------

def product_catalog(spark: SparkSession, base: str, deleted: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return L.product_catalog(t.products, t.categories, deleted)


def product_details(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    keys = L.keys_of(t.requests, "product_update", "target_id")
    return L.product_details(keys, t.products, t.categories)


def search_products(spark: SparkSession, base: str, term: str | None = "milk") -> DataFrame:
    return L.search_products(Tables(spark, base).products, term)


def customer_directory(spark: SparkSession, base: str) -> DataFrame:
    return L.customer_directory(Tables(spark, base).customers)


def supplier_directory(spark: SparkSession, base: str) -> DataFrame:
    return L.supplier_directory(Tables(spark, base).suppliers)


def sales_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.sales_history(t.invoices, t.staff, t.customers)


def ledger_history(spark: SparkSession, base: str, product: int | None = None,
                   type_: str | None = None, date_from: str | None = None,
                   date_to: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return L.ledger_history(t.ledger, t.products, t.batches, t.staff, t.inventory, t.stores,
                            product, type_, date_from, date_to)


def delivery_tracking(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.delivery_tracking(t.invoices, t.customers, t.staff)


def staff_directory(spark: SparkSession, base: str, viewer_role: str | None = "Admin",
                    viewer_store: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return L.staff_directory(t.staff, t.stores, viewer_role, viewer_store)


def staff_details(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.staff_details(L.keys_of(t.requests, "staff_update", "target_id"), t.staff)


def stock_position(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    keys = L.keys_of(t.requests, "stock_count", "product_id", "store_id")
    return L.stock_position(keys, t.inventory, t.products, t.stores)


def primary_stock(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.primary_stock(L.keys_of(t.requests, "transfer", "product_id"), t.inventory, t.stores)


def transferable_stock(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.transferable_stock(t.products, t.categories, t.inventory, t.stores)


def store_list(spark: SparkSession, base: str) -> DataFrame:
    return L.store_list(Tables(spark, base).stores)


def category_list(spark: SparkSession, base: str) -> DataFrame:
    return L.category_list(Tables(spark, base).categories)


def product_cost_list(spark: SparkSession, base: str) -> DataFrame:
    return L.product_cost_list(Tables(spark, base).products)


def supplier_list(spark: SparkSession, base: str) -> DataFrame:
    return L.supplier_list(Tables(spark, base).suppliers)


def active_customer_list(spark: SparkSession, base: str) -> DataFrame:
    return L.active_customer_list(Tables(spark, base).customers)


# --- batches ----------------------------------------------------------------------------

def batch_list(spark: SparkSession, base: str, product: int | None = None,
               store: int | None = None, status: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return B.batch_list(t.batches, t.products, t.stores, product, store, status)


def batch_expiry_status(spark: SparkSession, base: str,
                        as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return B.batch_expiry_status(t.batches, t.products, t.stores, as_of)


def expiring_batch_count(spark: SparkSession, base: str,
                         as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return B.expiring_batch_count(Tables(spark, base).batches, as_of)


def expiring_batches_by_store(spark: SparkSession, base: str,
                              as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return B.expiring_batches_by_store(t.stores, t.batches, as_of)


def pick_batches(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import functions as F
    t = Tables(spark, base)
    transfers = (requests_of(t.requests, "transfer")
                 .filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1))
                 .select("seq", "product_id", "quantity"))
    primary = L.primary_inventory(t.inventory.join(transfers.select("product_id").distinct(),
                                                   "product_id", "left_semi"))
    return B.pick_batches(transfers, primary, t.batches)


# --- audits -----------------------------------------------------------------------------

def invoice_total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return audits.invoice_total_mismatches(Tables(spark, base).invoices)


def duplicate_barcodes(spark: SparkSession, base: str) -> DataFrame:
    return audits.duplicate_barcodes(Tables(spark, base).products)


def ledger_movement_summary(spark: SparkSession, base: str) -> DataFrame:
    return audits.ledger_movement_summary(Tables(spark, base).ledger)


def approx_distinct_buyers_by_store(spark: SparkSession, base: str) -> DataFrame:
    return audits.approx_distinct_buyers_by_store(Tables(spark, base).invoices)


def approx_basket_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return audits.approx_basket_value_quantiles(Tables(spark, base).invoices)


def approx_top_selling_products(spark: SparkSession, base: str) -> DataFrame:
    return audits.approx_top_selling_products(Tables(spark, base).invoices)


# --- purchasing, profit, baskets and references -----------------------------------------

def purchase_proposals(spark: SparkSession, base: str, as_of: dt.datetime | str = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return analysis.purchase_proposals(t.inventory, t.products, t.invoices, as_of)


def profit_analysis(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analysis.profit_analysis(t.invoices, t.products)


def forecast_demand(spark: SparkSession, base: str, as_of: dt.datetime = FORECAST_AS_OF) -> DataFrame:
    """Expected units per store and product over four weeks, as a basis for reordering."""
    return analysis.forecast_demand(Tables(spark, base).invoices, as_of)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return analysis.products_bought_together(Tables(spark, base).invoices)


def trace_batches(spark: SparkSession, base: str) -> DataFrame:
    """Which sales, and so which customers, to call when a received batch is recalled."""
    t = Tables(spark, base)
    return tracing.trace_batches(t.batches, t.invoices, reliable)


def _referring_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {name: getattr(t, name) for table, _, target in analysis.REFERENCES for name in (table, target)}


def check_references(spark: SparkSession, base: str) -> DataFrame:
    return analysis.check_references(_referring_tables(spark, base))


def write_reference_check(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the counts per reference and every row whose key names no record."""
    tables = _referring_tables(spark, base)
    write_table(analysis.check_references(tables), f"{out_dir}/references")
    write_table(analysis.orphan_rows(tables), f"{out_dir}/orphans")
