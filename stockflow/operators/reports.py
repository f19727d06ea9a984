"""Stock valuation and status reports.

The inventory report is three plans over one snapshot of the inputs: the item
list, a one-row summary and a per-category breakdown. The dashboard figures are
global aggregates; the ``*_by_store`` variants compute every store in one pass
(one shuffle keyed by store, with partial aggregation before it, so a hot store
costs no more than any other).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expressions import (
    between_times,
    count_where,
    day_bounds,
    reorder_status,
    report_status,
    report_status_filter,
)

VALUE = T.DecimalType(29, 2)
TOTAL = T.DecimalType(38, 2)
REVENUE = T.DecimalType(28, 2)


def _product_stock_pairs(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every product with each of its inventory rows, or once with nulls."""
    inv = inventory.select("product_id", "store_id", "quantity_on_hand", "quantity_stored")
    return products.join(inv, "product_id", "left")


def inventory_report(products: DataFrame, inventory: DataFrame, stores: DataFrame,
                     categories: DataFrame, store: int | None = None,
                     category: int | None = None, status: str | None = None) -> DataFrame:
    """Report items: each product's stock per store, its value and status."""
    pairs = _product_stock_pairs(
        products.select("product_id", "product_name", "category_id", "reorder_level", "unit_price"),
        inventory)
    if store is not None:
        pairs = pairs.filter(F.col("store_id") == F.lit(store))
    if category is not None:
        pairs = pairs.filter(F.col("category_id") == F.lit(category))
    q0 = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    r = F.col("reorder_level")
    cond = report_status_filter(status, q0, r)
    if cond is not None:
        pairs = pairs.filter(cond)
    rows = (pairs
            .join(categories.select("category_id", "category_name"), "category_id", "inner")
            .join(stores.select("store_id", "store_name"), "store_id", "left"))
    out = rows.select(
        "product_id",
        "product_name",
        "category_name",
        q0.cast("int").alias("quantity_on_hand"),
        F.coalesce(F.col("quantity_stored"), F.lit(0)).cast("int").alias("quantity_stored"),
        "reorder_level",
        "unit_price",
        (q0 * F.col("unit_price")).cast(VALUE).alias("stock_value"),
        F.coalesce(F.col("store_name"), F.lit("N/A")).alias("store_name"),
        report_status(q0, r).alias("stock_status"),
        F.col("store_id").alias("_store_id"),
    )
    return out.orderBy("stock_status", "product_name", "product_id", "_store_id").drop("_store_id")


def inventory_summary(products: DataFrame, inventory: DataFrame, store: int | None = None,
                      category: int | None = None) -> DataFrame:
    """One row: products, shelf value and low / critical / out-of-stock row counts."""
    pairs = _product_stock_pairs(
        products.select("product_id", "category_id", "reorder_level", "unit_price"), inventory)
    if store is not None:
        pairs = pairs.filter(F.col("store_id") == F.lit(store))
    if category is not None:
        pairs = pairs.filter(F.col("category_id") == F.lit(category))
    q = F.col("quantity_on_hand")
    r = F.col("reorder_level")
    return pairs.agg(
        F.count_distinct("product_id").cast("long").alias("total_products"),
        F.coalesce(F.sum(q * F.col("unit_price")), F.lit(0)).cast(TOTAL).alias("total_value"),
        count_where((q > 0) & (q <= r)).alias("low_count"),
        count_where((q > 0) & (q.cast("long") * 2 <= r)).alias("critical_count"),
        count_where(q == 0).alias("out_count"),
    )


def category_breakdown(categories: DataFrame, products: DataFrame, inventory: DataFrame,
                       store: int | None = None, category: int | None = None) -> DataFrame:
    """Products, units, shelf value and low rows per category name, for stocked categories."""
    prod = products.select("product_id", "category_id", "reorder_level", "unit_price")
    rows = (categories.select("category_id", "category_name")
            .join(prod, "category_id", "left")
            .join(inventory.select("product_id", "store_id", "quantity_on_hand"), "product_id", "left"))
    if store is not None:
        rows = rows.filter(F.col("store_id") == F.lit(store))
    if category is not None:
        rows = rows.filter(F.col("category_id") == F.lit(category))
    q0 = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    out = (rows.groupBy("category_name")
           .agg(F.count_distinct("product_id").cast("long").alias("product_count"),
                F.sum(q0).cast("long").alias("total_quantity"),
                F.sum(q0 * F.col("unit_price")).cast(TOTAL).alias("total_value"),
                count_where(F.col("product_id").isNotNull() & (q0 <= F.col("reorder_level")))
                .alias("low_count"))
           .filter(F.col("total_quantity") > 0))
    return out.orderBy(F.col("total_value").desc(), F.col("category_name"))


def stock_levels(inventory: DataFrame, products: DataFrame, categories: DataFrame,
                 stores: DataFrame) -> DataFrame:
    """Every inventory row with names, both quantities, their total and reorder status."""
    rows = (inventory
            .join(products.select("product_id", "product_name", "category_id", "reorder_level"),
                  "product_id", "inner")
            .join(categories.select("category_id", "category_name"), "category_id", "inner")
            .join(stores.select("store_id", "store_name"), "store_id", "left"))
    q0 = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    s0 = F.coalesce(F.col("quantity_stored"), F.lit(0))
    out = rows.select(
        "inventory_id", "product_id", "product_name", "category_name", "store_id", "store_name",
        q0.cast("int").alias("quantity_on_hand"),
        s0.cast("int").alias("quantity_stored"),
        (q0.cast("long") + s0.cast("long")).alias("total_quantity"),
        "reorder_level",
        reorder_status(q0, F.col("reorder_level")).alias("stock_status"),
    )
    return out.orderBy("stock_status", "product_name", "inventory_id")


def catalog_stock_levels(products: DataFrame, inventory: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Every product with each inventory row (or zeros), under the reorder status."""
    pairs = (_product_stock_pairs(
        products.select("product_id", "product_name", "category_id", "reorder_level"), inventory)
        .join(categories.select("category_id", "category_name"), "category_id", "inner"))
    q0 = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    out = pairs.select(
        "product_id", "product_name", "category_name",
        q0.cast("int").alias("quantity_on_hand"),
        F.coalesce(F.col("quantity_stored"), F.lit(0)).cast("int").alias("quantity_stored"),
        "reorder_level",
        reorder_status(q0, F.col("reorder_level")).alias("stock_status"),
        F.col("store_id").alias("_store_id"),
    )
    return out.orderBy("stock_status", "product_name", "product_id", "_store_id").drop("_store_id")


def _low_stock_rows(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Inventory rows whose (non-null) on hand is at or below the reorder level."""
    return (inventory.select("product_id", "store_id", "quantity_on_hand")
            .filter(F.col("quantity_on_hand").isNotNull())
            .join(products.select("product_id", "reorder_level"), "product_id", "inner")
            .filter(F.col("quantity_on_hand") <= F.col("reorder_level")))


def low_stock_count(inventory: DataFrame, products: DataFrame, store: int | None = None) -> DataFrame:
    """Count of inventory rows at or below reorder level, for one store or all."""
    inv = inventory
    if store is not None:
        inv = inv.filter(F.col("store_id") == F.lit(store))
    return _low_stock_rows(inv, products).agg(F.count(F.lit(1)).cast("long").alias("low_stock_count"))


def product_count(products: DataFrame) -> DataFrame:
    """All products and live (not soft-deleted) products."""
    return products.agg(F.count(F.lit(1)).cast("long").alias("all_products"),
                        count_where(~F.col("is_deleted")).alias("live_products"))


def _sales_on_day(invoices: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    start, end = day_bounds(as_of)
    return between_times(invoices.filter(F.col("invoice_type") == "Sale"), "invoice_date", start, end)


def daily_sales(invoices: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Count and pre-tax revenue of Sale invoices on ``as_of``'s calendar day."""
    return _sales_on_day(invoices, as_of).agg(
        F.count(F.lit(1)).cast("long").alias("sale_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(REVENUE).alias("revenue"))


def dashboard_kpis(products: DataFrame, inventory: DataFrame, invoices: DataFrame,
                   customers: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row: live products, low-stock rows, the day's sales and active customers."""
    live = products.agg(count_where(~F.col("is_deleted")).alias("live_products"))
    low = low_stock_count(inventory, products)
    sales = daily_sales(invoices, as_of)
    active = customers.agg(count_where(F.col("is_active")).alias("active_customers"))
    # Four one-row aggregates; joining one-row relations moves no data.
    return live.crossJoin(low).crossJoin(sales).crossJoin(active)


def store_dashboard_kpis(stores: DataFrame, inventory: DataFrame, products: DataFrame,
                         invoices: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per-store low-stock rows and the day's sales count and revenue."""
    low = (_low_stock_rows(inventory, products).groupBy("store_id")
           .agg(F.count(F.lit(1)).cast("long").alias("low_stock_count")))
    sales = (_sales_on_day(invoices, as_of).groupBy("store_id")
             .agg(F.count(F.lit(1)).cast("long").alias("sale_count"),
                  F.sum("total_amount").alias("revenue")))
    out = (stores.select("store_id", "store_name")
           .join(low, "store_id", "left").join(sales, "store_id", "left"))
    return out.select(
        "store_id", "store_name",
        F.coalesce("low_stock_count", F.lit(0)).cast("long").alias("low_stock_count"),
        F.coalesce("sale_count", F.lit(0)).cast("long").alias("sale_count"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def inventory_summary_by_store(stores: DataFrame, inventory: DataFrame,
                               products: DataFrame) -> DataFrame:
    """The inventory summary of every store in one pass."""
    rows = (inventory.select("product_id", "store_id", "quantity_on_hand")
            .join(products.select("product_id", "reorder_level", "unit_price"), "product_id", "inner"))
    q = F.col("quantity_on_hand")
    r = F.col("reorder_level")
    agg = rows.groupBy("store_id").agg(
        F.count_distinct("product_id").cast("long").alias("total_products"),
        F.sum(q * F.col("unit_price")).alias("total_value"),
        count_where((q > 0) & (q <= r)).alias("low_count"),
        count_where((q > 0) & (q.cast("long") * 2 <= r)).alias("critical_count"),
        count_where(q == 0).alias("out_count"),
    )
    out = stores.select("store_id").join(agg, "store_id", "left")
    return out.select(
        "store_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_products",)],
        F.coalesce("total_value", F.lit(0)).cast(TOTAL).alias("total_value"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("low_count", "critical_count", "out_count")],
    )


def category_breakdown_by_store(inventory: DataFrame, products: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """The category breakdown of every store in one pass."""
    rows = (inventory.select("product_id", "store_id", "quantity_on_hand")
            .join(products.select("product_id", "category_id", "reorder_level", "unit_price"),
                  "product_id", "inner")
            .join(categories.select("category_id", "category_name"), "category_id", "inner"))
    q0 = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    return (rows.groupBy("store_id", "category_name")
            .agg(F.count_distinct("product_id").cast("long").alias("product_count"),
                 F.sum(q0).cast("long").alias("total_quantity"),
                 F.sum(q0 * F.col("unit_price")).cast(TOTAL).alias("total_value"),
                 count_where(q0 <= F.col("reorder_level")).alias("low_count"))
            .filter(F.col("total_quantity") > 0))


def daily_sales_by_store(invoices: DataFrame) -> DataFrame:
    """Sales count, pre-tax revenue and tax per store and calendar day."""
    return (invoices.filter(F.col("invoice_type") == "Sale")
            .groupBy("store_id", F.to_date("invoice_date").alias("sale_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("sale_count"),
                 F.sum("total_amount").cast(REVENUE).alias("revenue"),
                 F.coalesce(F.sum("total_tax"), F.lit(0)).cast(REVENUE).alias("tax")))
