"""Listings, pick lists and lookups.

Lookups that a screen does for one record are done here for a whole table of
keys: the keys are de-duplicated and semi-joined, so each matching record
appears once however often it is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import between_times


def keys_of(requests: DataFrame, kind: str, *cols: str) -> DataFrame:
    """Distinct non-null key tuples named by requests of one kind."""
    out = requests.filter(F.col("kind") == kind)
    for c in cols:
        out = out.filter(F.col(c).isNotNull())
    return out.select(*cols).distinct()


def product_catalog(products: DataFrame, categories: DataFrame, deleted: bool = False) -> DataFrame:
    """Live (or soft-deleted) products with barcode, category name and price."""
    out = (products.filter(F.col("is_deleted") == F.lit(deleted))
           .join(categories.select("category_id", "category_name"), "category_id", "inner")
           .select("product_id", "product_name", "barcode", "category_name", "unit_price"))
    return out.orderBy(F.lower("product_name"), "product_id")


def product_details(keys: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Full product record for each requested product key, deleted or not."""
    return (products.join(keys.select(F.col(keys.columns[0]).alias("product_id")).distinct(),
                          "product_id", "left_semi")
            .join(categories.select("category_id", "category_name"), "category_id", "inner")
            .select("product_id", "product_name", "barcode", "category_name", "manufacturer",
                    "unit_cost", "unit_price", "reorder_level", "is_deleted"))


def search_products(products: DataFrame, term: str | None) -> DataFrame:
    """Live products whose name contains ``term``, ignoring case; null matches none."""
    cond = F.lit(False) if term is None else F.lower("product_name").contains(term.lower())
    return (products.filter(~F.col("is_deleted") & cond)
            .select("product_id", "product_name", "barcode", "category_id", "unit_price"))


def customer_directory(customers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Active customers, newest first; a null address shows as ``No Address``.

    With ``keys`` (a one-column table of customer ids) it is a lookup instead,
    which also finds inactive customers.
    """
    rows = (customers.filter(F.col("is_active")) if keys is None else
            customers.join(keys.select(F.col(keys.columns[0]).alias("customer_id")).distinct(),
                           "customer_id", "left_semi"))
    return (rows
            .select("customer_id", "full_name", "phone_number",
                    F.coalesce("address", F.lit("No Address")).alias("address"),
                    "loyalty_points", "created_at")
            .orderBy(F.col("created_at").desc(), "customer_id"))


def supplier_directory(suppliers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Supplier contact records sorted by name, ignoring case; optionally only ``keys``."""
    if keys is not None:
        suppliers = suppliers.join(keys.select(F.col(keys.columns[0]).alias("supplier_id")).distinct(),
                                   "supplier_id", "left_semi")
    return (suppliers.select("supplier_id", "supplier_name", "supplier_email", "supplier_phone",
                             "supplier_address", "ssn")
            .orderBy(F.lower("supplier_name"), "supplier_id"))


def sales_history(invoices: DataFrame, staff: DataFrame, customers: DataFrame) -> DataFrame:
    """Sale invoices newest first with cashier and customer names."""
    sales = invoices.filter(F.col("invoice_type") == "Sale").select(
        "invoice_id", "invoice_number", "invoice_date", "total_amount", "payment_method",
        "user_id", "customer_id")
    out = (sales
           .join(staff.select("user_id", F.col("user_name").alias("cashier_name")), "user_id", "inner")
           .join(customers.select("customer_id", F.col("full_name").alias("_customer")),
                 "customer_id", "left"))
    return (out.select("invoice_id", "invoice_number", "invoice_date", "total_amount",
                       "payment_method", "cashier_name",
                       F.coalesce("_customer", F.lit("Walk-in Customer")).alias("customer_name"))
            .orderBy(F.col("invoice_date").desc(), F.col("invoice_id").desc()))


def ledger_history(ledger: DataFrame, products: DataFrame, batches: DataFrame, staff: DataFrame,
                   inventory: DataFrame, stores: DataFrame, product: int | None = None,
                   type_: str | None = None, date_from: dt.date | str | None = None,
                   date_to: dt.date | str | None = None) -> DataFrame:
    """Stock movements with names, each repeated once per store stocking the product.

    The store columns come from joining the inventory on product alone, so a
    movement repeats for every inventory row of its product: the rows describe
    where the product is stocked and must not be summed.
    """
    rows = ledger
    if product is not None and product > 0:
        rows = rows.filter(F.col("product_id") == F.lit(product))
    if type_ not in (None, "", "All"):
        rows = rows.filter(F.col("transaction_type") == F.lit(type_))
    if date_from is not None:
        start = dt.datetime.combine(dt.date.fromisoformat(str(date_from)), dt.time())
        rows = between_times(rows, "created_at", start)
    if date_to is not None:
        # The last second of the day counts only up to its beginning.
        end = dt.datetime.combine(dt.date.fromisoformat(str(date_to)), dt.time(23, 59, 59, 1))
        rows = between_times(rows, "created_at", end=end)
    stocked = (inventory.select("product_id", "store_id")
               .join(stores.select("store_id", "store_name"), "store_id", "left")
               .groupBy("product_id").agg(F.collect_list(F.struct("store_name")).alias("stocked")))
    newest = [F.col("created_at").desc(), F.col("transaction_id").desc()]
    # Movements are dealt out in order before they are repeated, so that the repeats are never shuffled.
    out = (rows
           .join(products.select("product_id", "product_name"), "product_id", "left")
           .join(batches.select("batch_id", "batch_number"), "batch_id", "left")
           .join(staff.select(F.col("user_id").alias("created_by_id"), "user_name"),
                 "created_by_id", "left")
           .join(stocked, "product_id", "left")
           .repartitionByRange(*newest)
           .withColumn("stocked", F.explode_outer("stocked")))
    return (out.select("transaction_id", "created_at", "transaction_type", "product_id",
                       "product_name", "batch_number", "quantity", "reference_id", "user_name",
                       "stocked.store_name", "notes")
            .sortWithinPartitions(*newest, "store_name"))


def delivery_tracking(invoices: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Each home delivery with status, timestamps, invoice number, customer and assignee."""
    d = invoices.filter(F.col("delivery").isNotNull()).select(
        "delivery.delivery_id", "invoice_id", "invoice_number", "delivery.status",
        "delivery.created_at", "delivery.updated_at", "delivery.estimated_delivery_date",
        "delivery.actual_delivery_date", "customer_id", "delivery.assigned_to_user_id")
    out = (d.join(customers.select("customer_id", F.col("full_name").alias("customer_name"),
                                   F.col("phone_number").alias("customer_phone"),
                                   F.col("address").alias("customer_address")),
                  "customer_id", "left")
           .join(staff.select(F.col("user_id").alias("assigned_to_user_id"),
                              F.col("user_name").alias("assigned_to")),
                 "assigned_to_user_id", "left"))
    return (out.select("delivery_id", "invoice_id", "invoice_number", "status", "created_at",
                       "updated_at", "estimated_delivery_date", "actual_delivery_date",
                       "customer_name", "customer_phone", "customer_address", "assigned_to")
            .orderBy(F.col("created_at").desc(), "delivery_id"))


def staff_directory(staff: DataFrame, stores: DataFrame, viewer_role: str | None = "Admin",
                    viewer_store: int | None = None) -> DataFrame:
    """Staff as a viewer sees them: Admins see all, others only their own store."""
    rows = staff
    if viewer_role != "Admin":
        rows = (rows.filter(F.col("store_id") == F.lit(viewer_store)) if viewer_store is not None
                else rows.filter(F.lit(False)))
    out = rows.join(stores.select("store_id", "store_name"), "store_id", "left")
    return (out.select("user_id", "user_name", "user_role", "user_email", "user_phone", "store_id",
                       "store_name", "is_active", F.col("employee.position").alias("position"),
                       F.col("employee.hire_date").alias("hire_date"), "created_at")
            .orderBy(F.col("created_at").desc(), "user_id"))


def staff_details(keys: DataFrame, staff: DataFrame) -> DataFrame:
    """Each requested user with their employee record, if any."""
    return (staff.join(keys.select(F.col(keys.columns[0]).alias("user_id")).distinct(),
                       "user_id", "left_semi")
            .select("user_id", "user_name", "user_role", "user_email", "user_phone", "store_id",
                    "ssn", "is_active", "employee.employee_id", "employee.employment_type",
                    "employee.shift", "employee.position", "employee.hire_date",
                    "employee.can_process_returns"))


def stock_position(keys: DataFrame, inventory: DataFrame, products: DataFrame,
                   stores: DataFrame) -> DataFrame:
    """Product name, store name and raw quantities for each (product, store) key."""
    return (inventory.join(keys.select("product_id", "store_id").distinct(),
                           ["product_id", "store_id"], "left_semi")
            .join(products.select("product_id", "product_name"), "product_id", "inner")
            .join(stores.select("store_id", "store_name"), "store_id", "inner")
            .select("product_id", "store_id", "product_name", "store_name",
                    "quantity_on_hand", "quantity_stored"))


def primary_inventory(inventory: DataFrame) -> DataFrame:
    """Each product's inventory row at its lowest store id (ties: lowest inventory id).

    A grouped ``min`` of a struct ordered by (store, inventory id): partial
    aggregation keeps it one small row per product and map task, so a product
    stocked everywhere costs no more than any other.
    """
    best = F.min(F.struct("store_id", "inventory_id", "quantity_on_hand", "quantity_stored"))
    return (inventory.groupBy("product_id").agg(best.alias("p"))
            .select("product_id", "p.store_id", "p.inventory_id", "p.quantity_on_hand",
                    "p.quantity_stored"))


def primary_stock(keys: DataFrame, inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Transfer preview: per product key, stock at its lowest-numbered store."""
    k = keys.select(F.col(keys.columns[0]).alias("product_id")).distinct()
    prim = primary_inventory(inventory.join(k, "product_id", "left_semi"))
    out = (k.join(prim, "product_id", "left")
           .join(stores.select("store_id", "store_name"), "store_id", "left"))
    has = F.col("inventory_id").isNotNull()
    return out.select(
        "product_id", "store_id",
        F.coalesce("quantity_on_hand", F.lit(0)).cast("int").alias("quantity_on_hand"),
        F.coalesce("quantity_stored", F.lit(0)).cast("int").alias("quantity_stored"),
        F.when(has, F.col("store_name")).otherwise(F.lit("No inventory found")).alias("store_name"))


def transferable_stock(products: DataFrame, categories: DataFrame, inventory: DataFrame,
                       stores: DataFrame) -> DataFrame:
    """Distinct (product, store) with warehouse stock, with names and barcode."""
    pairs = (inventory.filter(F.coalesce("quantity_stored", F.lit(0)) > 0)
             .select("product_id", "store_id").distinct())
    out = (pairs.join(products.select("product_id", "product_name", "category_id", "barcode"),
                      "product_id", "inner")
           .join(categories.select("category_id", "category_name"), "category_id", "left")
           .join(stores.select("store_id", "store_name"), "store_id", "left"))
    return (out.select("product_id", "product_name", "category_name",
                       F.coalesce("barcode", F.lit("N/A")).alias("barcode"),
                       "store_id", "store_name")
            .orderBy("product_name", "product_id", "store_id"))


def store_list(stores: DataFrame) -> DataFrame:
    return (stores.select("store_id", "store_name",
                          F.coalesce("store_type", F.lit("")).alias("store_type"))
            .orderBy("store_name", "store_id"))


def category_list(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name").orderBy("category_name", "category_id")


def product_cost_list(products: DataFrame) -> DataFrame:
    return (products.select("product_id", "product_name", "unit_cost")
            .orderBy(F.lower("product_name"), "product_id"))


def supplier_list(suppliers: DataFrame) -> DataFrame:
    return (suppliers.select("supplier_id", "supplier_name")
            .orderBy(F.lower("supplier_name"), "supplier_id"))


def active_customer_list(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("is_active")).select("customer_id", "full_name")
