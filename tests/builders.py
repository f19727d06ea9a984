"""Build small typed tables for tests from plain Python rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockflow.schemas import TABLES


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with ``name``'s schema; columns missing from a row are null."""
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def D(x: str) -> Decimal:
    return Decimal(x)


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


class Example:
    """The small shop used across tests.

    Stores 1 North and 2 South; categories 1 Dairy, 2 Tools, 3 Empty; five
    products (Hammer is soft-deleted, Nails has no stock row); six batches.
    """

    AS_OF = T("2024-01-10 00:00:00")

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.stores = table(spark, "stores", [
            {"store_id": 1, "store_name": "North"}, {"store_id": 2, "store_name": "South"}])
        self.categories = table(spark, "categories", [
            {"category_id": 1, "category_name": "Dairy"}, {"category_id": 2, "category_name": "Tools"},
            {"category_id": 3, "category_name": "Empty"}])
        prods = [(1, "Milk", 1, "6.00", "10.00", 10, False), (2, "Cheese", 1, "12.00", "19.99", 5, False),
                 (3, "Hammer", 2, "30.00", "50.00", 4, True), (4, "Nails", 2, "0.50", "0.75", 20, False),
                 (5, "Yogurt", 1, "1.00", "2.00", 10, False)]
        self.products = table(spark, "products", [
            {"product_id": p, "product_name": n, "barcode": f"BC{p}", "category_id": c,
             "unit_cost": D(cost), "unit_price": D(price), "reorder_level": r, "is_deleted": d}
            for p, n, c, cost, price, r, d in prods])
        inv = [(1, 1, 5, 10), (1, 2, 15, 0), (2, 1, 3, 0), (2, 2, 0, 8), (3, 1, 7, 0), (5, 1, -2, 0)]
        self.inventory = table(spark, "inventory", [
            {"inventory_id": 10 * p + s, "product_id": p, "store_id": s, "quantity_on_hand": q,
             "quantity_stored": st, "last_updated": T("2024-01-01 00:00:00")} for p, s, q, st in inv])
        bat = [(1, "B1", 1, 1, "2024-01-10", 4, "Active"), (2, "B10", 1, 1, "2024-02-09", 6, "Active"),
               (3, None, 2, 2, "2024-01-20", 8, "Active"), (4, "B4", 1, 1, None, 3, "Active"),
               (5, "B5", 5, 1, "2024-01-15", 0, "Depleted"), (6, "B6", 2, 1, "2024-01-09", 0, None)]
        self.batches = table(spark, "batches", [
            {"batch_id": b, "batch_number": n, "product_id": p, "store_id": s,
             "expiry_date": T(e) if e else None, "received_quantity": 10, "remaining_quantity": rem,
             "received_date": T("2023-12-01 00:00:00") + dt.timedelta(days=b), "status": st}
            for b, n, p, s, e, rem, st in bat])
        self.customers = table(spark, "customers", [
            {"customer_id": 1, "full_name": "Ann", "loyalty_points": 0, "is_active": True,
             "created_at": T("2023-01-01 00:00:00")}])
        self.alerts = table(spark, "alerts", [])
        self.invoices = table(spark, "invoices", [])
        self.ledger = table(spark, "inventory_transactions", [])

    def requests(self, rows: list[dict]) -> DataFrame:
        base = {"ts": self.AS_OF}
        return table(self.spark, "requests", [{**base, **r} for r in rows])
