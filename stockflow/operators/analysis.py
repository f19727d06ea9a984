"""Purchasing, profit and basket analysis, and checks of references between tables.

Lines are summed per product before any join, so a product on a third of all lines
reaches the shuffle as a few rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expressions import as_datetime, between_times, lit_ts

SALES_WINDOW = dt.timedelta(days=30)
TOTAL, PROFIT = T.DecimalType(28, 2), T.DecimalType(29, 2)

# (table, column, table that the column refers to); columns of invoice lines start with "lines.".
REFERENCES = (
    ("products", "category_id", "categories"),
    ("inventory", "product_id", "products"),
    ("inventory", "store_id", "stores"),
    ("batches", "product_id", "products"),
    ("batches", "store_id", "stores"),
    ("batches", "supplier_invoice_id", "invoices"),
    ("inventory_transactions", "product_id", "products"),
    ("inventory_transactions", "batch_id", "batches"),
    ("inventory_transactions", "created_by_id", "staff"),
    ("invoices", "lines.product_id", "products"),
    ("invoices", "store_id", "stores"),
    ("invoices", "customer_id", "customers"),
    ("invoices", "supplier_id", "suppliers"),
    ("invoices", "user_id", "staff"),
    ("staff", "store_id", "stores"),
)


def _lines(invoices: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Lines of the invoices of one type, with the given columns of their invoice."""
    return invoices.filter(F.col("invoice_type") == kind).select(*columns, F.inline("lines"))


def purchase_proposals(inventory: DataFrame, products: DataFrame, invoices: DataFrame,
                       as_of: dt.datetime | str) -> DataFrame:
    """Stock rows at or below reorder level, with what sold lately and the latest purchase."""
    stored = F.coalesce("quantity_stored", F.lit(0)).cast("long")
    shortfall = F.col("reorder_level").cast("long") - F.col("quantity_on_hand") - stored
    live = products.filter(~F.col("is_deleted")).select("product_id", "reorder_level")
    low = (inventory.join(live, "product_id")
           .filter(F.col("quantity_on_hand") <= F.col("reorder_level"))
           .withColumn("shortfall", F.greatest(shortfall, F.lit(0).cast("long"))))

    before = F.col("invoice_date") < lit_ts(as_of)
    recent = before & (F.col("invoice_date") >= lit_ts(as_datetime(as_of) - SALES_WINDOW))
    sold = (_lines(invoices.filter(recent), "Sale", "store_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold")))
    # Structs compare field by field, so the largest is the latest line; the lowest line number wins ties.
    latest = F.max(F.struct("invoice_date", "invoice_id", (-F.col("line_no")).alias("order"), "supplier_id", "unit_price"))
    bought = (_lines(invoices.filter(before), "Purchase", "invoice_date", "invoice_id", "supplier_id")
              .groupBy("product_id").agg(latest.alias("latest")))
    return (low.join(sold, ["store_id", "product_id"], "left").join(bought, "product_id", "left")
            .select("inventory_id", "store_id", "product_id", "quantity_on_hand", "quantity_stored",
                    "reorder_level", "shortfall", F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                    F.col("latest.supplier_id").alias("supplier_id"), F.col("latest.unit_price").alias("last_cost"),
                    F.col("latest.invoice_date").alias("last_purchase")))


def profit_analysis(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit of sold products per calendar month.

    A line without a cost of its own takes the product's. Such lines are summed apart, so
    products are joined with one row per product and month and not with every line.
    """
    own = F.col("cost_at_sale").isNotNull()
    month = F.trunc(F.to_date("invoice_date"), "month").alias("month")

    def total(value: F.Column, where: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    sums = (_lines(invoices, "Sale", "invoice_date").dropna(subset=["product_id", "quantity", "subtotal"])
            .groupBy("product_id", month)
            .agg(total(F.col("quantity"), own).alias("units"), total(F.col("quantity"), ~own).alias("open_units"),
                 total(F.col("subtotal"), own).alias("revenue"), total(F.col("subtotal"), ~own).alias("open_revenue"),
                 total(F.col("quantity") * F.col("cost_at_sale"), own).alias("cost"), F.count_if(~own).alias("open_lines")))
    known = F.col("unit_cost").isNotNull()
    rows = (sums.join(products.select("product_id", "category_id", "unit_cost"), "product_id", "left")
            .select("product_id", "month", "category_id",
                    (F.col("units") + F.when(known, F.col("open_units")).otherwise(0)).cast("long").alias("units"),
                    (F.col("revenue") + F.when(known, F.col("open_revenue")).otherwise(0)).cast(TOTAL).alias("revenue"),
                    (F.col("cost") + F.when(known, F.col("open_units") * F.col("unit_cost")).otherwise(0)).cast(TOTAL).alias("cost"),
                    F.when(known, 0).otherwise(F.col("open_lines")).cast("long").alias("uncosted_lines")))
    profit = (F.col("revenue") - F.col("cost")).cast(PROFIT)
    margin = F.when(F.col("revenue") != 0, profit.cast("double") / F.col("revenue").cast("double"))
    return rows.select("product_id", "month", "category_id", "units", "revenue", "cost",
                       profit.alias("profit"), margin.alias("margin"), "uncosted_lines")


def _uses(table: str, column: str, target: str) -> F.Column:
    """The values of a column as an array of (reference, target, key); empty where a row has no lines."""
    keys = F.coalesce(F.col(column), F.array().cast("array<bigint>")) if column.startswith("lines.") else F.array(column)
    return F.transform(keys, lambda key: F.struct(
        F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target"), key.alias("key")))


def _references(tables: dict[str, DataFrame]) -> DataFrame:
    """(reference, target, row_id, key) of every value that refers to another table; one scan per table."""
    every = None
    for name in dict.fromkeys(table for table, _, _ in REFERENCES):
        uses = F.concat(*(_uses(*reference) for reference in REFERENCES if reference[0] == name))
        rows = tables[name].select(F.col(tables[name].columns[0]).alias("row_id"), F.inline(uses))
        every = rows if every is None else every.unionByName(rows)
    return every.filter(F.col("key").isNotNull())


def _records(tables: dict[str, DataFrame]) -> DataFrame:
    """(target, key) of every record that may be referred to."""
    every = None
    for name in dict.fromkeys(target for _, _, target in REFERENCES):
        keys = tables[name].select(F.lit(name).alias("target"), F.col(tables[name].columns[0]).alias("key"))
        every = keys if every is None else every.unionByName(keys)
    return every.distinct()


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row whose key names no record: the reference, the row's own id and the missing key."""
    return (_references(tables).join(_records(tables), ["target", "key"], "left_anti")
            .select("reference", "row_id", F.col("key").alias("missing_key")))


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Checked rows, orphan rows and distinct missing keys of each reference, clean ones included."""
    spark = tables["products"].sparkSession
    names = spark.createDataFrame([(f"{t}.{c}", target) for t, c, target in REFERENCES], "reference string, target string")
    uses = _references(tables).groupBy("reference", "target", "key").agg(F.count("*").alias("rows"))
    found = uses.join(_records(tables).withColumn("found", F.lit(True)), ["target", "key"], "left")
    missing = F.col("found").isNull()
    counts = found.groupBy("reference").agg(F.sum("rows").alias("checked_rows"),
                                            F.sum(F.when(missing, F.col("rows"))).alias("orphan_rows"),
                                            F.count_if(missing).alias("orphan_keys"))
    return names.join(counts, "reference", "left").select("reference", "target", *(
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("checked_rows", "orphan_rows", "orphan_keys")))


def products_bought_together(invoices: DataFrame) -> DataFrame:
    """Pairs of products sold on one invoice, with their lift over chance.

    Pairs are made inside each invoice and counted before the shuffle.
    """
    sales = invoices.filter(F.col("invoice_type") == "Sale")
    ids = F.array_sort(F.array_distinct(F.filter("lines.product_id", lambda p: p.isNotNull())))
    baskets = sales.select(ids.alias("ids"))
    single = baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count("*").alias("invoices"))
    pairs = (baskets.select("ids", F.posexplode("ids").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("invoices_together")))
    expected = F.col("invoices_a").cast("double") * F.col("invoices_b")
    return (pairs.join(single.toDF("product_a", "invoices_a"), "product_a")
            .join(single.toDF("product_b", "invoices_b"), "product_b")
            .crossJoin(sales.agg(F.count("*").alias("n")))
            .select("product_a", "product_b", "invoices_together", "invoices_a", "invoices_b",
                    (F.col("invoices_together").cast("double") * F.col("n") / expected).alias("lift")))


def forecast_demand(invoices: DataFrame, as_of: dt.datetime, days: int = 28) -> DataFrame:
    """Units that each store will sell of each product in the ``days`` from ``as_of`` on.

    A product sells in few of a store's weeks, so its own past is a noisy guide and its last weeks
    a worse one. The forecast is the mean of two daily rates over the whole history: what the
    store sold of the product, and what it would have sold had its total sales been split as
    the whole chain's are. Only sales before ``as_of`` count.
    """
    past = between_times(invoices.filter(F.col("invoice_type") == "Sale"), "invoice_date", end=as_of)
    lines = past.select("store_id", "invoice_date", F.explode("lines").alias("l")).select("store_id", "invoice_date", "l.product_id", "l.quantity")
    sold = (lines.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1)).groupBy("store_id", "product_id")
            .agg(F.sum(F.col("quantity").cast("long")).alias("units"), F.min("invoice_date").alias("first")))
    by_store = sold.groupBy("store_id").agg(F.sum("units").alias("store_units"))
    by_product = sold.groupBy("product_id").agg(F.sum("units").alias("product_units"))
    whole = sold.agg(F.sum("units").alias("all_units"), F.greatest(
        F.datediff(lit_ts(as_of), F.min("first")), F.lit(1)).alias("past_days"))
    expected = F.col("store_units") * F.col("product_units") / F.col("all_units")
    return (sold.join(by_store, "store_id").join(by_product, "product_id").crossJoin(whole).select(
        "store_id", "product_id", ((F.col("units") + expected) / 2 * days / F.col("past_days")).cast("double").alias("forecast_units")))
