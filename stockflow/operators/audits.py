"""Audits and analytics over invoices, products and the ledger.

Checks that look inside one invoice use Spark's array functions on the
``lines`` column, so they run row by row with no shuffle. Aggregates rely on
partial (map-side) aggregation, which keeps hot stores and products cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_TOTAL = T.DecimalType(28, 2)
DIFF = T.DecimalType(29, 2)

# Relative standard deviation for distinct-count sketches: about 1% error,
# far inside the 5% the buyer counts allow.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / 10000 ranks.
QUANTILE_ACCURACY = 10000
# Share of units sold from which a product is reported as a best seller.
TOP_SELLER_SHARE = 0.01


def invoice_total_mismatches(invoices: DataFrame) -> DataFrame:
    """Invoices whose total disagrees with their lines, or with bad line arithmetic."""
    lines = F.coalesce(F.col("lines"), F.array())
    total = F.aggregate(lines, F.lit(0).cast(LINES_TOTAL),
                        lambda acc, x: (acc + F.coalesce(x["subtotal"], F.lit(0))).cast(LINES_TOTAL))
    bad = F.size(F.filter(lines, lambda x: (
        x["subtotal"].isNull() | x["quantity"].isNull() | x["unit_price"].isNull()
        | (x["subtotal"] != x["quantity"] * x["unit_price"]))))
    rows = invoices.select("invoice_id", "invoice_type", "total_amount",
                           total.alias("lines_total"), F.size(lines).alias("line_count"),
                           bad.alias("bad_lines"))
    return (rows.filter((F.col("total_amount") != F.col("lines_total")) | (F.col("bad_lines") > 0))
            .select("invoice_id", "invoice_type", "total_amount", "lines_total",
                    F.col("line_count").cast("int"), F.col("bad_lines").cast("int"),
                    (F.col("total_amount") - F.col("lines_total")).cast(DIFF).alias("difference")))


def barcode_key(col: F.Column) -> F.Column:
    """Barcode without surrounding white space, lower-cased; null when blank."""
    key = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def duplicate_barcodes(products: DataFrame) -> DataFrame:
    """Barcode keys held by two or more products, with those product ids ascending."""
    keyed = products.select(barcode_key(F.col("barcode")).alias("barcode_key"), "product_id")
    return (keyed.filter(F.col("barcode_key").isNotNull())
            .groupBy("barcode_key")
            .agg(F.count(F.lit(1)).cast("long").alias("product_count"),
                 F.array_sort(F.collect_list("product_id")).alias("product_ids"))
            .filter(F.col("product_count") >= 2))


def ledger_movement_summary(ledger: DataFrame) -> DataFrame:
    """Movement counts and net quantity per product, type and calendar month."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return (ledger.groupBy("product_id", "transaction_type", month)
            .agg(F.count(F.lit(1)).cast("long").alias("movement_count"),
                 F.sum("quantity").cast("long").alias("net_quantity")))


def _sales(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("invoice_type") == "Sale")


def approx_distinct_buyers_by_store(invoices: DataFrame) -> DataFrame:
    """Sale count and a HyperLogLog++ estimate of distinct identified customers per store."""
    return (_sales(invoices).groupBy("store_id")
            .agg(F.count(F.lit(1)).cast("long").alias("invoice_count"),
                 F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("estimated_customers")))


def approx_basket_value_quantiles(invoices: DataFrame) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of Sale totals per store."""
    pct = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    money = T.DecimalType(18, 2)
    return (_sales(invoices).groupBy("store_id")
            .agg(F.count(F.lit(1)).cast("long").alias("invoice_count"), pct.alias("_p"))
            .select("store_id", "invoice_count", F.col("_p")[0].cast(money).alias("p50"),
                    F.col("_p")[1].cast(money).alias("p90"), F.col("_p")[2].cast(money).alias("p99")))


def approx_top_selling_products(invoices: DataFrame) -> DataFrame:
    """Products whose share of units sold on Sale lines is at least one percent.

    Units per product are summed with partial aggregation (a product on a
    third of all lines still reaches the shuffle as one row per map task);
    the grand total is one more aggregate over that per-product table.
    """
    lines = _sales(invoices).select(F.explode("lines").alias("l")).select(
        F.col("l.product_id").alias("product_id"), F.col("l.quantity").alias("quantity"))
    per_product = (lines.groupBy("product_id")
                   .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))
    total = per_product.agg(F.sum("units").alias("_total"))
    return (per_product.crossJoin(total)
            .filter(F.col("units") >= F.col("_total") * F.lit(TOP_SELLER_SHARE))
            .select("product_id", F.col("units").cast("double").alias("estimated_quantity")))
