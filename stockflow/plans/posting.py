"""Named posting jobs: checkouts, purchase orders, returns, transfers and stock counts.

Each ``post_*`` function returns the per-request outcome table; the matching
``write_*`` job writes every output of the posting. Writers compute the
validated and keyed requests every output shares once into the shared
checkpoint folder (``functions.stages.reliable``) instead of re-deriving them
per output; so do the purchase queries, whose parsed orders feed many
branches. Lighter single-output queries stay lazy. Keys of new rows are
derived from the input tables and the request order, so a job that stopped
part way can simply run again: it recomputes the same rows and overwrites the
same output folders, and no request is posted twice.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.stages import Materialize, lazy, reliable
from stockflow.operators import checkout, purchasing, returns, transfers
from stockflow.sources.requests import requests_of
from stockflow.sources.tables import Tables, update_by_key, write_table


def write_outputs(posting, out_dir: str) -> None:
    """Write every DataFrame field of a posting result to ``out_dir/<field>``."""
    for field in dataclasses.fields(posting):
        write_table(getattr(posting, field.name), f"{out_dir}/{field.name}")


# --- checkouts --------------------------------------------------------------------------

def checkout_posting(t: Tables, materialize: Materialize = lazy) -> checkout.CheckoutPosting:
    return checkout.post_checkouts(requests_of(t.requests, "sale"), t.products, t.customers,
                                   t.stores, t.inventory, t.invoices, t.ledger,
                                   materialize=materialize)


def post_checkouts(spark: SparkSession, base: str) -> DataFrame:
    return checkout_posting(Tables(spark, base)).results


def loyalty_after_checkouts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return checkout.loyalty_after_checkouts(checkout_posting(t), t.customers)


def inventory_after_sales(spark: SparkSession, base: str) -> DataFrame:
    return checkout_posting(Tables(spark, base)).inventory


def write_checkouts(spark: SparkSession, base: str, out_dir: str) -> None:
    write_outputs(checkout_posting(Tables(spark, base), reliable), out_dir)


def update_stock_after_sales(spark: SparkSession, base: str, stock: str) -> None:
    """Post the sales of ``base`` and bring the stock table ``stock`` up to date.

    ``stock`` was written by ``sources.tables.write_by_key``; only parts with sold products are rewritten.
    Quantities start from the inventory of ``base``, so a second run changes nothing.
    """
    posted = checkout_posting(Tables(spark, base), reliable)
    sold = posted.inventory.join(posted.stock_deltas, ["product_id", "store_id"], "left_semi")
    update_by_key(stock, sold.select(*posted.inventory.columns), "inventory_id")


# --- purchase orders --------------------------------------------------------------------

def purchase_posting(t: Tables, materialize: Materialize = reliable) -> purchasing.PurchasePosting:
    return purchasing.post_purchase_orders(requests_of(t.requests, "purchase"), t.suppliers,
                                           t.stores, t.products, t.inventory, t.invoices,
                                           t.batches, t.ledger, materialize=materialize)


def post_purchase_orders(spark: SparkSession, base: str) -> DataFrame:
    return purchase_posting(Tables(spark, base)).results


def purchase_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return purchase_posting(Tables(spark, base)).lines


def inventory_after_receipts(spark: SparkSession, base: str) -> DataFrame:
    return purchase_posting(Tables(spark, base)).inventory


def write_purchase_orders(spark: SparkSession, base: str, out_dir: str) -> None:
    write_outputs(purchase_posting(Tables(spark, base), reliable), out_dir)


# --- returns ----------------------------------------------------------------------------

def return_posting(t: Tables, materialize: Materialize = lazy) -> returns.ReturnPosting:
    return returns.post_returns(requests_of(t.requests, "return"), t.invoices, t.inventory, t.ledger,
                                materialize=materialize)


def post_returns(spark: SparkSession, base: str) -> DataFrame:
    return return_posting(Tables(spark, base)).results


def write_returns(spark: SparkSession, base: str, out_dir: str) -> None:
    write_outputs(return_posting(Tables(spark, base), reliable), out_dir)


# --- sales, purchases and returns together ----------------------------------------------

def document_postings(t: Tables, materialize: Materialize = reliable) -> tuple[checkout.CheckoutPosting, purchasing.PurchasePosting, returns.ReturnPosting]:
    return checkout_posting(t, materialize), purchase_posting(t, materialize), return_posting(t, materialize)


def document_summary(sales: checkout.CheckoutPosting, purchases: purchasing.PurchasePosting, refunds: returns.ReturnPosting) -> DataFrame:
    """One row per accepted request: its new document, amount, and what it adds to the ledger."""
    def units(lines: DataFrame, sign: int) -> DataFrame:
        return lines.groupBy("seq").agg(F.count("*").alias("ledger_rows"), (sign * F.sum(F.col("quantity").cast("long"))).alias("units"))

    parts = []
    for kind, results, key, amount, lines, sign in (
            ("sale", sales.results, "invoice_id", "total_amount", sales.sold, -1),
            ("purchase", purchases.results, "invoice_id", "total_amount", purchases.lines, 1),
            ("return", refunds.results, "return_id", "refund_amount", refunds.accepted, 1)):
        parts.append(results.filter("status = 'accepted'").join(units(lines, sign), "seq").select(
            "seq", F.lit(kind).alias("kind"), F.col(key).alias("document_id"), F.col(amount).alias("total_amount"), "ledger_rows", "units"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def post_all_documents(spark: SparkSession, base: str) -> DataFrame:
    """Post every sale, purchase and return of the log; no two documents share an id."""
    return document_summary(*document_postings(Tables(spark, base)))


def write_all_documents(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the invoice history and the ledger with all new rows, returns with their lines, and rejects.

    Ids follow from the input, so a run that stopped can start again and posts nothing twice.
    """
    t = Tables(spark, base)
    sales, purchases, refunds = document_postings(t)
    write_table(t.invoices.unionByName(sales.invoices).unionByName(purchases.invoices), f"{out_dir}/invoices")
    write_table(t.ledger.unionByName(sales.ledger).unionByName(purchases.ledger).unionByName(refunds.ledger), f"{out_dir}/ledger")
    write_table(refunds.returns, f"{out_dir}/returns")
    write_table(refunds.return_lines, f"{out_dir}/return_lines")
    rejects = [p.rejects.withColumn("kind", F.lit(kind)) for kind, p in (("sale", sales), ("purchase", purchases), ("return", refunds))]
    write_table(rejects[0].unionByName(rejects[1]).unionByName(rejects[2]), f"{out_dir}/rejects")


# --- shelf transfers --------------------------------------------------------------------

def transfer_posting(t: Tables, materialize: Materialize = lazy) -> transfers.TransferPosting:
    return transfers.post_shelf_transfers(requests_of(t.requests, "transfer"), t.inventory,
                                          t.batches, t.ledger, materialize=materialize)


def post_shelf_transfers(spark: SparkSession, base: str) -> DataFrame:
    return transfer_posting(Tables(spark, base)).results


def write_shelf_transfers(spark: SparkSession, base: str, out_dir: str) -> None:
    write_outputs(transfer_posting(Tables(spark, base), reliable), out_dir)


# --- stock counts -----------------------------------------------------------------------

def stock_count_posting(t: Tables) -> returns.StockCountPosting:
    return returns.post_stock_counts(requests_of(t.requests, "stock_count"), t.inventory)


def post_stock_counts(spark: SparkSession, base: str) -> DataFrame:
    return stock_count_posting(Tables(spark, base)).inventory


def write_stock_counts(spark: SparkSession, base: str, out_dir: str) -> None:
    posting = stock_count_posting(Tables(spark, base))
    write_table(posting.inventory.drop("counted"), f"{out_dir}/inventory")
    write_table(posting.rejects, f"{out_dir}/rejects")

