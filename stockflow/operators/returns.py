"""Customer returns and physical stock counts, posted in bulk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import MONEY
from stockflow.functions.keys import assign_keys
from stockflow.functions.stages import Materialize, lazy

DEFAULT_RETURN_STORE = 1
DEFAULT_RETURN_USER = 0

RETURN_COLUMNS = ["seq", "status", "reason", "return_id", "invoice_id", "product_id", "store_id",
                  "quantity", "refund_amount"]


@dataclass
class ReturnPosting:
    results: DataFrame        # one row per request
    returns: DataFrame        # new return headers
    return_lines: DataFrame   # one line per accepted return
    inventory: DataFrame      # the whole inventory after the returns
    ledger: DataFrame         # new Return ledger rows
    rejects: DataFrame        # (seq, reason)
    accepted: DataFrame       # seq, product_id, store_id, quantity put back on the shelf


def original_line_prices(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Price of the lowest-numbered line of each requested (invoice, product).

    Invoices are first cut down to the ones a request names (a semi join the
    planner can broadcast from the small request side), then exploded.
    """
    wanted = requests.select("invoice_id", "product_id").distinct()
    lines = (invoices.select("invoice_id", "lines")
             .join(wanted.select("invoice_id").distinct(), "invoice_id", "left_semi")
             .select("invoice_id", F.explode("lines").alias("l"))
             .select("invoice_id", F.col("l.product_id").alias("product_id"),
                     F.col("l.line_no").alias("line_no"), F.col("l.unit_price").alias("unit_price")))
    return (lines.join(wanted, ["invoice_id", "product_id"], "left_semi")
            .groupBy("invoice_id", "product_id")
            .agg(F.min(F.struct("line_no", "unit_price")).alias("_m"))
            .select("invoice_id", "product_id", F.col("_m.unit_price").alias("line_price")))


def post_returns(returns_req: DataFrame, invoices: DataFrame, inventory: DataFrame,
                 ledger: DataFrame, existing_returns: DataFrame | None = None,
                 materialize: Materialize = lazy) -> ReturnPosting:
    """Post de-duplicated return requests (one row per seq).

    New return ids continue above ``existing_returns`` or, without that table,
    above the return numbers that the ledger's Return rows refer to.
    """
    if existing_returns is None:
        existing_returns = (ledger.filter(F.col("transaction_type") == "Return")
                            .select(F.col("reference_id").alias("return_id")))
    req = returns_req.select(
        "seq", "ts", "invoice_id", "product_id", "quantity", "notes",
        F.coalesce("store_id", F.lit(DEFAULT_RETURN_STORE)).cast("long").alias("store_id"),
        F.coalesce("user_id", F.lit(DEFAULT_RETURN_USER)).cast("long").alias("user_id"))
    prices = original_line_prices(req.filter(F.col("invoice_id").isNotNull()
                                             & F.col("product_id").isNotNull()), invoices)
    checked = req.join(prices, ["invoice_id", "product_id"], "left")
    reason = F.when(F.col("invoice_id").isNull() | F.col("product_id").isNull()
                    | F.col("quantity").isNull() | F.col("line_price").isNull(),
                    F.lit("no matching line"))
    checked = materialize(checked.withColumn("reason", reason))
    accepted = assign_keys(checked.filter(F.col("reason").isNull()), "return_id",
                           existing_returns, "return_id")
    accepted = materialize(accepted.withColumn(
        "refund_amount", (F.col("line_price") * F.col("quantity")).cast(MONEY)))
    results = (checked.select("seq", "reason", "invoice_id", "product_id", "store_id", "quantity")
               .join(accepted.select("seq", "return_id", "refund_amount"), "seq", "left")
               .withColumn("status", F.when(F.col("reason").isNull(), "accepted")
                           .otherwise("rejected"))
               .select(*RETURN_COLUMNS))
    headers = accepted.select("return_id", "invoice_id", F.col("ts").alias("return_date"),
                              F.col("refund_amount").alias("total_refund_amount"),
                              F.col("notes").alias("reason"),
                              F.col("user_id").alias("processed_by_user_id"))
    lines = accepted.select("return_id", "product_id", F.col("quantity").alias("quantity_returned"),
                            "refund_amount")
    back = (accepted.groupBy("product_id", "store_id")
            .agg(F.sum(F.col("quantity").cast("long")).alias("_back")))
    inventory_out = (inventory.join(back, ["product_id", "store_id"], "left")
                     .withColumn("quantity_on_hand",
                                 (F.col("quantity_on_hand") + F.coalesce("_back", F.lit(0))).cast("int"))
                     .select(*inventory.columns))
    ledger_rows = accepted.select(
        F.lit("Return").alias("transaction_type"), "product_id",
        F.lit(None).cast("long").alias("batch_id"), F.col("quantity").cast("int").alias("quantity"),
        F.col("return_id").alias("reference_id"), F.col("user_id").alias("created_by_id"),
        F.col("ts").alias("created_at"), F.lit("Customer Return").alias("notes"), "seq")
    ledger_out = assign_keys(ledger_rows, "transaction_id", ledger, writer="return").select(*ledger.columns)
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return ReturnPosting(results, headers, lines, inventory_out, ledger_out, rejects,
                         accepted.select("seq", "product_id", "store_id", "quantity"))


@dataclass
class StockCountPosting:
    inventory: DataFrame   # whole inventory with a ``counted`` flag
    rejects: DataFrame     # (seq, reason)


def post_stock_counts(counts: DataFrame, inventory: DataFrame) -> StockCountPosting:
    """Overwrite both quantities of counted inventory rows; the highest valid seq wins."""
    c = counts.select("seq", "ts", "product_id", "store_id", "quantity_on_hand", "quantity_stored")
    invalid = (F.col("product_id").isNull() | F.col("store_id").isNull()
               | F.col("quantity_on_hand").isNull() | F.col("quantity_stored").isNull()
               | (F.col("quantity_on_hand") < 0) | (F.col("quantity_stored") < 0))
    pairs = inventory.select("product_id", "store_id").distinct().withColumn("_row", F.lit(True))
    checked = (c.join(pairs, ["product_id", "store_id"], "left")
               .withColumn("reason", F.when(invalid, F.lit("invalid count"))
                           .when(F.col("_row").isNull(), F.lit("unknown stock row"))))
    winners = (checked.filter(F.col("reason").isNull())
               .groupBy("product_id", "store_id")
               .agg(F.max(F.struct("seq", "quantity_on_hand", "quantity_stored", "ts")).alias("_w")))
    out = (inventory.join(winners, ["product_id", "store_id"], "left")
           .select("inventory_id", "product_id", "store_id",
                   F.coalesce("_w.quantity_on_hand", "quantity_on_hand").alias("quantity_on_hand"),
                   F.when(F.col("_w").isNotNull(), F.col("_w.quantity_stored"))
                   .otherwise(F.col("quantity_stored")).alias("quantity_stored"),
                   F.coalesce("_w.ts", "last_updated").alias("last_updated"),
                   F.col("_w").isNotNull().alias("counted")))
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return StockCountPosting(out, rejects)
