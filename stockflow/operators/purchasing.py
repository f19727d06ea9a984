"""Supplier purchase orders posted in bulk from raw JSON item lists.

Each order's ``items_json`` is parsed once with ``from_json`` (keys in
PascalCase or camelCase, values read as text and cast with ``try_cast``),
validated, merged per product, and turned into a Purchase invoice, its lines,
one Active batch per line, stock receipts and Receipt ledger rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expressions import MONEY
from stockflow.functions.keys import assign_keys
from stockflow.functions.stages import Materialize, lazy

# Item keys in the two accepted spellings; PascalCase wins when both appear.
PASCAL_KEYS = ("ProductId", "Quantity", "UnitCost")
CAMEL_KEYS = ("productId", "quantity", "unitCost")


def _item_schema(keys: tuple[str, ...]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in keys]))
DEFAULT_PAYMENT = "Cash"

RESULT_COLUMNS = ["seq", "status", "reason", "invoice_id", "supplier_id", "store_id",
                  "payment_method", "line_count", "total_amount"]


def parse_items(orders: DataFrame) -> DataFrame:
    """Per order: ``_items`` (array of product text, quantity, cost) and ``_parse`` reason.

    ``_parse`` is 'bad items' when the text is null, blank, malformed, not an
    array or empty, and 'bad product id' when any id is not an integer once
    blanks are trimmed.
    """
    text = F.col("items_json")
    # One array and nothing around it but JSON white space. The parser skips what follows a
    # value, so the text is also read as a member of an object and as the one item of an
    # array: anything after it breaks one of the two.
    is_array = text.rlike(r"(?s)^[ \t\r\n]*\[.*\][ \t\r\n]*$") & F.from_json(
        F.concat(F.lit('{"a":'), text, F.lit(',"z":1}')), "a string, z int")["z"].isNotNull() & (
        F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1)
    # JSON keys match case-sensitively, but struct fields resolve without
    # case, so each spelling gets its own parse; both arrays align by position.
    pascal = F.when(is_array, F.from_json(text, _item_schema(PASCAL_KEYS)))
    camel = F.when(is_array, F.from_json(text, _item_schema(CAMEL_KEYS)))
    # Zip first so each parse runs once per order, not once per item.
    pairs = F.arrays_zip(pascal.alias("p"), camel.alias("c"))

    def pick(pc):
        x, y = pc["p"], pc["c"]
        return F.when(x.isNotNull(), F.struct(
            *[F.coalesce(x[a], y[b]).alias(name) for a, b, name in
              zip(PASCAL_KEYS, CAMEL_KEYS, ("pid_text", "qty_text", "cost_text"))]))

    out = orders.withColumn("_items", F.transform(pairs, pick))
    n = F.size("_items")
    bad_items = (F.col("_items").isNull() | (n <= 0)
                 | F.exists("_items", lambda x: x.isNull()))
    bad_id = F.exists("_items", lambda x: F.trim(x["pid_text"]).try_cast("long").isNull())
    return out.withColumn("_parse", F.when(bad_items, F.lit("bad items"))
                          .when(bad_id, F.lit("bad product id")))


def _item_rows(orders: DataFrame) -> DataFrame:
    """One row per parsed item: seq, pos, product_id, quantity, unit_cost."""
    return (orders.select("seq", F.posexplode("_items").alias("pos", "it"))
            .select("seq", "pos",
                    F.trim("it.pid_text").try_cast("long").alias("product_id"),
                    F.col("it.qty_text").try_cast("int").alias("quantity"),
                    F.col("it.cost_text").try_cast("decimal(18,2)").alias("unit_cost")))


def merge_items(items: DataFrame) -> DataFrame:
    """Kept items (quantity >= 1, cost > 0) merged per (seq, product).

    Quantities add and the first kept cost in array order wins; lines are
    numbered by the array position of each product's first kept item. A sum
    beyond the column's range is null, and its order is refused.
    """
    kept = items.filter((F.col("quantity") >= 1) & (F.col("unit_cost") > 0))
    first = F.min(F.struct(F.col("pos"), F.col("unit_cost").alias("c")))
    merged = (kept.groupBy("seq", "product_id")
              .agg(F.sum(F.col("quantity").cast("long")).try_cast("int").alias("quantity"),
                   first.alias("_f"))
              .select("seq", "product_id", "quantity", F.col("_f.c").alias("unit_cost"),
                      F.col("_f.pos").alias("_pos")))
    number = F.row_number().over(Window.partitionBy("seq").orderBy("_pos"))
    return (merged.withColumn("line_no", number.cast("int"))
            .withColumn("subtotal", (F.col("quantity") * F.col("unit_cost")).try_cast(MONEY))
            .select("seq", "line_no", "product_id", "quantity", "unit_cost", "subtotal"))


@dataclass
class PurchasePosting:
    results: DataFrame     # one row per request
    lines: DataFrame       # merged lines of accepted orders (seq, line_no, product_id, ...)
    invoices: DataFrame    # new Purchase invoices with their lines array
    batches: DataFrame     # one new Active batch per line
    inventory: DataFrame   # the whole inventory after receipts
    ledger: DataFrame      # new Receipt ledger rows
    rejects: DataFrame     # (seq, reason)
    receipts: DataFrame    # seq, ts, product_id, store_id, quantity, batch_id of every received line


def post_purchase_orders(purchases: DataFrame, suppliers: DataFrame, stores: DataFrame,
                         products: DataFrame, inventory: DataFrame, invoices: DataFrame,
                         batches: DataFrame, ledger: DataFrame,
                         materialize: Materialize = lazy, closed: DataFrame | None = None) -> PurchasePosting:
    """Post de-duplicated purchase requests (one row per seq).

    ``closed`` (supplier_id, closed_at) names suppliers that are deleted while requests apply:
    orders with a higher seq don't know them.

    ``materialize`` is applied to the intermediates every output shares.
    """
    orders = materialize(parse_items(purchases.select("seq", "ts", "user_id", "supplier_id",
                                                      "store_id", "payment_method", "items_json")))
    items = _item_rows(orders.filter(F.col("_parse").isNull()))
    unknown_product = (items.select("seq", "product_id")
                       .join(products.select("product_id"), "product_id", "left_anti")
                       .select("seq").distinct().withColumn("_bad_product", F.lit(True)))
    merged = materialize(merge_items(items))
    counts = merged.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("_lines"),
                                       F.sum("subtotal").try_cast(MONEY).alias("_total"),
                                       F.bool_or(F.col("subtotal").isNull()).alias("_too_large"))
    if closed is None:
        known_supplier = suppliers.select("supplier_id", F.lit(True).alias("_sup"))
    else:
        known_supplier = suppliers.select("supplier_id").join(closed, "supplier_id", "left").withColumn("_sup", F.lit(True))
    open_still = F.lit(True) if closed is None else F.col("closed_at").isNull() | (F.col("seq") < F.col("closed_at"))
    checked = (orders.join(known_supplier, "supplier_id", "left").withColumn("_sup", F.when(open_still, F.col("_sup")))
               .join(stores.select("store_id", F.lit(True).alias("_store")), "store_id", "left")
               .join(unknown_product, "seq", "left")
               .join(counts, "seq", "left"))
    header_bad = (F.col("supplier_id").isNull() | (F.col("supplier_id") <= 0)
                  | F.col("store_id").isNull() | (F.col("store_id") <= 0))
    reason = (F.when(F.col("user_id").isNull(), F.lit("no user"))
              .when(header_bad, F.lit("bad header"))
              .when(F.col("_parse").isNotNull(), F.col("_parse"))
              .when(F.col("_sup").isNull() | F.col("_store").isNull()
                    | F.coalesce("_bad_product", F.lit(False)), F.lit("unknown key"))
              .when((F.coalesce("_lines", F.lit(0)) == 0) | F.col("_too_large") | F.col("_total").isNull(),
                    F.lit("bad items")))
    checked = materialize(checked.withColumn("reason", reason))

    accepted = assign_keys(checked.filter(F.col("reason").isNull()), "invoice_id", invoices, writer="purchase")
    accepted = accepted.select(
        "seq", "ts", "invoice_id", "supplier_id", "store_id", "user_id",
        F.coalesce("payment_method", F.lit(DEFAULT_PAYMENT)).alias("payment_method"),
        F.col("_lines").alias("line_count"), F.col("_total").alias("total_amount"),
        F.concat(F.lit("PO-"), F.date_format("ts", "yyyyMMddHHmmss"), F.lit("-"),
                 F.col("invoice_id").cast("string")).alias("invoice_number"))
    accepted = materialize(accepted)
    results = (checked.select("seq", "reason", "supplier_id", "store_id")
               .join(accepted.select("seq", "invoice_id", "payment_method", "line_count",
                                     "total_amount"), "seq", "left")
               .withColumn("status", F.when(F.col("reason").isNull(), "accepted")
                           .otherwise("rejected"))
               .select(*RESULT_COLUMNS))

    lines = merged.join(accepted.select("seq", "invoice_id", "invoice_number", "store_id",
                                        "user_id", "ts"), "seq", "inner")
    line_struct = F.struct("line_no", "product_id", "quantity",
                           F.col("unit_cost").alias("unit_price"), "subtotal",
                           F.col("unit_cost").alias("cost_at_sale"))
    arrays = lines.groupBy("invoice_id").agg(F.array_sort(F.collect_list(line_struct)).alias("lines"))
    invoices_out = accepted.join(arrays, "invoice_id", "left").select(
        "invoice_id", "invoice_number", F.lit("Purchase").alias("invoice_type"),
        F.col("ts").alias("invoice_date"), "payment_method", "user_id", "store_id",
        F.lit(None).cast("long").alias("customer_id"), "supplier_id", "total_amount",
        F.lit(None).cast(MONEY).alias("total_tax"), "lines",
        F.lit(None).cast(invoices.schema["delivery"].dataType).alias("delivery"))

    batch_rows = materialize(assign_keys(lines, "batch_id", batches, order=["seq", "line_no"]))
    batches_out = batch_rows.select(
        "batch_id", "product_id", "store_id",
        F.concat(F.lit("BATCH-"), F.date_format("ts", "yyyyMMddHHmmss"), F.lit("-"),
                 F.col("product_id").cast("string"), F.lit("-"),
                 F.col("batch_id").cast("string")).alias("batch_number"),
        F.lit(None).cast("timestamp_ntz").alias("production_date"),
        F.lit(None).cast("timestamp_ntz").alias("expiry_date"),
        F.col("quantity").alias("received_quantity"), F.col("quantity").alias("remaining_quantity"),
        F.col("invoice_id").alias("supplier_invoice_id"), F.col("ts").alias("received_date"),
        F.lit("Active").alias("status"))

    inventory_out = receive_into_inventory(inventory, lines)

    ledger_rows = batch_rows.select(
        F.lit("Receipt").alias("transaction_type"), "product_id", "batch_id",
        F.col("quantity").cast("int").alias("quantity"), F.col("invoice_id").alias("reference_id"),
        F.col("user_id").alias("created_by_id"), F.col("ts").alias("created_at"),
        F.concat(F.lit("Purchase from supplier - Invoice #"), F.col("invoice_number")).alias("notes"),
        "seq", "line_no")
    ledger_out = assign_keys(ledger_rows, "transaction_id", ledger, order=["seq", "line_no"],
                             writer="purchase").select(*ledger.columns)
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return PurchasePosting(results, merged.join(accepted.select("seq"), "seq", "left_semi"),
                           invoices_out, batches_out, inventory_out, ledger_out, rejects,
                           batch_rows.select("seq", "ts", "product_id", "store_id", "quantity", "batch_id"))


def receive_into_inventory(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Add received quantities to on hand, inserting rows for new (product, store) pairs.

    ``lines``: seq, ts, product_id, store_id, quantity of accepted orders.
    Touched rows take ``last_updated`` from the highest-seq order touching
    them; a null on hand stays null; new rows start with stored 0.
    """
    received = (lines.groupBy("product_id", "store_id")
                .agg(F.sum(F.col("quantity").cast("long")).alias("_received"),
                     F.max(F.struct("seq", "ts")).alias("_last")))
    existing = (inventory.join(received, ["product_id", "store_id"], "left")
                .select("inventory_id", "product_id", "store_id",
                        (F.col("quantity_on_hand") + F.coalesce("_received", F.lit(0)))
                        .cast("int").alias("quantity_on_hand"),
                        "quantity_stored",
                        F.coalesce(F.col("_last.ts"), F.col("last_updated")).alias("last_updated")))
    new_pairs = received.join(inventory.select("product_id", "store_id"),
                              ["product_id", "store_id"], "left_anti")
    new_rows = assign_keys(new_pairs.withColumn("seq", F.col("_last.seq")), "inventory_id", inventory,
                           order=["seq", "product_id", "store_id"], writer="purchase")
    new_rows = new_rows.select("inventory_id", "product_id", "store_id",
                               F.col("_received").cast("int").alias("quantity_on_hand"),
                               F.lit(0).cast("int").alias("quantity_stored"),
                               F.col("_last.ts").alias("last_updated"))
    return existing.unionByName(new_rows)
