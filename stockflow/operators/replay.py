"""Replay a request log against the tables: every request, in ``seq`` order across kinds.

Each request sees the state that all earlier ones left. Few rules need more than their own
kind's requests for that, so each kind keeps its own bulk operator, and only what crosses kinds is
handed over, as the ``seq`` from which it holds:

- a supplier is deleted only if no order came first, and later orders don't know it;
- sold lines keep the product's cost at that moment;
- a user can't be deleted once they have sold, bought or moved anything, or as long as a ledger
  row of theirs is left;
- stock counts, sales, receipts, returns, transfers and batch status changes of a product
  meet in ``operators/stock_log.py``.

Ids in requests name records of the given tables only. Shared intermediates are stored in the
checkpoint folder; the largest tables are read where they lie and never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.stages import Materialize, reliable
from stockflow.operators import catalog_changes as C
from stockflow.operators import checkout, purchasing, returns, stock_log, transfers
from stockflow.operators import masterdata as M
from stockflow.sources.requests import REQUEST_KINDS, UNKNOWN_KIND, distinct_requests, requests_of

STOCK_KINDS = ("purchase", "sale", "return", "batch_expire", "batch_deplete", "transfer",
               "stock_count")


@dataclass
class Shop:
    """The tables that requests apply to."""

    stores: DataFrame
    categories: DataFrame
    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame
    staff: DataFrame
    inventory: DataFrame
    batches: DataFrame
    invoices: DataFrame
    ledger: DataFrame


@dataclass
class Posted:
    """What the stock-moving requests leave and add."""

    inventory: DataFrame       # the whole tables afterwards
    batches: DataFrame
    customers: DataFrame
    invoices: DataFrame        # new rows
    returns: DataFrame
    return_lines: DataFrame
    ledger: DataFrame
    rejects: DataFrame         # (seq, reason)


@dataclass
class Replayed:
    shop: Shop                 # the final tables; invoices and ledger with their new rows
    invoices: DataFrame        # new rows
    returns: DataFrame
    return_lines: DataFrame
    price_history: DataFrame
    deliveries: DataFrame      # the state of every delivery
    rejects: DataFrame         # seq, kind, reason


def union(first: DataFrame, *more: DataFrame) -> DataFrame:
    for table in more:
        first = first.unionByName(table)
    return first


def post_stock_requests(requests: DataFrame, shop: Shop, deleted_rows: DataFrame | None = None, closed_suppliers: DataFrame | None = None,
                        cost_changes: DataFrame | None = None, keep: Materialize = reliable) -> Posted:
    """Post sales, purchases, returns, transfers, counts and batch status changes in ``seq`` order.

    ``deleted_rows`` (inventory_id, deleted_at), ``closed_suppliers`` (supplier_id, closed_at) and
    ``cost_changes`` (seq, product_id, unit_cost) are what other requests change meanwhile.
    """
    if deleted_rows is None:
        deleted_rows = shop.inventory.sparkSession.createDataFrame([], "inventory_id long, deleted_at long")
    bought = purchasing.post_purchase_orders(requests_of(requests, "purchase"), shop.suppliers, shop.stores, shop.products, shop.inventory,
                                             shop.invoices, shop.batches, shop.ledger, keep, closed_suppliers)
    sold = checkout.post_checkouts(requests_of(requests, "sale"), shop.products, shop.customers, shop.stores, shop.inventory, shop.invoices,
                                   shop.ledger, materialize=keep, cost_changes=cost_changes)
    returned = returns.post_returns(requests_of(requests, "return"), shop.invoices, shop.inventory, shop.ledger, materialize=keep)
    moves = stock_log.Movements(sold.sold, returned.accepted, bought.receipts, requests_of(requests, "stock_count"), requests_of(requests, "transfer"),
                                requests_of(requests, "batch_expire", "batch_deplete"), deleted_rows)
    settled = stock_log.settle(moves, shop.inventory, shop.batches, bought.batches, keep)
    ledger = union(sold.ledger, bought.ledger, returned.ledger, transfers.transfer_ledger(settled.transfers, shop.ledger))
    return Posted(settled.inventory, settled.batches, sold.customers, union(sold.invoices, bought.invoices), returned.returns, returned.return_lines,
                  ledger, union(sold.rejects, bought.rejects, returned.rejects, settled.rejects))


def _closed_suppliers(requests: DataFrame, shop: Shop) -> tuple[DataFrame, M.Change]:
    """Which suppliers are deleted and when, and the supplier changes; whoever is ordered from first stays."""
    changes = requests_of(requests, "supplier_update", "supplier_delete")
    wanted = (changes.filter("kind = 'supplier_delete'").groupBy(F.col("target_id").alias("supplier_id")).agg(F.min("seq").alias("closed_at")))
    orders = requests_of(requests, "purchase").join(wanted.select("supplier_id"), "supplier_id", "left_semi")
    ordered = purchasing.post_purchase_orders(orders, shop.suppliers, shop.stores, shop.products, shop.inventory, shop.invoices, shop.batches, shop.ledger)
    first = ordered.results.filter("status = 'accepted'").groupBy("supplier_id").agg(F.min("seq").alias("ordered_at"))
    kept = first.join(wanted, "supplier_id").filter("ordered_at < closed_at").select(F.lit("Purchase").alias("invoice_type"), "supplier_id")
    change = M.apply_supplier_changes(changes, shop.suppliers, shop.invoices.select("invoice_type", "supplier_id").unionByName(kept))
    change = M.Change(reliable(change.table), reliable(change.rejects))
    return reliable(wanted.join(shop.suppliers, "supplier_id", "left_semi").join(change.table, "supplier_id", "left_anti")), change


def _user_history(requests: DataFrame, shop: Shop, rejects: DataFrame, ledger_deletes: DataFrame) -> DataFrame:
    """When users that someone wants deleted have a history: user_id, until_seq, from_seq."""
    wanted = requests_of(requests, "staff_delete").select(F.col("target_id").alias("user_id")).distinct()
    invoices = shop.invoices.select("user_id").join(wanted, "user_id", "left_semi").select("user_id", F.lit(M.NEVER).alias("until_seq"))
    ledger = (shop.ledger.select("transaction_id", F.col("created_by_id").alias("user_id")).join(wanted, "user_id", "left_semi")
              .join(ledger_deletes, "transaction_id", "left").select("user_id", F.coalesce("deleted_at", F.lit(M.NEVER)).alias("until_seq")))
    old = invoices.unionByName(ledger).groupBy("user_id").agg(F.max("until_seq").alias("until_seq"))
    default = F.when(F.col("kind") == "sale", checkout.DEFAULT_USER).when(F.col("kind") == "return", returns.DEFAULT_RETURN_USER)
    new = (requests_of(requests, "sale", "purchase", "return", "transfer").select("seq", F.coalesce("user_id", default).cast("long").alias("user_id"))
           .join(wanted, "user_id", "left_semi").join(rejects, "seq", "left_anti").groupBy("user_id").agg(F.min("seq").alias("from_seq")))
    return old.join(new, "user_id", "full").fillna({"until_seq": -M.NEVER, "from_seq": M.NEVER})


def replay(requests: DataFrame, shop: Shop) -> Replayed:
    """Apply every request in ``seq`` order and return the final tables, new records and rejects."""
    products = C.apply_product_changes(requests_of(requests, "product_create", "product_update", "product_delete", "product_restore"),
                                       shop.products, shop.categories, shop.stores, shop.inventory, materialize=reliable)
    customers = C.apply_customer_changes(requests_of(requests, "customer_create", "customer_update", "customer_deactivate"), shop.customers)
    deletes = M.apply_record_deletes(requests_of(requests, "inventory_delete", "ledger_delete"), shop.inventory, shop.ledger)
    deletes = replace(deletes, results=reliable(deletes.results))

    def deleted(kind: str, key: str) -> DataFrame:
        return deletes.results.filter((F.col("kind") == kind) & (F.col("status") == M.ACCEPTED)).select(
            F.col("target_id").alias(key), F.col("seq").alias("deleted_at"))

    closed, suppliers = _closed_suppliers(requests, shop)
    posted = post_stock_requests(requests, shop, deleted("inventory_delete", "inventory_id"), closed, products.cost_changes)
    stock_rejects = reliable(posted.rejects)
    history = reliable(_user_history(requests, shop, stock_rejects, deleted("ledger_delete", "transaction_id")))
    staff = M.apply_staff_changes(requests_of(requests, "staff_create", "staff_update", "staff_toggle", "staff_delete"), shop.staff, shop.stores,
                                  shop.invoices, shop.ledger, reliable, history)
    deliveries = M.apply_delivery_updates(requests_of(requests, "delivery_status"), shop.invoices)

    kinds = distinct_requests(requests.select("seq", "kind"))
    unknown = kinds.filter(~F.col("kind").isin(*REQUEST_KINDS)).select("seq", F.lit(UNKNOWN_KIND).alias("reason"))
    rejects = union(unknown, products.rejects, customers.rejects, suppliers.rejects, staff.rejects, deliveries.rejects, stock_rejects,
                    deletes.results.filter(F.col("status") == M.REJECTED).select("seq", "reason"))

    # Purchases and sales change loyalty points only, so the two views of customers fit together.
    points = posted.customers.select("customer_id", F.col("loyalty_points").alias("_points"))
    people = (customers.customers.join(points, "customer_id", "left").withColumn("loyalty_points", F.coalesce("_points", "loyalty_points"))
              .select(*shop.customers.columns))
    ledger = shop.ledger.join(deleted("ledger_delete", "transaction_id"), "transaction_id", "left_anti").select(*shop.ledger.columns)
    final = replace(shop, suppliers=suppliers.table, products=products.products, customers=people, staff=staff.staff,
                    inventory=posted.inventory.unionByName(products.new_inventory), batches=posted.batches,
                    invoices=shop.invoices.unionByName(posted.invoices), ledger=ledger.unionByName(posted.ledger))
    return Replayed(final, posted.invoices, posted.returns, posted.return_lines, products.price_log, deliveries.table,
                    rejects.join(kinds, "seq").select("seq", "kind", "reason"))


REPORTED = {
    "inventory": ("inventory_id", ["product_id", "store_id", "quantity_on_hand", "quantity_stored", "last_updated"]),
    "batches": ("batch_id", ["product_id", "store_id", "remaining_quantity", "status"]),
    "customers": ("customer_id", ["full_name", "phone_number", "address", "loyalty_points", "is_active"]),
    "products": ("product_id", ["product_id", "product_name", "barcode", "category_id", "manufacturer", "unit_cost", "unit_price",
                                "reorder_level", "is_deleted"]),
}
REPORT_COLUMNS = ("table_name string, record_id long, product_id long, store_id long, quantity_on_hand int, quantity_stored int, "
                  "last_updated timestamp_ntz, remaining_quantity int, status string, full_name string, phone_number string, address string, "
                  "loyalty_points long, is_active boolean, product_name string, barcode string, category_id long, manufacturer string, "
                  "unit_cost decimal(18,2), unit_price decimal(18,2), reorder_level int, is_deleted boolean, kind string, reason string")


def replay_report(replayed: Replayed, shop: Shop) -> DataFrame:
    """The final inventory, batches, customers and products and all rejects as one table.

    ``shop`` is the state before the replay: ids given out since show as null.
    """
    fields = shop.inventory.sparkSession.createDataFrame([], REPORT_COLUMNS).schema.fields

    def shown(rows: DataFrame, name: str, key: F.Column, columns: list[str]) -> DataFrame:
        values = {c: F.col(c) for c in columns} | {"table_name": F.lit(name), "record_id": key}
        return rows.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))

    parts = []
    for name, (key, columns) in REPORTED.items():
        rows = getattr(replayed.shop, name).select(key, *(c for c in columns if c != key))
        for given, column in {(name, key), *((("products", "product_id"),) if "product_id" in columns else ())}:
            largest = getattr(shop, given).agg(F.max(column).alias("_largest"))
            rows = rows.crossJoin(largest).withColumn(column, F.when(F.col(column) <= F.col("_largest"), F.col(column))).drop("_largest")
        parts.append(shown(rows, name, F.col(key), columns))
    return union(*parts, shown(replayed.rejects, "rejects", F.col("seq"), ["kind", "reason"]))
