"""Validated product and customer changes merged into new tables.

Creates get new keys; edits overwrite fields with the last accepted request per
key (a ``max(struct(seq, ...))`` per key, not a window); flags such as
``is_deleted`` or ``is_active`` take the last accepted toggle. Uniqueness
checks compare against the table as it was before the call, and within the
call the lowest valid ``seq`` claims a value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import is_blank
from stockflow.functions.keys import assign_keys
from stockflow.functions.scan import block, running
from stockflow.functions.stages import Materialize, lazy
from stockflow.functions.validation import phone_ok

DEFAULT_REORDER_LEVEL = 10
PRODUCT_FIELDS = ["product_name", "barcode", "category_id", "manufacturer", "unit_cost",
                  "unit_price", "reorder_level"]


@dataclass
class ProductChanges:
    products: DataFrame        # the whole new product table
    new_inventory: DataFrame   # zero-quantity rows for created products, one per store
    price_log: DataFrame       # seq, product_id, old_price, new_price, changed_at, changed_by_user_id
    rejects: DataFrame         # (seq, reason)
    cost_changes: DataFrame    # seq, product_id, unit_cost set by accepted edits


def apply_product_changes(requests: DataFrame, products: DataFrame, categories: DataFrame,
                          stores: DataFrame, inventory: DataFrame,
                          materialize: Materialize = lazy) -> ProductChanges:
    """Creates, edits, soft deletes and restores of products, in seq order."""
    p = "product"
    req = requests.select(
        "seq", "ts", "kind", "target_id", "user_id",
        *[F.col(f"{p}.{c}").alias(c) for c in PRODUCT_FIELDS if c != "reorder_level"],
        F.coalesce(F.col(f"{p}.reorder_level"), F.lit(DEFAULT_REORDER_LEVEL)).alias("reorder_level"))
    is_write = F.col("kind").isin("product_create", "product_update")
    is_update = F.col("kind") == "product_update"
    known = products.select(F.col("product_id").alias("target_id"), F.lit(True).alias("_known"))
    cats = categories.select("category_id", F.lit(True).alias("_cat"))
    key = F.lower("barcode")
    holders = (products.filter(F.col("barcode").isNotNull())
               .groupBy(F.lower("barcode").alias("_bkey"))
               .agg(F.count(F.lit(1)).alias("_holders"), F.max("product_id").alias("_holder")))
    checked = (req.join(known, "target_id", "left").join(cats, "category_id", "left")
               .withColumn("_bkey", F.when(~is_blank(F.col("barcode")), key))
               .join(holders, "_bkey", "left"))
    conflict = F.col("_bkey").isNotNull() & F.col("_holders").isNotNull() & (
        (F.col("_holders") > 1) | ~F.coalesce(is_update & (F.col("_holder") == F.col("target_id")),
                                              F.lit(False)))
    pre = (F.when(F.col("kind").isin("product_update", "product_delete", "product_restore")
                  & F.col("_known").isNull(), F.lit("unknown product"))
           .when(is_write & is_blank(F.col("product_name")), F.lit("bad name"))
           .when(is_write & (F.col("category_id").isNull() | F.col("_cat").isNull()), F.lit("bad category"))
           .when(is_write & (F.col("unit_cost").isNull() | F.col("unit_price").isNull()
                             | (F.col("unit_cost") < 0) | (F.col("unit_price") < 0)
                             | (F.col("reorder_level") < 0)), F.lit("bad amount"))
           .when(is_write & (F.col("unit_price") < F.col("unit_cost")), F.lit("price below cost"))
           .when(is_write & conflict, F.lit("barcode taken")))
    # Within the call the lowest valid seq claims a barcode for its product;
    # later edits of that same product may keep it, anyone else is refused.
    checked = checked.withColumn("_pre", pre)
    owner = F.when(is_update, F.col("target_id"))
    claims = (checked.filter(F.col("_pre").isNull() & is_write & F.col("_bkey").isNotNull())
              .groupBy("_bkey").agg(F.min(F.struct(F.col("seq"), owner.alias("owner"))).alias("_claim")))
    checked = checked.join(claims, "_bkey", "left")
    holds = ((F.col("seq") == F.col("_claim.seq"))
             | (is_update & (F.col("target_id") == F.col("_claim.owner"))))
    reason = F.coalesce(F.col("_pre"), F.when(is_write & F.col("_bkey").isNotNull()
                                              & ~F.coalesce(holds, F.lit(False)),
                                              F.lit("barcode taken")))
    checked = materialize(checked.withColumn("reason", reason))
    ok = checked.filter(F.col("reason").isNull())

    created = assign_keys(ok.filter(F.col("kind") == "product_create"), "product_id", products)
    created = created.select(
        "product_id",
        "product_name",
        F.when(is_blank(F.col("barcode")),
               F.concat(F.date_format("ts", "yyyyMMddHHmmssSSS"), F.lit("-"),
                        F.col("product_id").cast("string"))).otherwise(F.col("barcode")).alias("barcode"),
        "category_id", "manufacturer", "unit_cost", "unit_price",
        F.col("reorder_level").cast("int").alias("reorder_level"), F.lit(False).alias("is_deleted"),
        "ts")
    created = materialize(created)

    edits = ok.filter(is_update)
    last_edit = (edits.groupBy(F.col("target_id").alias("product_id"))
                 .agg(F.max(F.struct("seq", *PRODUCT_FIELDS)).alias("_e")))
    flags = (ok.filter(F.col("kind").isin("product_delete", "product_restore"))
             .groupBy(F.col("target_id").alias("product_id"))
             .agg(F.max(F.struct("seq", (F.col("kind") == "product_delete").alias("d"))).alias("_f")))
    edited = F.col("_e").isNotNull()
    merged = (products.join(last_edit, "product_id", "left").join(flags, "product_id", "left")
              .select("product_id",
                      *[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).cast(products.schema[c].dataType)
                        .alias(c) for c in PRODUCT_FIELDS],
                      F.coalesce("_f.d", "is_deleted").alias("is_deleted")))
    table = merged.unionByName(created.drop("ts"))

    new_inventory = assign_keys(
        created.select("product_id", "ts").crossJoin(stores.select("store_id"))
        .withColumn("seq", F.col("product_id")),
        "inventory_id", inventory, order=["product_id", "store_id"], writer="product")
    new_inventory = new_inventory.select(
        "inventory_id", "product_id", "store_id", F.lit(0).alias("quantity_on_hand"),
        F.lit(0).alias("quantity_stored"), F.col("ts").alias("last_updated"))

    prices = (edits.select("seq", F.col("target_id").alias("product_id"), "ts", "user_id",
                           F.col("unit_price").alias("new_price"))
              .join(products.select("product_id", F.col("unit_price").alias("_stored")),
                    "product_id", "left"))
    # The price just before an edit: the previous accepted edit's, else the stored one.
    before = running(prices, ["product_id"], [F.col("seq")], [block("seq")], "new_price", "last",
                     inclusive=False, out="_before")
    price_log = (before.withColumn("old_price", F.coalesce(F.col("_before"), F.col("_stored")))
                 .filter(F.col("old_price") != F.col("new_price"))
                 .select("seq", "product_id", "old_price", "new_price",
                         F.col("ts").alias("changed_at"), F.col("user_id").alias("changed_by_user_id")))
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return ProductChanges(table, new_inventory, price_log, rejects,
                          edits.select("seq", F.col("target_id").alias("product_id"), "unit_cost"))


@dataclass
class CustomerChanges:
    customers: DataFrame
    rejects: DataFrame


def apply_customer_changes(requests: DataFrame, customers: DataFrame) -> CustomerChanges:
    """Sign-ups, edits (nulls included) and deactivations of customers, in seq order."""
    req = requests.select("seq", "ts", "kind", "target_id", "person.full_name",
                          "person.phone_number", "person.address")
    is_write = F.col("kind").isin("customer_create", "customer_update")
    known = customers.select(F.col("customer_id").alias("target_id"), F.lit(True).alias("_known"))
    checked = req.join(known, "target_id", "left")
    reason = (F.when(F.col("kind").isin("customer_update", "customer_deactivate")
                     & F.col("_known").isNull(), F.lit("unknown customer"))
              .when(is_write & is_blank(F.col("full_name")), F.lit("bad name"))
              .when(is_write & ~phone_ok(F.col("phone_number")), F.lit("bad phone")))
    checked = checked.withColumn("reason", reason)
    ok = checked.filter(F.col("reason").isNull())
    created = assign_keys(ok.filter(F.col("kind") == "customer_create"), "customer_id", customers)
    created = created.select("customer_id", "full_name", "phone_number", "address",
                             F.lit(0).cast("long").alias("loyalty_points"), F.lit(True).alias("is_active"),
                             F.col("ts").alias("created_at"),
                             F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    last_edit = (ok.filter(F.col("kind") == "customer_update")
                 .groupBy(F.col("target_id").alias("customer_id"))
                 .agg(F.max(F.struct("seq", "full_name", "phone_number", "address", "ts")).alias("_e")))
    deactivated = (ok.filter(F.col("kind") == "customer_deactivate")
                   .select(F.col("target_id").alias("customer_id")).distinct()
                   .withColumn("_off", F.lit(True)))
    edited = F.col("_e").isNotNull()
    merged = (customers.join(last_edit, "customer_id", "left").join(deactivated, "customer_id", "left")
              .select("customer_id",
                      *[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c)
                        for c in ("full_name", "phone_number", "address")],
                      "loyalty_points",
                      F.when(F.col("_off").isNotNull(), F.lit(False)).otherwise(F.col("is_active"))
                      .alias("is_active"),
                      "created_at",
                      F.when(edited, F.col("_e.ts")).otherwise(F.col("updated_at")).alias("updated_at")))
    return CustomerChanges(merged.unionByName(created),
                           checked.filter(F.col("reason").isNotNull()).select("seq", "reason"))
