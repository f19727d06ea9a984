"""Received batches: listing, expiry status and first-expiry-first-out picking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import as_datetime, lit_ts, whole_days_between
from stockflow.functions.scan import block, running

EXPIRY_WINDOW_DAYS = 30


def batch_list(batches: DataFrame, products: DataFrame, stores: DataFrame,
               product: int | None = None, store: int | None = None,
               status: str | None = None) -> DataFrame:
    """Batches with product and store names, by first expiry.

    A null status matches no status filter but is shown as Active.
    """
    rows = batches
    if product is not None:
        rows = rows.filter(F.col("product_id") == F.lit(product))
    if store is not None:
        rows = rows.filter(F.col("store_id") == F.lit(store))
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    out = (rows.join(products.select("product_id", "product_name"), "product_id", "inner")
           .join(stores.select("store_id", "store_name"), "store_id", "inner"))
    return (out.select("batch_id", "batch_number", "product_id", "product_name", "store_id",
                       "store_name", "production_date", "expiry_date", "received_quantity",
                       "remaining_quantity", "received_date",
                       F.coalesce("status", F.lit("Active")).alias("status"))
            .orderBy(F.col("expiry_date").asc_nulls_first(), F.col("received_date").desc(),
                     "batch_id"))


def batch_expiry_status(batches: DataFrame, products: DataFrame, stores: DataFrame,
                        as_of: dt.datetime | str) -> DataFrame:
    """Whole days to expiry, expiry state and the actions a listed batch allows."""
    rows = (batches.join(products.select("product_id"), "product_id", "left_semi")
            .join(stores.select("store_id"), "store_id", "left_semi"))
    shown = F.coalesce("status", F.lit("Active"))
    days = whole_days_between(lit_ts(as_of), F.col("expiry_date"))
    active = shown == "Active"
    return (rows.select("batch_id", shown.alias("status"), "expiry_date", "remaining_quantity",
                        days.alias("days_left"))
            .select("batch_id", "status", "expiry_date", "remaining_quantity", "days_left",
                    F.when(F.col("days_left") < 0, "expired")
                    .when(F.col("days_left") <= EXPIRY_WINDOW_DAYS, "expiring")
                    .otherwise("normal").alias("expiry_state"),
                    (active & F.coalesce(F.col("days_left") < 0, F.lit(False)))
                    .alias("can_mark_expired"),
                    (active & F.coalesce(F.col("remaining_quantity") == 0, F.lit(False)))
                    .alias("can_mark_depleted")))


def expiring_active(batches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Active batches with ``as_of <= expiry <= as_of + 30 days``."""
    start = as_datetime(as_of)
    end = start + dt.timedelta(days=EXPIRY_WINDOW_DAYS)
    return batches.filter((F.col("status") == "Active")
                          & (F.col("expiry_date") >= lit_ts(start))
                          & (F.col("expiry_date") <= lit_ts(end)))


def expiring_batch_count(batches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return expiring_active(batches, as_of).agg(
        F.count(F.lit(1)).cast("long").alias("expiring_count"))


def expiring_batches_by_store(stores: DataFrame, batches: DataFrame,
                              as_of: dt.datetime | str) -> DataFrame:
    agg = (expiring_active(batches, as_of).groupBy("store_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("remaining_quantity").alias("u")))
    return (stores.select("store_id").join(agg, "store_id", "left")
            .select("store_id", F.coalesce("n", F.lit(0)).cast("long").alias("expiring_count"),
                    F.coalesce("u", F.lit(0)).cast("long").alias("expiring_units")))


def fefo_records(batches: DataFrame) -> DataFrame:
    """Active batches that could ever be a first-expiry pick.

    Walking a (product, store)'s Active batches in first-expiry order (null
    expiry first, ties by batch id), the first batch covering a quantity ``q``
    is always one whose remaining quantity beats every earlier batch's. Those
    "record" batches have strictly increasing remaining quantity, so the pick
    for ``q`` is simply the record with the smallest remaining ``>= q``.
    """
    active = (batches.filter(F.col("status") == "Active")
              .select("product_id", "store_id", "batch_id", "expiry_date", "remaining_quantity"))
    scanned = running(active, ["product_id", "store_id"],
                      [F.col("expiry_date").asc_nulls_first(), F.col("batch_id")],
                      # Received batches have no expiry date yet: those are cut by batch id.
                      [F.coalesce(F.unix_date(F.to_date("expiry_date")), F.lit(-2 ** 31)),
                       F.when(F.col("expiry_date").isNull(), block("batch_id")).otherwise(0)],
                      "remaining_quantity", "max", inclusive=False, out="_prev")
    return (scanned.filter(F.col("_prev").isNull() | (F.col("remaining_quantity") > F.col("_prev")))
            .select("product_id", "store_id", "batch_id", "remaining_quantity"))


def fefo_pick(requests: DataFrame, batches: DataFrame, key: str = "seq") -> DataFrame:
    """For each request (key, product_id, store_id, quantity) the FEFO batch covering it.

    An as-of join done as one sort: requests and record batches of a
    (product, store) are ordered by quantity, largest first, and each request
    takes the last record seen (the smallest remaining that still covers it).
    No request is paired with more than one batch, so nothing grows with the
    number of batches per product, and the ordered scan is split across tasks
    by quantity and request number, so a hot (product, store) is not one task's work.
    Returns (key, batch_id), batch_id null when no single batch covers the
    whole quantity.
    """
    want = requests.filter(F.col("store_id").isNotNull() & F.col("quantity").isNotNull())
    pairs = want.select("product_id", "store_id").distinct()
    records = fefo_records(batches.join(pairs, ["product_id", "store_id"], "left_semi"))
    events = (records.select("product_id", "store_id",
                             F.col("remaining_quantity").cast("long").alias("_v"),
                             F.lit(1).alias("_kind"), F.lit(None).cast("long").alias(key),
                             "batch_id")
              .unionByName(want.select("product_id", "store_id",
                                       F.col("quantity").cast("long").alias("_v"),
                                       F.lit(0).alias("_kind"), F.col(key).cast("long").alias(key),
                                       F.lit(None).cast("long").alias("batch_id"))))
    # Largest quantity first; at equal quantity the record comes before the request.
    scanned = running(events, ["product_id", "store_id"],
                      [-F.col("_v"), -F.col("_kind"), F.col(key)],
                      [-F.col("_v"), F.when(F.col("_kind") == 0, block(key)).otherwise(-2 ** 62)],
                      "batch_id", "last", out="_pick")
    picked = scanned.filter(F.col("_kind") == 0).select(key, F.col("_pick").alias("batch_id"))
    return requests.select(key).join(picked, key, "left")


def pick_batches(transfers: DataFrame, primary: DataFrame, batches: DataFrame) -> DataFrame:
    """FEFO batch choice for each valid transfer request against batches as they stand.

    ``transfers``: one row per request (seq, product_id, quantity) with
    product not null and quantity >= 1. ``primary``: each product's store.
    """
    req = transfers.join(primary.select("product_id", "store_id"), "product_id", "left")
    picks = fefo_pick(req.select("seq", "product_id", "store_id", "quantity"), batches)
    return (req.join(picks, "seq", "left")
            .select("seq", "product_id", "store_id", "quantity", "batch_id"))
