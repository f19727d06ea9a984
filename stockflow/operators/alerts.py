"""Low-stock, batch-expiry and expiry-warning alerts, deduplicated against earlier ones.

All three generators are anti joins of candidate alerts against existing
alerts, so appending their output and running again adds nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import as_datetime, lit_ts
from stockflow.functions.keys import assign_keys
from stockflow.operators.batches import EXPIRY_WINDOW_DAYS, expiring_active

LOW_STOCK = "LowStock"
EXPIRY = "Expiry"
EXPIRY_WARNING = "Expiry Warning"
ALERT_TYPES = (LOW_STOCK, EXPIRY, EXPIRY_WARNING)
# How far back an expiry warning suppresses a new one.
WARNING_MEMORY = dt.timedelta(days=1)


def low_stock_alerts(inventory: DataFrame, products: DataFrame, alerts: DataFrame,
                     as_of: dt.datetime | str, stores: list[int] | None = None) -> DataFrame:
    """One alert per inventory row at or below reorder level, unless an unread one covers it.

    An unread LowStock alert covers a row when it names the same product (in
    its reference_id) and the same store. ``stores`` limits the run to those stores.
    """
    if stores is not None:
        inventory = inventory.filter(F.col("store_id").isin(*stores))
    rows = (inventory.select("product_id", "store_id", "quantity_on_hand")
            .filter(F.col("quantity_on_hand").isNotNull())
            .join(products.select("product_id", "product_name", "reorder_level"), "product_id", "inner")
            .filter(F.col("quantity_on_hand") <= F.col("reorder_level")))
    open_alerts = (alerts.filter((F.col("alert_type") == LOW_STOCK) & ~F.col("is_read")
                                 & F.col("reference_id").isNotNull() & F.col("store_id").isNotNull())
                   .select(F.col("reference_id").alias("product_id"), "store_id").distinct())
    fresh = rows.join(open_alerts, ["product_id", "store_id"], "left_anti")
    name = F.col("product_name")
    return fresh.select(
        F.lit(LOW_STOCK).alias("alert_type"),
        F.concat(F.lit("Low Stock Alert: "), name).alias("title"),
        F.concat(F.lit("Product "), name, F.lit(" has only "),
                 F.col("quantity_on_hand").cast("string"), F.lit(" units left. Reorder level is "),
                 F.col("reorder_level").cast("string"), F.lit(".")).alias("message"),
        lit_ts(as_of).alias("created_at"), F.lit(False).alias("is_read"),
        "store_id", "product_id", F.col("product_id").alias("reference_id"))


def expiry_alerts(batches: DataFrame, products: DataFrame, alerts: DataFrame,
                  as_of: dt.datetime | str) -> DataFrame:
    """Batches of any status expiring in ``(as_of, as_of + 30 days]`` not yet alerted (unread)."""
    start = as_datetime(as_of)
    end = start + dt.timedelta(days=EXPIRY_WINDOW_DAYS)
    soon = (batches.filter((F.col("expiry_date") > lit_ts(start)) & (F.col("expiry_date") <= lit_ts(end)))
            .select("batch_id", "product_id", "batch_number", "expiry_date")
            .join(products.select("product_id", "product_name"), "product_id", "inner"))
    open_alerts = (alerts.filter((F.col("alert_type") == EXPIRY) & ~F.col("is_read")
                                 & F.col("reference_id").isNotNull())
                   .select(F.col("reference_id").alias("batch_id")).distinct())
    fresh = soon.join(open_alerts, "batch_id", "left_anti")
    name = F.col("product_name")
    return fresh.select(
        F.lit(EXPIRY).alias("alert_type"),
        F.concat(F.lit("Batch Expiring Soon: "), name).alias("title"),
        F.concat(F.lit("Batch #"), F.col("batch_number"), F.lit(" of "), name, F.lit(" expires on "),
                 F.date_format("expiry_date", "dd/MM/yyyy"), F.lit(".")).alias("message"),
        lit_ts(as_of).alias("created_at"), F.lit(False).alias("is_read"),
        F.lit(None).cast("long").alias("store_id"), F.lit(None).cast("long").alias("product_id"),
        F.col("batch_id").alias("reference_id"))


def refresh_alerts(inventory: DataFrame, products: DataFrame, batches: DataFrame,
                   alerts: DataFrame, as_of: dt.datetime | str,
                   stores: list[int] | None = None) -> DataFrame:
    """New low-stock alerts (for ``stores``, default all) plus batch-expiry alerts for all stores."""
    return (low_stock_alerts(inventory, products, alerts, as_of, stores)
            .unionByName(expiry_alerts(batches, products, alerts, as_of)))


def expiry_warnings(batches: DataFrame, alerts: DataFrame, as_of: dt.datetime | str,
                    user: int = 1) -> DataFrame:
    """Expiry warnings for Active batches expiring within 30 days.

    A warning is skipped when an Expiry Warning for the same product and store
    created in the past day mentions the batch number (or 'N/A') anywhere in
    its message, ignoring case. Instead of testing every pair of candidate and
    recent warning, each recent message is cut into its substrings of exactly
    the lengths the candidate numbers have (a handful), and candidates are
    anti-joined on (product, store, text): an equi join whose size is bounded by
    message length, not by how many warnings share a product and store.
    """
    number = F.coalesce(F.col("batch_number"), F.lit("N/A"))
    candidates = (expiring_active(batches, as_of)
                  .select("product_id", "store_id",
                          F.concat(F.lit("Batch "), number, F.lit(" expires on "),
                                   F.date_format("expiry_date", "MMM dd, yyyy")).alias("message"),
                          F.lower(number).alias("_needle"))
                  .distinct())
    since = as_datetime(as_of) - WARNING_MEMORY
    recent = (alerts.filter((F.col("alert_type") == EXPIRY_WARNING)
                            & (F.col("created_at") >= lit_ts(since))
                            & F.col("message").isNotNull())
              .select("product_id", "store_id", F.lower("message").alias("_text")))
    # One row holding the distinct needle lengths (bounded by the longest batch number).
    lengths = candidates.agg(F.collect_set(F.length("_needle")).alias("_lens"))
    pieces = (recent.crossJoin(lengths)
              .select("product_id", "store_id", "_text", F.explode("_lens").alias("_len"))
              .filter(F.length("_text") >= F.col("_len"))
              .select("product_id", "store_id", "_text", "_len",
                      F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("_len") + 1)).alias("_i"))
              .select("product_id", "store_id",
                      F.substring(F.col("_text"), F.col("_i"), F.col("_len")).alias("_needle"))
              .distinct())
    fresh = candidates.join(pieces, ["product_id", "store_id", "_needle"], "left_anti")
    return (fresh.select("product_id", "store_id", "message",
                         F.lit(EXPIRY_WARNING).alias("alert_type"),
                         F.lit(None).cast("string").alias("title"),
                         lit_ts(as_of).alias("created_at"), F.lit(False).alias("is_read"),
                         F.lit(user).cast("long").alias("created_by_user_id"))
            .distinct())


@dataclass
class AlertRun:
    counts: DataFrame      # alert_type, new_alerts (all three types present)
    new_alerts: DataFrame  # new alert rows with new alert ids, in the alerts table's shape


ALERT_ROW = ["alert_type", "title", "message", "created_at", "is_read", "store_id", "product_id",
             "reference_id", "created_by_user_id"]


def as_alert_rows(df: DataFrame) -> DataFrame:
    """Shape generated alerts like the alerts table (without its id)."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("long").alias(c)
                       for c in ALERT_ROW])


def keyed_alerts(added: DataFrame, alerts: DataFrame) -> DataFrame:
    """Generated alerts as rows of the alerts table, with ids above all of ``alerts``."""
    keyed = assign_keys(as_alert_rows(added), "alert_id", alerts, seq=None,
                        order=["alert_type", "store_id", "product_id", "reference_id", "message"])
    return keyed.select(*alerts.columns)


def nightly_alert_run(inventory: DataFrame, products: DataFrame, batches: DataFrame,
                      alerts: DataFrame, as_of: dt.datetime | str, user: int = 1) -> AlertRun:
    """Low-stock, expiry and expiry-warning alerts in one pass, with counts per type."""
    added = (as_alert_rows(refresh_alerts(inventory, products, batches, alerts, as_of))
             .unionByName(as_alert_rows(expiry_warnings(batches, alerts, as_of, user))))
    types = alerts.sparkSession.createDataFrame([(t,) for t in ALERT_TYPES], "alert_type string")
    counts = (types.join(added.groupBy("alert_type").agg(F.count(F.lit(1)).alias("_n")),
                         "alert_type", "left")
              .select("alert_type", F.coalesce("_n", F.lit(0)).cast("long").alias("new_alerts")))
    return AlertRun(counts, keyed_alerts(added, alerts))
