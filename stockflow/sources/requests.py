"""The raw request log: typed scan, de-duplication and routing by kind.

Every form submission is one row with a unique ``seq`` (the order requests
apply in) and a submit time ``ts``. Resubmitted copies repeat a row exactly, so
one row per ``seq`` is kept. Unknown kinds are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The request kinds the posting and change jobs understand, matched exactly.
REQUEST_KINDS = (
    "sale", "purchase", "return", "transfer", "stock_count",
    "product_create", "product_update", "product_delete", "product_restore",
    "customer_create", "customer_update", "customer_deactivate",
    "supplier_update", "supplier_delete",
    "staff_create", "staff_update", "staff_toggle", "staff_delete",
    "delivery_status", "batch_expire", "batch_deplete", "inventory_delete", "ledger_delete",
)

UNKNOWN_KIND = "unknown kind"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``; copies of a seq are identical, so any one will do."""
    return requests.dropDuplicates(["seq"])


def requests_of(requests: DataFrame, *kinds: str) -> DataFrame:
    """De-duplicated requests of the given kinds (filter first, then de-duplicate)."""
    return distinct_requests(requests.filter(F.col("kind").isin(*kinds)))


def route_column(kind: F.Column) -> F.Column:
    return F.when(kind.isin(*REQUEST_KINDS), kind)


def ingest_requests(requests: DataFrame) -> DataFrame:
    """seq, ts, kind, copies received, route (the kind, when known) and reason.

    A grouped count on ``seq`` with partial aggregation: copies collapse in
    the map-side combine before the shuffle.
    """
    agg = requests.groupBy("seq").agg(F.any_value("ts").alias("ts"),
                                      F.any_value("kind").alias("kind"),
                                      F.count(F.lit(1)).cast("long").alias("copies"))
    route = route_column(F.col("kind"))
    return agg.select("seq", "ts", "kind", "copies", route.alias("route"),
                      F.when(route.isNull(), F.lit(UNKNOWN_KIND)).alias("reason"))


def write_routed(requests: DataFrame, out_dir: str) -> None:
    """Write one table per kind (partitioned by route) and the quarantine.

    Rows keep all their fields so each posting job reads only its own kind
    (partition pruning on ``route``).
    """
    dedup = distinct_requests(requests)
    route = route_column(F.col("kind"))
    routed = dedup.withColumn("route", route)
    (routed.filter(F.col("route").isNotNull()).write.mode("overwrite")
     .partitionBy("route").parquet(f"{out_dir}/routed"))
    (routed.filter(F.col("route").isNull()).drop("route")
     .withColumn("reason", F.lit(UNKNOWN_KIND))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
