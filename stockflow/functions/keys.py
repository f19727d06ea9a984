"""Surrogate keys for new rows, reproducible and without a single-partition window.

New rows get ``max(existing key) + n`` where ``n`` is their 1-based position
in a fixed order (``seq`` and then line numbers). Positions are computed in
buckets of ``seq``: rows are counted per bucket, the small per-bucket count
table gets a running sum, and each row adds its ``row_number`` inside its
bucket. Only the count table (one row per bucket) is ever ordered as a whole.
Because the order is fixed by the data, a rerun assigns the same keys.

Several jobs add rows to one table from the same starting point: sales and purchases both
write invoices, and all stock movements write ledger rows. Each such job has a lane, and
keys go round all lanes of the table, so the jobs need not know of each other and still
never give out the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Who adds rows to each shared table; a writer's lane is its place here.
WRITERS: dict[str, tuple[str, ...]] = {
    "invoice_id": ("sale", "purchase"),
    "transaction_id": ("sale", "purchase", "return", "transfer"),
    "inventory_id": ("product", "purchase"),
}

# Sequence numbers per bucket: bounds the size of one window partition and,
# with it, the number of rows in the per-bucket count table.
SEQ_BUCKET = 1 << 16


def max_key(table: DataFrame, key: str) -> DataFrame:
    """One row ``_base`` = the table's largest key, 0 when empty."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_base"))


# Buckets for rows without a sequence number, spread by a hash of their order.
HASH_BUCKETS = 4096


def assign_keys(rows: DataFrame, key: str, existing: DataFrame | None, existing_key: str | None = None,
                order: list[str | Column] | None = None, seq: str | None = "seq",
                writer: str | None = None) -> DataFrame:
    """Add column ``key`` with new, unique keys above every key of ``existing``.

    ``writer`` names the job for keys of a table that several jobs add to.

    With ``seq=None`` rows are bucketed by a hash of the ``order`` columns
    instead of by sequence number; keys stay unique and reproducible.
    """
    order = order or [seq]
    if seq is None:
        bucket = F.pmod(F.xxhash64(*order), F.lit(HASH_BUCKETS)).cast("long")
    else:
        bucket = F.floor(F.col(seq) / F.lit(SEQ_BUCKET)).cast("long")
    with_bucket = rows.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("_offset"))
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    out = with_bucket.join(offsets, "_bucket", "left").withColumn("_rn", in_bucket)
    if existing is not None:
        out = out.crossJoin(max_key(existing, existing_key or key))
    else:
        out = out.withColumn("_base", F.lit(0).cast("long"))
    position = F.col("_offset") + F.col("_rn")
    if writer is not None:
        lanes = WRITERS[key]
        position = (position - 1) * len(lanes) + lanes.index(writer) + 1
    return (out.withColumn(key, (F.col("_base") + position).cast("long"))
            .drop("_bucket", "_offset", "_rn", "_base"))
