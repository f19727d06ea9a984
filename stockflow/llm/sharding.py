"""Deal rows to numbered shards by a stable key, so that adding a shard moves few rows.

Jump consistent hashing follows a key through the shard counts at which it would move: from
``b`` on, the next jump is a pseudo-random count drawn from the key alone. The last jump below
the number of shards is the key's shard. No table of shards is needed, and with one more
shard only every n-th key moves, always to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each shard is numbered in this many pieces, so that no task numbers a whole shard.
PIECES = 1024
_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each 64-bit key among ``shards``, and among one more."""
    state = keys.astype(np.uint64, copy=True)
    now, grown = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    open_keys, jump = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(open_keys):
        grown[open_keys] = jump
        below = jump < shards
        now[open_keys[below]] = jump[below]
        state = state * _STEP + np.uint64(1)
        jump = ((jump + 1) * (float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        stays = jump <= shards
        open_keys, jump, state = open_keys[stays], jump[stays], state[stays]
    return now, grown


def assign(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), ``grown_shard`` (the shard if there were one more) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in an order that only depends on
    the keys. Rows with equal keys share a shard and have slots of their own; a null key is a
    key like others. Columns of ``rows`` named like a new one are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("shard int, grown_shard int")
    def places(hashes: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in hashes:
            now, grown = jump_hash(part.to_numpy(np.int64).view(np.uint64), shards)
            yield pd.DataFrame({"shard": now.astype(np.int32), "grown_shard": grown.astype(np.int32)})

    kept = [c for c in rows.columns if c not in ("shard", "grown_shard", "slot")]
    stable = F.xxhash64(key)
    dealt = rows.select(F.struct(*kept).alias("row"), stable.alias("hash"), places(stable).alias("to"))
    dealt = dealt.select("row", "hash", "to.*", F.pmod("hash", F.lit(PIECES)).cast("int").alias("piece"))
    counts = dealt.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("piece")) - F.col("rows")
    starts = counts.select("shard", "piece", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("hash", F.col("row").getField(key)))
    return (dealt.withColumn("at", within).join(starts, ["shard", "piece"])
            .select("row.*", "shard", "grown_shard", (F.col("start") + F.col("at") - 1).alias("slot")))


def write_shards(rows: DataFrame, folder: str, key: str, shards: int, rows_per_file: int = 1_000_000) -> None:
    """Write each shard as a folder ``shard=<n>`` of Parquet files, rows in the order of their slots.

    Files hold at most ``rows_per_file`` rows, whatever the size of a shard. An earlier
    dataset in ``folder`` is an error.
    """
    dealt = assign(rows, key, shards).withColumn("file", F.expr(f"slot div {int(rows_per_file)}"))
    (dealt.repartition("shard", "file").sortWithinPartitions("shard", "file", "slot").drop("file", "grown_shard")
     .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(folder))
