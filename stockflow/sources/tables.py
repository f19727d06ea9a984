"""Typed table scans and writes.

``read_table`` reads one table of the retail data set from a folder holding
``<name>.parquet`` (a file or a folder of part files). The schema is always
explicit, so Catalyst prunes columns and pushes filters straight into the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.stages import reliable
from stockflow.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base`` with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What earlier runs wrote under ``path``, or no rows if none did; works on any storage."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, base).products``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def ledger(self) -> DataFrame:
        return self.inventory_transactions


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Persist ``df`` as Parquet.

    With ``partition_by`` the write uses dynamic partition overwrite whatever
    the session says: a rerun replaces exactly the partitions it writes and
    leaves the others, so a job that stopped half way can simply run again.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


#: Partition columns of a table kept by key: how many parts it has, and which one a row is in.
KEY_PARTS, KEY_PART = "key_parts", "key_part"


def _write_parts(df: DataFrame, path: str, key: str, parts: int) -> None:
    dealt = df.withColumns({KEY_PARTS: F.lit(parts), KEY_PART: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")})
    write_table(dealt.repartition(KEY_PART), path, partition_by=[KEY_PARTS, KEY_PART])


def write_by_key(df: DataFrame, path: str, key: str, parts: int = 256) -> None:
    """Write a new table in parts by a hash of its key, so that ``update_by_key`` can change few rows of it.

    ``path`` must not hold a table yet. Choose ``parts`` so that one is about as large as a Parquet file should be.
    """
    _write_parts(df, path, key, parts)


def update_by_key(path: str, changed: DataFrame, key: str) -> None:
    """Replace or add the rows of ``changed``; parts of the table without such rows are neither read nor written.

    ``changed`` has the table's columns and no key twice. The new parts are stored in the checkpoint
    folder before the table is touched, so a run that stopped half way can be repeated.
    """
    stored = read_written(changed.sparkSession, path, T.StructType(
        [*changed.schema, T.StructField(KEY_PARTS, T.IntegerType()), T.StructField(KEY_PART, T.IntegerType())]))
    first = stored.select(KEY_PARTS).first()
    if first is None:
        write_by_key(changed, path, key)
        return
    parts, changed = first[0], reliable(changed)
    # At most as many numbers as the table has parts.
    touched = [r[0] for r in changed.select(F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).distinct().collect()]
    others = stored.filter(F.col(KEY_PART).isin(touched)).select(*changed.columns).join(changed.select(key), key, "left_anti")
    _write_parts(reliable(others.unionByName(changed)), path, key, parts)
