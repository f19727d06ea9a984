"""Digests of groups whose values are joined in order, however large a group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_digests(rows: DataFrame, key: str, value: str, separator: str, out: str = "sha256") -> DataFrame:
    """Return (key, digest): the SHA-256 in hex of each key's values, joined by ``separator``.

    The rows of a key must lie together in one partition and in order. Values are text without
    nulls; they are hashed as they come, so no group is ever held. An empty table gives no rows.
    """
    between = separator.encode()
    schema = T.StructType([*rows.select(key).schema, T.StructField(out, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, done = batch.column(0), []
            for at, value in zip(keys.to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and at == current:
                    digest.update(between)
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = at, hashlib.sha256()
                digest.update(value.encode())
            yield batch_of(done, keys.type)
            last = keys.type
        if digest is not None:
            yield batch_of([(current, digest.hexdigest())], last)

    def batch_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=[key, out])

    return rows.select(key, value).mapInArrow(run, schema)
