"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index. If two codes differ in d bits, some
segment differs in at most d / segments of them. The search therefore looks up segment values
at radius 0, 1, 2 and so on, verifies the codes it meets, and stops when the k-th best distance
is one that no unseen code could beat or tie.

Equal codes are searched once and stand for their k smallest ids, which is all a result can
hold of them. The codes are spread over blocks of bounded size, the queries over blocks too;
each pair of blocks is searched in a task of its own and the best k per query are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
BLOCK_CODES, BLOCK_QUERIES = 131_072, 16_384


def sign_code(vector: str) -> Column:
    """A 64-bit code with a bit for each of the first 64 numbers of ``vector``, set where it is positive."""
    bits = [F.when(F.get(vector, F.lit(k)) > 0, F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")).otherwise(0) for k in range(BITS)]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


@lru_cache(WIDTH + 1)
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(WIDTH), radius)], np.int64)


class CodeIndex:
    """One index per segment over distinct codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders, self.starts = [], []
        for k in range(SEGMENTS):
            part = self.segment(codes, k)
            self.orders.append(np.argsort(part, kind="stable"))
            self.starts.append(np.append(0, np.cumsum(np.bincount(part, minlength=1 << WIDTH))))

    @staticmethod
    def segment(codes: np.ndarray, k: int) -> np.ndarray:
        return (codes >> np.uint64(k * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def search(self, code: np.uint64, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the codes that can be among the ``k`` nearest, ties included.

        ``weights`` tells how many results each code can give.
        """
        parts = [int(self.segment(code, s)) for s in range(SEGMENTS)]
        found = distances = np.zeros(0, np.int64)
        for radius in range(WIDTH + 1):
            new = [found]
            for s, part in enumerate(parts):
                values = part ^ flips(radius)
                first, sizes = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
                total = int(sizes.sum())
                new.append(self.orders[s][np.arange(total) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)])
            found = np.unique(np.concatenate(new))
            distances = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
            covered = SEGMENTS * (radius + 1) - 1
            if weights[found[distances <= covered]].sum() >= k or len(found) == len(self.codes):
                break
        order = np.argsort(distances, kind="stable")
        enough = int(np.searchsorted(np.cumsum(weights[found[order]]), k))
        most = distances[order[min(enough, len(order) - 1)]] if len(order) else 0
        return found[distances <= most], distances[distances <= most]


def nearest(queries: DataFrame, rows: DataFrame, k: int = 10, key: str = "vec_id", code: str = "code") -> DataFrame:
    """Return query_id, neighbour_id, distance and rank for the ``k`` rows nearest to each query.

    Distances are Hamming distances, ties go to the smaller id, and a query that is itself among
    the rows finds itself. Rows and queries without an id or a code are left out; repeated rows
    count once.
    """
    clean = lambda df: df.select(F.col(key).alias("id"), F.col(code).alias("code")).dropna().dropDuplicates()
    same_code = Window.partitionBy("code").orderBy("id")
    codes = (clean(rows).withColumn("place", F.row_number().over(same_code)).where(F.col("place") <= k)
             .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = clean(queries)
    many = lambda df, most: max(1, -(-df.count() // most))
    blocks, shares = many(codes, BLOCK_CODES), many(asked, BLOCK_QUERIES)
    spread = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = codes.select(spread("code", blocks).alias("block"), every(shares).alias("share"), "code", "ids")
    right = asked.select(every(blocks).alias("block"), spread("id", shares).alias("share"), "id", "code")

    def search(_key: tuple, index: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(index) and len(wanted):
            tree, ids = CodeIndex(index["code"].to_numpy().astype(np.int64).view(np.uint64)), index["ids"].to_numpy()
            weights = np.array([len(x) for x in ids])
            for query, value in zip(wanted["id"], wanted["code"].to_numpy().astype(np.int64).view(np.uint64)):
                near = [(int(d), int(i)) for at, d in zip(*tree.search(value, weights, k)) for i in ids[at]]
                out += [(query, i, d) for d, i in sorted(near)[:k]]
        return pd.DataFrame(out, columns=["query_id", "neighbour_id", "distance"])

    found = left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInPandas(
        search, "query_id long, neighbour_id long, distance int")
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
