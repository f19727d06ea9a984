"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.stages import reliable


def as_stars(links: np.ndarray) -> np.ndarray:
    """The components of a few links (one pair a row), each node linked to the smallest of its component."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends, least = ends.reshape(-1, 2), np.arange(len(nodes))
    while len(ends):
        low = least[ends].min(1)
        before = least.copy()
        for side in (0, 1):
            np.minimum.at(least, before[ends[:, side]], low)
        while (least != least[least]).any():
            least = least[least]
        if (least == before).all():
            break
    linked = least != np.arange(len(nodes))
    return np.stack([nodes[least[linked]], nodes[linked]], 1)


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of its neighbourhood."""
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    rest = pairs.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for all nodes that have a link to another.

    ``links`` has two integer columns; a component is named by its smallest node. Links are
    rewired step by step until each component is a star around that node, which takes a number
    of steps that grows with the logarithm of the component's size. Each step is checkpointed.
    """
    one, two = (F.col(c) for c in links.columns[:2])
    stars = reliable(links.where(one != two).select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct())
    while True:
        inner = stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        again = stars.groupBy("a").count().where("count > 1").select("a")
        if inner.select("a").union(again).isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        stars = reliable(_smaller_to_smallest(_towards_smallest(stars)))
