"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node in `links` (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. Every step is a minimum per node and a
    join, so a node with very many links is aggregated before the shuffle and split after.
    Links with a null end or from a node to itself are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("apart"))
    now = stored(pairs.where("apart and a is not null and b is not null").select("a", "b").distinct())
    state = fingerprint(now)
    while True:
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = now.join(lowest.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(moved.union(least.select("a", "low")).where("a != b").distinct())
        before, state = state, fingerprint(now)
        if before == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every link (a[i], b[i]) the same label, the smallest one reachable.

    `labels` holds for each node the smallest node of its group so far.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
