"""Groups of linked rows, found by star contraction on links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns a and b. Returns node and component; nodes
    without links are left out. Each round points neighbours to the smallest
    node around them, first across and then along the links (Kiveris et al.,
    2014), and stores the result; the rounds grow with the logarithm of a
    group's diameter. A node with very many links is only ever aggregated or
    joined, so no task needs all of its links at once.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.where("a != b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        across = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = across.groupBy("a").agg(F.min("b").alias("m"))
        along = across.join(least, "a")
        edges = (
            along.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        )


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the nodes joined by the pairs ``a[i], b[i]`` one label each group, in place.

    ``labels`` starts as ``arange(n)`` and may carry earlier merges.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
