"""Connected components, inside one task with numpy and over a cluster with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import saved


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 joined by the pairs (a, b), the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b): the smallest node it reaches.

    Alternates two steps until nothing moves: every node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. Both keep all nodes connected and the
    number of links within that of the input, so a large component becomes a star in a few
    rounds. Each round is written out and the next one starts from its files.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high <> low").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        seen = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        edges = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        edges = edges.where("high <> low").distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("m"))
        edges = edges.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e"))
        edges = saved(edges.select("e.*").where("high <> low").distinct(), "links")
