"""Mean silhouettes of labelled points, exact or against weighted centres.

Distances are summed in tasks over small tiles of points, so no pair of points is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .kmeans import even_parts

Z3 = ("z1", "z2", "z3")
TILE = 1 << 16  # distances held at a time
_SUMS = "model string, total double, points long, clusters int"


def distance_sums(x: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per point, the weighted sum of its distances to the targets; one sum per column when ``weights`` has columns."""
    out = np.zeros((len(x), *weights.shape[1:]))
    width = max(1, min(len(targets), 4096))
    height = max(1, TILE // width)
    held = np.empty((2, height, width))  # memory that all tiles use
    for t in range(0, len(targets), width):
        axes, w = np.ascontiguousarray(targets[t:t + width].T), weights[t:t + width]
        for p in range(0, len(x), height):
            tile = x[p:p + height]
            total, d = held[:, :len(tile), :len(w)]
            for i, axis in enumerate(axes):
                square = d if i else total
                np.subtract(tile[:, i, None], axis, out=square)
                square *= square
                if i:
                    total += square
            out[p:p + height] += np.sqrt(total, out=total) @ w
    return out


def scores(own: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Silhouette of each point from its distance sums and the sizes of the clusters; ``own`` is the column of its cluster."""
    at = np.arange(len(own))
    alone = sizes[own] <= 1
    a = sums[at, own] / np.where(alone, 1, sizes[own] - 1)
    others = sums / sizes
    others[at, own] = np.inf
    b = others.min(axis=1)
    most = np.maximum(a, b)
    return np.where(alone | (most == 0), 0.0, (b - a) / np.where(most == 0, 1.0, most))


def _means(sums: DataFrame, *by: str) -> DataFrame:
    """A model with a single cluster has no silhouette."""
    return sums.groupBy("model", *by).agg(F.when(F.max("clusters") > 1, F.sum("total") / F.sum("points")).alias("silhouette"))


def silhouette(points: DataFrame, block_size: int = 4096, seed: int = 42) -> DataFrame:
    """(model, silhouette): exact mean silhouette of the labelled points (z1..z3, cluster).

    Equal points of a cluster become one that counts as many times. Points are hashed into blocks of about ``block_size``,
    and a task sets one block against all blocks of its model, one after the other. The work grows with the square of the
    different points; see ``approx_silhouette`` for many."""
    points = points.groupBy("model", "cluster", *Z3).agg(F.count(F.lit(1)).alias("n"))
    largest = points.groupBy("model").count().agg(F.max("count"), F.count("*")).first()
    blocks = max(1, math.ceil((largest[0] or 0) / block_size))
    block = F.pmod(F.xxhash64(F.lit(seed), "cluster", *Z3), F.lit(blocks)).cast("int")
    packed = points.groupBy("model", block.alias("block")).agg(F.collect_list(F.struct("cluster", "n", *Z3)).alias("p")).select(
        "model", "block", *[F.col(f"p.{c}").alias(c) for c in ("cluster", "n", *Z3)])
    # Every block goes to each block that it meets; a block comes first among those it is set against.
    met = packed.join(packed.select("model", F.col("block").alias("anchor")), "model")
    met = met.repartition(max(1, blocks * largest[1]), "model", "anchor").sortWithinPartitions(
        "model", "anchor", F.col("block") != F.col("anchor"), "block")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, x, own, times, sums, sizes = None, None, None, None, {}, {}

        def result() -> pd.DataFrame:
            names = sorted(sums)
            size = np.array([sizes[c] for c in names], dtype=float)
            total = scores(np.searchsorted(names, own), np.stack([sums[c] for c in names], axis=1), size) @ times
            return pd.DataFrame([(key[0], total, times.sum(), len(names))], columns=["model", "total", "points", "clusters"])

        for batch in batches:
            for row in batch.itertuples(index=False):
                targets, labels, n = np.stack([row.z1, row.z2, row.z3], axis=1).astype(float), np.asarray(row.cluster), np.asarray(row.n)
                if key != (row.model, row.anchor):
                    if key:
                        yield result()
                    key, x, own, times, sums, sizes = (row.model, row.anchor), targets, labels, n, {}, {}
                names = np.unique(labels)
                weights = (labels[:, None] == names) * n[:, None].astype(float)
                for c, column, size in zip(names.tolist(), distance_sums(x, targets, weights).T, weights.sum(axis=0)):
                    sums[c] = sums.get(c, 0.0) + column
                    sizes[c] = sizes.get(c, 0) + size
        if key:
            yield result()

    return _means(met.mapInPandas(scored, _SUMS))


def approx_silhouette(points: DataFrame, cells: int = 12**3, axes: Sequence[str] = Z3) -> DataFrame:
    """(model, silhouette) with every point scored against weighted centres instead of all points; see ``approx_silhouettes``."""
    return approx_silhouettes(points.withColumn("clusters", F.array("cluster")), cells, axes).drop("labelling")


def approx_silhouettes(points: DataFrame, cells: int = 12**3, axes: Sequence[str] = Z3) -> DataFrame:
    """(model, labelling, silhouette) for each of several labellings of the same points, ``clusters[labelling]``.

    Quantiles cut each cluster of the last labelling, which should be the finest, into slices along each of the ``axes``.
    The points of a cell that share all labels are replaced by their mean, weighted by their number. A cluster has ``cells``
    cells at most (but two slices per axis), so the work grows with the points and the table of centres, which every
    task gets, does not. The distances from a point to the centres serve all labellings."""
    axes = list(axes)
    bins = max(2, int(cells ** (1 / len(axes)) + 1e-9))
    shares = [i / bins for i in range(1, bins)]
    points = points.select("model", "clusters", F.element_at("clusters", -1).alias("cluster"), *axes)
    cuts = points.groupBy("model", "cluster").agg(*[F.percentile_approx(z, shares).alias(f"_{z}") for z in axes])
    cut = points.join(F.broadcast(cuts), ["model", "cluster"])

    def slice_of(z: str):
        return F.size(F.filter(f"_{z}", lambda q: q < F.col(z))).alias(f"_at_{z}")

    centres = cut.groupBy("model", "clusters", *map(slice_of, axes)).agg(F.count(F.lit(1)).alias("n"), *[F.avg(z).alias(z) for z in axes])
    held = {model: (rows[axes].to_numpy(float), rows["n"].to_numpy(float), np.stack(rows["clusters"]))
            for model, rows in centres.toArrow().to_pandas().groupby("model")}

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = {}
        for batch in batches:
            for model, rows in batch.groupby("model"):
                at, n, labels = held[model]
                names = [np.unique(column) for column in labels.T]
                if model not in weights:  # a column for each cluster of each labelling
                    weights[model] = np.concatenate([(column[:, None] == each) * n[:, None] for column, each in zip(labels.T, names)], axis=1)
                own, sizes = np.stack(rows["clusters"]), weights[model].sum(axis=0)
                sums, first, found = distance_sums(rows[axes].to_numpy(float), at, weights[model]), 0, []
                for i, each in enumerate(names):
                    part = slice(first, first := first + len(each))
                    found.append((model, i, scores(np.searchsorted(each, own[:, i]), sums[:, part], sizes[part]).sum(), len(own), len(each)))
                yield pd.DataFrame(found, columns=["model", "labelling", "total", "points", "clusters"])

    return _means(points.drop("cluster").repartition(even_parts(points)).mapInPandas(scored, f"labelling int, {_SUMS}"), "labelling")
