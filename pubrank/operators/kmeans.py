"""k-means for many models, numbers of clusters and starts at once.

Every start is seeded and settled on a small weighted sample; starts that settle on the same
centres go on as one. All that remain are then refined over all points together: a round is one
pass over the points, so the number of Spark jobs does not grow with the number of fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_SIZE = 10_000
TOLERANCE = 1e-6  # a fit has settled when no centre moves further


def even_parts(points: DataFrame, most_rows: int = 100_000, least_rows: int = 2_000) -> int:
    """Number of parts for work that is heavy per point: one for each core, unless they get very small or large."""
    n = points.count()
    return max(1, math.ceil(n / most_rows), min(points.sparkSession.sparkContext.defaultParallelism, n // least_rows))


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, the nearest centre of each point; ties to the smaller index."""
    best, at = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
    axes = np.ascontiguousarray(x.T)
    for i, centre in enumerate(centres):
        d = np.zeros(len(x))
        for axis, c in zip(axes, centre):
            d += (axis - c) ** 2
        at[d < best] = i
        np.minimum(best, d, out=best)
    return at, best


def cluster_sums(x: np.ndarray, weights: np.ndarray | None, centres: np.ndarray) -> np.ndarray:
    """Per centre: the weight, the weighted sums and the squared error of the points nearest to it."""
    at, d = nearest_centres(x, centres)
    of = lambda v: np.bincount(at, v if weights is None else v * weights, len(centres))
    return np.stack([of(np.ones(len(x))), *map(of, x.T), of(d)], axis=1)


def moved_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The means of the clusters; an empty one keeps its centre."""
    return np.where(sums[:, :1] > 0, sums[:, 1:-1] / np.maximum(sums[:, :1], 1e-300), centres)


def has_settled(old: np.ndarray, new: np.ndarray) -> bool:
    return bool((((new - old) ** 2).sum(axis=1) <= TOLERANCE**2).all())


def settle(x: np.ndarray, weights: np.ndarray, k: int, seed: int, max_rounds: int) -> np.ndarray:
    """Centres of one k-means fit of weighted points, started by k-means++ with the best of a few draws for each centre."""
    rng = np.random.default_rng(seed)
    chosen = [x[rng.choice(len(x), p=weights / weights.sum())]]
    far = ((x - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k:
        share = far * weights
        drawn = x[rng.choice(len(x), size=2 + int(math.log(k)), p=share / share.sum())]
        left = [np.minimum(far, ((x - c) ** 2).sum(axis=1)) for c in drawn]
        best = int(np.argmin([d @ weights for d in left]))
        chosen.append(drawn[best])
        far = left[best]
    centres = np.array(chosen)
    for _ in range(max_rounds):
        old, centres = centres, moved_centres(centres, cluster_sums(x, weights, centres))
        if has_settled(old, centres):
            break
    return centres[np.lexsort(centres.T[::-1])]


def weighted_sample(points: DataFrame, columns: Sequence[str], key: str, size: int, seed: int) -> DataFrame:
    """About ``size`` points of each model with the weight they stand for; all points of a model with half as many.

    Half of a point's chance is the same for all and half follows its squared distance to the mean, so that the far
    points, which often are clusters of their own, are kept. The hash of ``key`` decides, so reruns agree."""
    stats = points.groupBy("model").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_mean_{c}") for c in columns],
                                        sum((F.var_pop(c) for c in columns), F.lit(0.0)).alias("_spread"))
    distance = sum(((F.col(c) - F.col(f"_mean_{c}")) ** 2 for c in columns), F.lit(0.0))
    share = (1 + F.coalesce(F.try_divide(distance, F.col("_spread")), F.lit(0.0))) / (2 * F.col("_n"))
    chance = F.least(F.lit(1.0), share * size)
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return points.join(F.broadcast(stats), "model").withColumn("_chance", chance).where(draw < F.col("_chance")).select(
        "model", *columns, (1 / F.col("_chance")).alias("weight"))


def _settled_starts(points: DataFrame, columns: Sequence[str], key: str, ks: dict[str, Sequence[int]], restarts: int,
                    seed: int, max_rounds: int, size: int) -> list[tuple[str, int, np.ndarray]]:
    """(model, k, centres) of the different fits that the starts reach on the sample."""
    spark = points.sparkSession
    sample = weighted_sample(points, columns, key, size, seed).toArrow().to_pandas()
    held = {m: (rows[list(columns)].to_numpy(float), rows["weight"].to_numpy(float)) for m, rows in sample.groupby("model")}
    fits, starts = [], []
    for model, wanted in ks.items():
        if model not in held:
            continue
        distinct = np.unique(held[model][0], axis=0)
        if len(distinct) <= max(wanted):  # the points that the sample lacks count too
            found = points.where(F.col("model") == model).select(*columns).distinct().limit(max(wanted) + 1).collect()
            distinct = np.array(sorted(map(tuple, found)), dtype=float)
        for k in wanted:
            if len(distinct) <= k:
                fits.append((model, k, distinct))
            elif len(np.unique(held[model][0], axis=0)) <= k:
                fits.append((model, k, distinct[:k]))
            else:
                starts += [(model, k, seed + r) for r in range(restarts if k > 1 else 1)]

    def settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(m, k, settle(*held[m], k, s, max_rounds).ravel().tolist()) for m, k, s in batch.itertuples(index=False)],
                               columns=["model", "k", "centres"])

    if starts:
        tasks = min(len(starts), 4 * spark.sparkContext.defaultParallelism)
        table = spark.createDataFrame(starts, "model string, k int, start int").repartition(tasks)
        for r in table.mapInPandas(settled, "model string, k int, centres array<double>").collect():
            fits.append((r["model"], r["k"], np.array(r["centres"]).reshape(r["k"], -1)))
    different = {(m, k, np.round(c, 6).tobytes()): (m, k, c) for m, k, c in fits}
    return sorted(different.values(), key=lambda f: (f[0], f[1], f[2].tolist()))


def best_centres(points: DataFrame, columns: Sequence[str], ks: dict[str, Sequence[int]], restarts: int = 10, seed: int = 42,
                 max_rounds: int = 300, key: str = "publisher", sample_size: int = SAMPLE_SIZE,
                 rows_per_partition: int = 100_000) -> dict[str, dict[int, tuple[float, list[list[float]]]]]:
    """model -> k -> (squared error, centres) of the best of ``restarts`` k-means fits for each k in ``ks[model]``.

    ``points`` has ``model``, ``key`` and the ``columns``. With no more distinct points than clusters every point is a centre."""
    columns = list(columns)
    points = points.select("model", key, *columns)
    parts = even_parts(points, rows_per_partition)
    points = points.repartition(parts).sortWithinPartitions("model").persist()
    fits = dict(enumerate(_settled_starts(points, columns, key, ks, restarts, seed, max_rounds, sample_size)))
    live, costs = dict(fits), {}
    sums_type = "fit int, cluster int, " + ", ".join(f"s{i} double" for i in range(len(columns) + 2))
    for rnd in range(max_rounds + 1):
        if not live:
            break

        def sums(batches: Iterator[pd.DataFrame], live=live) -> Iterator[pd.DataFrame]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for model, rows in batch.groupby("model"):
                    x = rows[columns].to_numpy(float)
                    for fit, (of, _, centres) in live.items():
                        if of == model:
                            totals[fit] = totals.get(fit, 0) + cluster_sums(x, None, centres)
            yield pd.DataFrame([(fit, i, *row) for fit, t in totals.items() for i, row in enumerate(t.tolist())],
                               columns=["fit", "cluster", *[f"s{i}" for i in range(len(columns) + 2)]])

        found = points.mapInPandas(sums, sums_type)
        if parts > 1:
            found = found.groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in found.columns[2:]])
        totals = {fit: np.zeros((len(c), len(columns) + 2)) for fit, (_, _, c) in live.items()}
        for r in found.collect():
            totals[r["fit"]][r["cluster"]] = r[2:]
        after = {}
        for fit, (model, k, centres) in live.items():
            costs[fit] = float(totals[fit][:, -1].sum())
            moved = moved_centres(centres, totals[fit])
            if rnd < max_rounds and not has_settled(centres, moved):
                after[fit] = fits[fit] = (model, k, moved)
        live = after
    points.unpersist()
    best: dict[str, dict[int, tuple[float, list[list[float]]]]] = {m: {k: (0.0, []) for k in wanted} for m, wanted in ks.items()}
    for fit in sorted(fits, key=lambda f: costs[f], reverse=True):
        model, k, centres = fits[fit]
        best[model][k] = (costs[fit], centres.tolist())
    return best
