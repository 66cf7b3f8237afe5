"""Publisher segmentation and consensus: scaling, weighted min-max scores, k-means
segments, cluster scoring, silhouettes and the weighted vote.

The publisher table has one row per publisher; every job here starts from it. Per
model work runs on a long table (publisher x model) so the five models share one
scan and one shuffle instead of five. Global statistics (means, deviations, minima
and maxima) are grouped by model or feature and joined back on that key: the
statistics side has one row per model or feature, a bound that does not grow with
the data.
"""

from __future__ import annotations

import functools
import json
import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from .kmeans import best_centres, even_parts, nearest_centres
from .numbering import numbered
from .silhouettes import Z3, approx_silhouette, approx_silhouettes, silhouette

log = logging.getLogger("pubrank")

F3 = ("f1", "f2", "f3")
W3 = ("w1", "w2", "w3")


def model_points(rollup: DataFrame, models=presets.MODELS) -> DataFrame:
    """Long table: (publisher, model, m, k, vote_weight, f1..f3, w1..w3, num_games).

    f1..f3 are the model's features in its listed order, w1..w3 their score weights.
    """
    specs = []
    for i, m in enumerate(models, 1):
        specs.append(F.struct(
            F.lit(m.name).alias("model"), F.lit(i).alias("m"), F.lit(m.k).alias("k"),
            F.lit(float(m.vote_weight)).alias("vote_weight"),
            *[F.col(f).cast("double").alias(a) for f, a in zip(m.features, F3)],
            *[F.lit(float(w)).alias(a) for w, a in zip(m.weights, W3)],
        ))
    return rollup.select("publisher", F.col("num_games").alias("num_games"),
                         F.explode(F.array(*specs)).alias("p")).select("publisher", "num_games", "p.*")


def standin_clusters(points: DataFrame) -> DataFrame:
    """Deterministic stand-in labels: (games per publisher + model number) mod k."""
    return points.withColumn("cluster", F.pmod(F.col("num_games").cast("bigint") + F.col("m"), F.col("k")).cast("int"))


# ---------------------------------------------------------------- scaling


def standardize_publisher_features(rollup: DataFrame, features=presets.PUBLISHER_FEATURES) -> DataFrame:
    """(publisher, feature, z): population z-score per feature; a constant feature gives 0."""
    long = rollup.select("publisher", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])).alias("p")).select("publisher", "p.*")
    stats = long.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    return long.join(F.broadcast(stats), "feature").select(
        "publisher", "feature",
        F.when(F.col("sd") > 0, (F.col("x") - F.col("mean")) / F.col("sd")).otherwise(F.lit(0.0)).alias("z"))


def standardized_points(points: DataFrame) -> DataFrame:
    """Add z1..z3: each model feature z-scored over all publishers (population deviation)."""
    stats = points.groupBy("model").agg(
        *[F.avg(f).alias(f"{f}_mean") for f in F3], *[F.stddev_pop(f).alias(f"{f}_sd") for f in F3])
    joined = points.join(F.broadcast(stats), "model")
    return joined.withColumns({
        z: F.when(F.col(f"{f}_sd") > 0, (F.col(f) - F.col(f"{f}_mean")) / F.col(f"{f}_sd")).otherwise(F.lit(0.0))
        for f, z in zip(F3, Z3)
    }).drop(*[f"{f}_mean" for f in F3], *[f"{f}_sd" for f in F3])


def minmax_score(values: list[str], mins: list[str], maxs: list[str], weights: list[str]) -> Column:
    """Sum of weight x (v - min) / (max - min); a constant column contributes 0."""
    total = F.lit(0.0)
    for v, lo, hi, w in zip(values, mins, maxs, weights):
        scaled = F.coalesce(F.try_divide(F.col(v) - F.col(lo), F.col(hi) - F.col(lo)), F.lit(0.0))
        total = total + F.col(w) * scaled
    return total


def weighted_minmax_scores(points: DataFrame) -> DataFrame:
    """(publisher, model, score) under each model's weights of min-max scaled features."""
    rng = points.groupBy("model").agg(*[F.min(f).alias(f"{f}_min") for f in F3],
                                      *[F.max(f).alias(f"{f}_max") for f in F3])
    scored = points.join(F.broadcast(rng), "model")
    return scored.select("publisher", "model", minmax_score(
        list(F3), [f"{f}_min" for f in F3], [f"{f}_max" for f in F3], list(W3)).alias("score"))


# ---------------------------------------------------------------- cluster profiles and flags


def score_clusters(labelled: DataFrame) -> DataFrame:
    """(model, cluster, f1_mean, f2_mean, f3_mean, score) over clusters with members.

    Means are of the unscaled features; the score min-max scales each mean across the
    model's clusters.
    """
    summ = labelled.groupBy("model", "cluster").agg(
        *[F.avg(f).alias(f"{f}_mean") for f in F3], *[F.first(w).alias(w) for w in W3])
    rng = summ.groupBy("model").agg(*[F.min(f"{f}_mean").alias(f"{f}_min") for f in F3],
                                    *[F.max(f"{f}_mean").alias(f"{f}_max") for f in F3])
    scored = summ.join(rng, "model")
    return scored.select(
        "model", "cluster", *[f"{f}_mean" for f in F3],
        minmax_score([f"{f}_mean" for f in F3], [f"{f}_min" for f in F3], [f"{f}_max" for f in F3],
                     list(W3)).alias("score"))


def best_clusters(summary: DataFrame) -> DataFrame:
    """(model, best_cluster): highest score rounded to 9 places, ties to the smaller label."""
    return summary.groupBy("model").agg(F.max_by("cluster", F.struct(
        F.round("score", 9).alias("s"), (-F.col("cluster")).alias("c"))).alias("best_cluster"))


def flag_best_clusters(labelled: DataFrame, summary: DataFrame) -> DataFrame:
    """(publisher, model, cluster, is_best) for every labelled publisher."""
    best = best_clusters(summary)
    return labelled.join(F.broadcast(best), "model", "left").select(
        "publisher", "model", "cluster", F.coalesce(F.col("cluster") == F.col("best_cluster"), F.lit(False)).alias("is_best"))


def consensus_votes(flags: DataFrame, models=presets.MODELS, weighted: bool = True) -> DataFrame:
    """One row per publisher: is_best_<model> flags (missing is false), votes and
    weighted_votes (rounded to 9 places so float sums do not split true ties)."""
    cols = []
    for m in models:
        cols.append(F.coalesce(F.max(F.when(F.col("model") == m.name, F.col("is_best"))), F.lit(False))
                    .alias(f"is_best_{m.name}"))
    out = flags.groupBy("publisher").agg(*cols)
    votes = sum((F.col(f"is_best_{m.name}").cast("int") for m in models), F.lit(0))
    out = out.withColumn("votes", votes.cast("int"))
    if weighted:
        wv = sum((F.col(f"is_best_{m.name}").cast("double") * F.lit(float(m.vote_weight)) for m in models), F.lit(0.0))
        out = out.withColumn("weighted_votes", F.round(wv, 9))
    return out


def rank_publishers(votes: DataFrame, n: int | None = presets.RANKING_SIZE) -> DataFrame:
    """(publisher_id, publisher, votes, weighted_votes): 1-based position by weighted
    votes desc, votes desc, publisher asc. The ranking is cut to ``n`` rows before it
    is numbered; a full ranking (None) is numbered in parallel."""
    order = [F.desc("weighted_votes"), F.desc("votes"), F.asc("publisher")]
    if n is None:
        return numbered(votes, order, "publisher_id").select("publisher_id", "publisher", "votes", "weighted_votes")
    top = votes.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("publisher_id"), "publisher", "votes", "weighted_votes")


# ---------------------------------------------------------------- k-means
#
# ``best_centres`` finds the segments. Refining given labels follows a fixed update rule, so it
# has its own rounds below: one Spark job per round over all models, which returns the sums
# and counts of each cluster.

# Per model, the fits to run: id, k, current and previous centres, and (for the final
# labelling) the cluster renumbering and the fit's squared error.
_FITS_TYPE = ("map<string, array<struct<fit:int, k:int, centres:array<array<double>>, "
              "prev:array<array<double>>, renum:array<int>, sse:double>>>")


def _with_fits(pts: DataFrame, fits: dict[int, dict]) -> DataFrame:
    """Each point once per fit of its model, with that fit's fields as columns.

    The fit table travels as one JSON literal that the optimizer folds to a constant
    map, so a round needs no join and no broadcast job; its size is bounded by the
    number of fits and k, never by the data.
    """
    by_model: dict[str, list] = {}
    for f, spec in fits.items():
        by_model.setdefault(spec["model"], []).append({
            "fit": int(f), "k": int(spec["k"]),
            "centres": [None if c is None else [float(v) for v in c] for c in spec["centres"]],
            "prev": None if spec.get("prev") is None else [None if c is None else [float(v) for v in c] for c in spec["prev"]],
            "renum": spec.get("renum"), "sse": spec.get("sse"),
        })
    table = F.from_json(F.lit(json.dumps(by_model)), _FITS_TYPE)
    return pts.select("*", F.explode(table[F.col("model")]).alias("_fit")).select(*pts.columns, "_fit.*")


def _nearest_of(centres: str) -> Column:
    """struct(d, i): squared distance to, and index of, the nearest non-NULL centre in
    ``centres`` (ties to the smaller index); NULL when there is none."""
    cands = F.transform(F.col(centres), lambda c, i: F.struct(
        F.when(c.isNotNull(), (F.col("z1") - c[0]) ** 2 + (F.col("z2") - c[1]) ** 2
               + (F.col("z3") - c[2]) ** 2).alias("d"), i.alias("i")))
    return F.array_min(F.filter(cands, lambda x: x["d"].isNotNull()))


def compact_points(points: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Cache the points in about one partition per ``rows_per_partition`` rows.

    Every k-means round is one small job over these points; sizing the partitions
    by row count keeps a round to a few tasks on small inputs and spreads large
    inputs over the cluster.
    """
    n = points.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    return points.repartition(parts).persist()


def lloyd(points: DataFrame, fits: dict[int, tuple[str, int]], start_labels: str, max_rounds: int = 100) -> dict[int, dict]:
    """Reassign points from the labels in column ``start_labels`` until none moves.

    ``fits`` maps a fit to (model, k); returns fit -> {model, k, centres, sse}. An empty
    cluster keeps its last centre."""
    means: dict[str, dict[int, list[float]]] = {}
    for r in points.groupBy("model", start_labels).agg(*[F.avg(z).alias(z) for z in Z3]).collect():
        means.setdefault(r["model"], {})[r[start_labels]] = [r[z] for z in Z3]
    state = {f: {"model": m, "k": k, "centres": [means.get(m, {}).get(i) for i in range(k)], "prev": None, "sse": 0.0}
             for f, (m, k) in fits.items()}
    live = dict(state)
    for rnd in range(max_rounds):
        if not live:
            break
        before = F.col(start_labels) if rnd == 0 else _nearest_of("prev")["i"]
        rows = _with_fits(points, live).withColumn("_a", _nearest_of("centres"))
        rows = rows.withColumn("_moved", F.coalesce(F.col("_a.i") != before, F.lit(True)))
        got = rows.groupBy("fit", F.col("_a.i").alias("c")).agg(
            *[F.avg(z).alias(z) for z in Z3], F.count_if("_moved").alias("moved")).collect()
        log.info("round %d: %d models still move", rnd + 1, len(live))
        moved = dict.fromkeys(live, 0)
        for st in live.values():
            st["prev"], st["centres"] = st["centres"], list(st["centres"])
        for r in got:
            live[r["fit"]]["centres"][r["c"]] = [r[z] for z in Z3]
            moved[r["fit"]] += r["moved"]
        live = {f: st for f, st in live.items() if moved[f]}
    for r in _with_fits(points, state).groupBy("fit").agg(F.sum(_nearest_of("centres")["d"]).alias("d")).collect():
        state[r["fit"]]["sse"] = float(r["d"] or 0.0)
    return state


def labels_for(points: DataFrame, state: dict[int, dict], fit_of_model: dict[str, int]) -> DataFrame:
    """(publisher, model, cluster, sse) under the final centres of one fit per model.
    Clusters are renumbered by sorted centre."""
    chosen = {}
    for m, f in fit_of_model.items():
        cs = state[f]["centres"]
        order = sorted((i for i, c in enumerate(cs) if c is not None), key=lambda i: tuple(cs[i]))
        renum = {old: new for new, old in enumerate(order)}
        chosen[f] = {"model": m, "k": state[f]["k"], "centres": cs, "renum": [renum.get(i, -1) for i in range(len(cs))],
                     "sse": float(state[f]["sse"])}
    rows = _with_fits(points, chosen)
    return rows.select("publisher", "model", F.element_at("renum", _nearest_of("centres")["i"] + 1).alias("cluster"),
                       "sse")


def kmeans_segments(points: DataFrame, models=presets.MODELS, seed: int = 42, restarts: int = 10,
                    max_rounds: int = 300) -> DataFrame:
    """(publisher, model, cluster, sse): per model, k-means on z1..z3 with ``restarts``
    starts, keeping the fit with the lowest squared error."""
    best = best_centres(points, Z3, {m.name: [m.k] for m in models}, restarts, seed, max_rounds)
    fits = {}
    for i, m in enumerate(models):
        cost, centres = best[m.name][m.k]
        fits[i] = {"model": m.name, "k": m.k, "centres": centres, "sse": cost}
    return labels_for(points.select("model", "publisher", *Z3), fits, {m.name: i for i, m in enumerate(models)})


AGGREGATES = {"sum": F.sum, "mean": F.avg, "median": F.median, "min": F.min, "max": F.max}


def rollup_by_settings(catalog: DataFrame, features=presets.SEGMENT_FEATURES) -> DataFrame:
    """One row per publisher with each (column, aggregate, weight) of ``features``; NULL counts as 0."""
    return catalog.groupBy("publisher").agg(*[
        AGGREGATES[how](F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias(f) for f, how, _ in features])


def _segments(rollup: DataFrame, weights: dict[str, float], k: int, best: int, restarts: int, seed: int) -> tuple[DataFrame, list[str]]:
    """``rollup`` with cluster, score, is_best and the z-score of each feature, and the names of these z columns."""
    names = list(weights)
    stats = rollup.agg(*[F.avg(f) for f in names], *[F.stddev_pop(f) for f in names]).first()
    scaled = [f"_z{i}" for i in range(len(names))]
    points = rollup.withColumns({
        z: (F.col(f) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        for z, f, mean, sd in zip(scaled, names, stats, stats[len(names):])})
    centres = sorted(best_centres(points.withColumn("model", F.lit("")), scaled, {"": [k]}, restarts, seed)[""][k][1])
    near = [F.struct(sum(((F.col(z) - F.lit(v)) ** 2 for z, v in zip(scaled, c)), F.lit(0.0)).alias("d"), F.lit(i).alias("i"))
            for i, c in enumerate(centres)]
    labelled = points.withColumn("cluster", F.array_min(F.array(*near))["i"] if near else F.lit(None).cast("int"))

    means = [r.asDict() for r in labelled.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in names]).collect()]
    scores = dict.fromkeys((r["cluster"] for r in means), 0.0)
    for f, weight in weights.items():
        low, high = min((r[f] for r in means), default=0.0), max((r[f] for r in means), default=0.0)
        for r in means:
            scores[r["cluster"]] += weight * (r[f] - low) / (high - low) if high > low else 0.0
    order = sorted(scores, key=lambda c: (-round(scores[c], 9), c))
    table = rollup.sparkSession.createDataFrame([(c, float(scores[c]), c in order[:best]) for c in order],
                                                "cluster int, score double, is_best boolean")
    return labelled.join(F.broadcast(table), "cluster"), scaled


def segment_by_settings(rollup: DataFrame, features=presets.SEGMENT_FEATURES, k: int = 4, best: int = 2,
                        restarts: int = 10, seed: int = 42) -> DataFrame:
    """``rollup`` with cluster, score and is_best: k-means on the z-scores of the features.

    A cluster's score is the weighted sum of its mean features, min-max scaled over the
    clusters; the ``best`` highest scores are marked, ties by the smaller cluster number."""
    weights = {f: weight for f, _, weight in features}
    return _segments(rollup, weights, k, best, restarts, seed)[0].select("publisher", *weights, "cluster", "score", "is_best")


def own_model_votes(rollup: DataFrame, models: Sequence[presets.OwnModel], restarts: int = 10,
                    seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The votes of the caller's own models, each model's clusters, and each model's silhouette.

    Votes have a row per publisher: cluster_<model>, is_best_<model>, votes and weighted_votes. Clusters have model, cluster,
    publishers, score, is_best and means, a map of mean features. Each model is fitted on its own features."""
    labels, clusters, silhouettes = [], [], []
    for m in models:
        points, axes = _segments(rollup, m.weights, m.k, m.best, restarts, seed)
        points = points.withColumn("model", F.lit(m.name))
        labels.append(points.select("publisher", "model", "cluster", "is_best"))
        means = F.create_map(*[x for f in m.weights for x in (F.lit(f), F.avg(f))])
        clusters.append(points.groupBy("model", "cluster", "score", "is_best").agg(F.count("*").alias("publishers"), means.alias("means")))
        silhouettes.append(approx_silhouette(points, axes=axes))
    labelled = functools.reduce(DataFrame.union, labels)
    of = lambda m, column: F.max(F.when(F.col("model") == m.name, F.col(column))).alias(f"{column}_{m.name}")
    votes = labelled.groupBy("publisher").agg(*[of(m, "cluster") for m in models], *[of(m, "is_best") for m in models])
    flags = [(F.col(f"is_best_{m.name}").cast("int"), m.vote_weight) for m in models]
    votes = votes.withColumns({"votes": sum((f for f, _ in flags), F.lit(0)),
                               "weighted_votes": F.round(sum((f * F.lit(float(w)) for f, w in flags), F.lit(0.0)), 9)})
    return votes, functools.reduce(DataFrame.union, clusters), functools.reduce(DataFrame.union, silhouettes)


def segment_fits(points: DataFrame, models=presets.MODELS, k_max: int = 10, seed: int = 42,
                 restarts: int = 10, max_rounds: int = 300) -> DataFrame:
    """(model, k, sse, centres) for k = 1..k_max: the k-means fit with the lowest squared error over ``restarts`` starts;
    k = 1 is the squared distance to the mean."""
    best = best_centres(points, Z3, {m.name: range(1, k_max + 1) for m in models}, restarts, seed, max_rounds)
    rows = [(model, k, cost, sorted(centres)) for model, fits in best.items() for k, (cost, centres) in sorted(fits.items()) if centres]
    return points.sparkSession.createDataFrame(rows, "model string, k int, sse double, centres array<array<double>>")


def compare_segment_counts(points: DataFrame, fits: DataFrame) -> DataFrame:
    """The clusters of every fit with two or more, each with size and centre, and the fit's squared error and silhouette.

    ``recommended`` marks the k with the model's highest silhouette, ties to the smaller k. The silhouette is the estimate of
    ``approx_silhouettes``. ``fits`` holds one row per model and k."""
    held: dict[str, dict[int, np.ndarray]] = {}
    for r in fits.where("k > 1").orderBy("model", "k").select("model", "k", "centres").collect():
        held.setdefault(r["model"], {})[r["k"]] = np.array(r["centres"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, rows in batch[batch["model"].isin(held)].groupby("model"):
                x = rows[list(Z3)].to_numpy(float)
                yield rows.assign(clusters=list(np.stack([nearest_centres(x, c)[0] for c in held[model].values()], axis=1)))

    labelled = points.select("model", *Z3)
    labelled = labelled.repartition(even_parts(labelled)).mapInPandas(nearest, "model string, z1 double, z2 double, z3 double, clusters array<int>")
    ks = points.sparkSession.createDataFrame([(m, i, k) for m, found in held.items() for i, k in enumerate(found)], "model string, labelling int, k int")
    each = labelled.select("model", *Z3, F.posexplode("clusters").alias("labelling", "cluster")).join(F.broadcast(ks), ["model", "labelling"])
    clusters = each.groupBy("model", "k", "cluster").agg(
        F.count("*").alias("publishers"), *[F.avg(z).alias(f"f{i}_center") for i, z in enumerate(Z3, 1)],
        (F.count("*") * sum((F.var_pop(z) for z in Z3), F.lit(0.0))).alias("_error"))
    scores = approx_silhouettes(labelled).join(F.broadcast(ks), ["model", "labelling"]).drop("labelling")
    best = scores.where("silhouette is not null").groupBy("model").agg(F.max_by("k", F.struct("silhouette", -F.col("k"))).alias("_best"))
    errors = clusters.groupBy("model", "k").agg(F.sum("_error").alias("sse"))
    return clusters.drop("_error").join(errors.join(scores, ["model", "k"]).join(best, "model", "left"), ["model", "k"]).select(
        *clusters.columns[:-1], "sse", "silhouette", F.coalesce(F.col("k") == F.col("_best"), F.lit(False)).alias("recommended"))


def refine_clusters(points: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Lloyd reassignment per model from the labels in ``cluster`` until no point
    moves (or ``max_rounds``); ties go to the smaller cluster number and an empty
    cluster keeps its last centre. Returns (publisher, model, cluster, sse)."""
    pts = compact_points(points.select("model", "publisher", *Z3, F.col("cluster").alias("_start"), "k"))
    ks = {r["model"]: r["k"] for r in pts.select("model", "k").distinct().collect()}
    pts = pts.drop("k")
    final = {f: st | {"prev": None} for f, st in lloyd(pts, dict(enumerate(sorted(ks.items()))), "_start", max_rounds).items()}
    return _with_fits(pts, final).select(
        "publisher", "model", _nearest_of("centres")["i"].cast("int").alias("cluster"), "sse")
