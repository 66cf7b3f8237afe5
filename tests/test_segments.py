"""Scaling, scores, silhouettes, k-means and the vote on small planted inputs."""

from __future__ import annotations

import inspect
import math
import time

import pytest
from pyspark.sql import functions as F

from pubrank import presets
from pubrank.operators import segments as S
from pubrank.operators.kmeans import even_parts


def points(spark, rows, model="m1", k=2):
    return spark.createDataFrame([(f"p{i}", model, k, *[float(v) for v in xyz], c) for i, (xyz, c) in enumerate(rows)],
                                 "publisher string, model string, k int, z1 double, z2 double, z3 double, cluster int")


def test_standardize_laws(spark):
    roll = spark.createDataFrame([("a", 1.0, 3.0), ("b", 2.0, 3.0), ("c", 6.0, 3.0)], "publisher string, x double, y double")
    z = S.standardize_publisher_features(roll, ("x", "y")).toPandas()
    x = z[z.feature == "x"].z
    assert abs(x.sum()) < 1e-9 and abs((x ** 2).mean() - 1.0) < 1e-9
    assert (z[z.feature == "y"].z == 0.0).all()


def test_weighted_minmax_example(spark):
    pts = spark.createDataFrame([("a", "m", 0.0, 7.0, 1.0), ("b", "m", 5.0, 7.0, 1.0), ("c", "m", 10.0, 7.0, 1.0)],
                                "publisher string, model string, f1 double, f2 double, f3 double")
    pts = pts.withColumns({"w1": F.lit(0.5), "w2": F.lit(0.4), "w3": F.lit(0.0)})
    got = {r["publisher"]: r["score"] for r in S.weighted_minmax_scores(pts).collect()}
    assert got == {"a": 0.0, "b": 0.25, "c": 0.5}


def test_exact_silhouette_example_and_singletons(spark):
    pts = points(spark, [((0.0, 0, 0), 0), ((1.0, 0, 0), 0), ((4.0, 0, 0), 1), ((5.0, 0, 0), 1)])
    got = S.silhouette(pts).first()["silhouette"]
    assert abs(got - 0.746032) < 1e-6
    one = points(spark, [((0.0, 0, 0), 0), ((1.0, 0, 0), 0)])
    assert S.silhouette(one).first()["silhouette"] is None
    single = points(spark, [((0.0, 0, 0), 0), ((3.0, 0, 0), 1), ((4.0, 0, 0), 1)])
    # The singleton scores 0; the point at 3 scores (3 - 1) / 3 and the one at 4 (4 - 1) / 4.
    want = (0 + 2 / 3 + 3 / 4) / 3
    assert abs(S.silhouette(single, block_size=1).first()["silhouette"] - want) < 1e-9


def test_block_split_matches_single_block(spark):
    rows = [((math.sin(i), math.cos(i * 1.3), i % 5 * 0.1), i % 3) for i in range(60)]
    pts = points(spark, rows, k=3)
    a = S.silhouette(pts, block_size=1000).first()["silhouette"]
    b = S.silhouette(pts, block_size=7).first()["silhouette"]
    c = S.approx_silhouette(pts).first()["silhouette"]
    assert abs(a - b) < 1e-9 and abs(a - c) < 1e-9


def test_many_equal_points_are_measured_once(spark):
    """300,000 points at 60 places: all their pairs would take minutes."""
    rows = [((math.sin(i), math.cos(i * 1.3), i % 5 * 0.1), i % 3) for i in range(60)]
    copies = 5000
    pts = points(spark, rows, k=3).crossJoin(spark.range(copies)).withColumn("publisher", F.concat_ws("-", "publisher", "id")).drop("id")
    want = 0.0
    for at, own in rows:
        sums = [copies * sum(math.dist(at, other) for other, c in rows if c == cluster) for cluster in range(3)]
        a = sums.pop(own) / (20 * copies - 1)
        b = min(sums) / (20 * copies)
        want += (b - a) / max(a, b) / len(rows)
    start = time.monotonic()
    got = S.silhouette(pts).first()["silhouette"]
    assert abs(got - want) < 1e-9
    assert time.monotonic() - start < 60


def test_refine_converges_to_nearest_centres(spark):
    rows = [((0.0, 0, 0), 1), ((0.2, 0, 0), 0), ((5.0, 0, 0), 0), ((5.3, 0, 0), 1), ((10.0, 0, 0), 2)]
    pts = points(spark, rows, k=3)
    out = S.refine_clusters(pts).orderBy("publisher").collect()
    labels = [r["cluster"] for r in out]
    assert labels[0] == labels[1] and labels[2] == labels[3] and len(set(labels)) == 3
    assert abs(out[0]["sse"] - (0.02 + 0.045)) < 1e-9


def test_kmeans_recovers_planted_clusters(spark):
    rows = []
    for c, centre in enumerate([(0.0, 0.0, 0.0), (10.0, 0.0, 0.0), (0.0, 10.0, 0.0)]):
        for i in range(10):
            rows.append(((centre[0] + (i % 3) * 0.1, centre[1] + (i % 2) * 0.1, 0.0), c))
    pts = points(spark, rows, model="model1", k=3).drop("cluster")
    spec = (presets.ModelSpec("model1", ("a", "b", "c"), (1.0, 0.0, 0.0), 3, 1.0),)
    out = S.kmeans_segments(pts, spec, restarts=3).toPandas().sort_values("publisher", key=lambda s: s.str[1:].astype(int))
    groups = [set(out.cluster.iloc[j * 10:(j + 1) * 10]) for j in range(3)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
    elbow = {r["k"]: r["sse"] for r in S.segment_fits(pts, spec, k_max=4, restarts=3).collect()}
    assert elbow[1] > elbow[2] > elbow[3] >= elbow[4] - 1e-9


def test_votes_and_ranking(spark):
    flags = spark.createDataFrame(
        [("a", "model1", 0, True), ("a", "model2", 0, True), ("b", "model3", 0, True), ("b", "model4", 0, True),
         ("b", "model5", 0, True), ("c", "model1", 1, False)],
        "publisher string, model string, cluster int, is_best boolean")
    votes = {r["publisher"]: (r["votes"], r["weighted_votes"]) for r in S.consensus_votes(flags).collect()}
    assert votes["a"] == (2, 0.55) and votes["b"] == (3, 0.55) and votes["c"] == (0, 0.0)
    ranked = [(r["publisher_id"], r["publisher"]) for r in S.rank_publishers(S.consensus_votes(flags)).collect()]
    assert ranked == [(1, "b"), (2, "a"), (3, "c")]


def test_elbow_has_as_many_starts_as_the_segments(spark, monkeypatch):
    starts = []
    monkeypatch.setattr(S, "best_centres", lambda points, columns, ks, restarts, *rest: starts.append(restarts) or {})
    S.segment_fits(spark.createDataFrame([], "model string, z1 double, z2 double, z3 double"))
    assert set(starts) == {inspect.signature(S.kmeans_segments).parameters["restarts"].default}


def test_all_fits_share_their_rounds(spark):
    rows = [((math.sin(i), math.cos(i * 1.3), i % 5 * 0.1), 0) for i in range(60)]
    spark.sparkContext.setJobGroup("all fits", "all fits")
    fits = S.segment_fits(points(spark, rows, model="model1"), presets.MODELS[:1]).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("all fits")
    spark.sparkContext.setJobGroup("others", "others")
    assert [r["k"] for r in fits] == list(range(1, 11)) and 0 < len(jobs) < 60


def test_far_cluster_is_found_from_a_small_sample(spark):
    rows = [((i % 50 * 0.01, i % 7 * 0.01, 0), 0) for i in range(3000)] + [((5 + i % 50 * 0.01, 0, 0), 0) for i in range(3000)] + [((900, 0, 0), 0)]
    pts = points(spark, rows).withColumn("model", F.lit("m"))
    cost, centres = S.best_centres(pts, ["z1", "z2", "z3"], {"m": [3]}, sample_size=300, rows_per_partition=1000)["m"][3]
    assert sorted(round(c[0], 6) for c in centres) == [0.245, 5.245, 900.0]
    assert cost == pytest.approx(2 * 3000 * (50**2 - 1) / 12 * 1e-4 + sum((i % 7 * 0.01 - centres[0][1]) ** 2 for i in range(3000)), rel=1e-6)


def test_comparison_scores_each_number_of_segments_on_its_own_clusters(spark):
    rows = [((c * 10 + i % 5 * 0.1, i % 3 * 0.1, 0), 0) for c in range(3) for i in range(20)]
    pts = points(spark, rows, model="model1")
    fits = S.segment_fits(pts, presets.MODELS[:1], k_max=4)
    got = S.compare_segment_counts(pts, fits).toPandas()
    assert got[got.recommended].k.unique().tolist() == [3] and got.groupby("k").publishers.sum().to_dict() == {2: 60, 3: 60, 4: 60}
    for r in fits.where("k > 1").collect():
        nearest = F.array_min(F.array(*[F.struct(sum((F.col(z) - v) ** 2 for z, v in zip(S.Z3, c)).alias("d"), F.lit(i).alias("i"))
                                        for i, c in enumerate(r["centres"])]))["i"]
        exact = S.silhouette(pts.withColumn("cluster", nearest)).first()["silhouette"]
        assert got[got.k == r["k"]].silhouette.unique() == pytest.approx([exact], abs=1e-6)


def test_heavy_work_per_point_is_spread_over_the_cores(spark):
    few, many = spark.range(100), spark.range(0, 150_000, numPartitions=1)
    assert even_parts(few) == 1 and even_parts(many) == max(2, min(spark.sparkContext.defaultParallelism, 75))
