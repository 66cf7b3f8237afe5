"""Price history, source coverage and segments by own settings on small made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubrank.operators import history, segments
from pubrank.plans import jobs


def test_periods_follow_export_time_not_arrival(spark):
    rows = [(1, "1999", "20,000 .. 50,000", 1, "2025-01-01"), (1, "999", "20,000 .. 50,000", 2, "2025-01-15"),
            (1, "1999", "20,000 .. 50,000", 3, "2025-01-08"), (1, "999", "50,000 .. 100,000", 3, "2025-01-15"),
            (2, None, "many", 1, "2025-01-01"), (2, "x", None, 2, "2025-01-08"), (2, "0", None, 3, "2025-01-15"), (None, "5", None, 1, "2025-01-01")]
    table = spark.createDataFrame(rows * 2, "app_id long, price string, owners_range string, batch_no int, exported_at string")
    got = history.price_owner_history(table).orderBy("app_id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        (1, "2025-01-01", "2025-01-15", 19.99, 20000, 50000), (1, "2025-01-15", None, 9.99, 50000, 100000),
        (2, "2025-01-01", "2025-01-15", None, None, None), (2, "2025-01-15", None, 0.0, None, None)]


def test_coverage_counts_every_row(spark, small_dir):
    got = jobs.app_source_coverage(spark, small_dir).toPandas()
    assert got.app_id.is_unique and got.app_id.notna().all()
    for name in ("tag_rows", "category_rows", "promo_rows", "insight_rows"):
        raw = Counter(r[0] for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select("app_id").collect() if r[0] is not None)
        assert {i: n for i, n in zip(got.app_id, got[name]) if n} == raw
    assert got.combined_rows.sum() == jobs.combine_app_sources(spark, small_dir).count()


FEATURES = (("a", "sum", 1.0), ("b", "median", -0.5))


def test_segments_by_settings_find_planted_groups(spark):
    rows = []
    for i in range(60):
        a, b = ((10, 1), (200, 2), (200, 90))[i % 3]
        rows += [(f"p{i:02}", float(a + i % 5), float(b)), (f"p{i:02}", None, float(b + 2))]
    got = segments.segment_by_settings(segments.rollup_by_settings(spark.createDataFrame(rows, "publisher string, a double, b double"), FEATURES),
                                       FEATURES, k=3, best=2).orderBy("publisher").collect()
    groups = [{r.cluster for r in got[g::3]} for g in range(3)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
    assert [got[g].is_best for g in range(3)] == [False, True, True]
    assert got[1].score == pytest.approx(1 - 0.5 * (3 - 2) / (91 - 2)) and got[1].b == 3.0 and got[3].a == 13.0


def test_segments_by_settings_with_few_points(spark):
    table = spark.createDataFrame([("x", 1.0, 5.0), ("y", 2.0, 5.0), ("z", 2.0, 5.0)], "publisher string, a double, b double")
    got = {r.publisher: r for r in segments.segment_by_settings(table, FEATURES, k=4, best=1).collect()}
    assert got["y"].cluster == got["z"].cluster != got["x"].cluster and got["y"].is_best and not got["x"].is_best
    assert segments.segment_by_settings(table.where(F.lit(False)), FEATURES).count() == 0
