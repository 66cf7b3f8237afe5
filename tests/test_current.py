"""One row per app, market shares, weight drift and CSV exports; all rows are made up for the tests."""

from __future__ import annotations

import json

import pytest

from pubrank.operators import reports, segments
from pubrank.plans import jobs


def test_estimated_silhouette_is_near_the_exact_one(spark, data_root):
    points = jobs._standin_z_points(spark, f"{data_root}/sf0.1").persist()
    exact = dict(map(tuple, segments.silhouette(points).collect()))
    for model, value in segments.approx_silhouette(points).collect():
        assert value == pytest.approx(exact[model], abs=0.02)
    one = segments.approx_silhouette(points.selectExpr("model", "publisher", "0 cluster", "z1", "z2", "z3"))
    assert {r.silhouette for r in one.collect()} == {None}


def test_full_ranking_is_numbered_like_the_short_one(spark):
    votes = spark.range(500).selectExpr("concat('p', id) publisher", "cast(id % 5 as int) votes", "id % 7 / 7D weighted_votes")
    full = segments.rank_publishers(votes, None).where("publisher_id <= 100").orderBy("publisher_id").collect()
    assert full == segments.rank_publishers(votes, 100).orderBy("publisher_id").collect()


def test_unreadable_rows_are_kept_whole(spark):
    tables = {"tag_rows": spark.createDataFrame([(None, "Indie"), (1, "RPG")], "app_id long, tag string"),
              "genre_rows": spark.createDataFrame([("x7", None), ("7.0", "RPG")], "app_ref string, genre string"),
              "app_records": spark.createDataFrame([(1, ["12a", "Name"]), (2, ["12", "Name"])], "record_no long, cells array<string>")}
    got = {r.source: json.loads(r.record) for r in reports.unreadable_id_rows(tables).collect()}
    assert got["tag_rows"] == {"app_id": None, "tag": "Indie"} and got["genre_rows"] == {"app_ref": "x7", "genre": None}
    assert got["app_records"]["cells"] == ["12a", "Name"]
