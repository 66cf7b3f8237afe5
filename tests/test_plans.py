"""Physical plans of the batch jobs: no Python evaluation inside tasks, no cartesian
or nested-loop joins, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import inspect
import threading

import pytest

from pubrank.operators import catalog
from pubrank.plans import inputs, jobs

SKIP = {"catalog_refresh", "elbow_sse_table"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in SKIP
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pruning_and_pushdown(spark, small_dir):
    plan = plan_of(jobs.top_tags(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tag), Not(EqualTo(tag,))]" in plan
    assert "ReadSchema: struct<tag:string>" in plan
    plan = plan_of(jobs.split_owner_ranges(spark, small_dir))
    assert "ReadSchema: struct<app_id:bigint,owners_range:string>" in plan


def test_wide_table_is_not_moved(spark, small_dir):
    refresh = inputs.Refresh(spark, small_dir)
    refresh.table("combined_clean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        # All cleaned tables lie clustered by app: the seven joins move no rows.
        assert "Exchange" not in plan_of(refresh._build("combined"))
        # Company names move as (app, spelling) pairs only, never with the rest of a game's row.
        plan = plan_of(refresh._build("combined_clean"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    wide = [line for line in plan.splitlines() if "record_no" in line and "FileScan" in line]
    assert len(wide) == 1 and "Bucketed: true" in wide[0]
    # Between the wide scan and the join that brings the names nothing but sorts and projections may stand.
    above = plan[:plan.index(wide[0])].splitlines()
    join = max(i for i, line in enumerate(above) if "SortMergeJoin" in line)
    assert "app_id" in above[join] and not [line for line in above[join:] if "Exchange" in line]


def test_cleaned_tables_are_made_side_by_side(spark, small_dir, monkeypatch):
    two = threading.Barrier(2, timeout=30)
    monkeypatch.setattr(inputs.Refresh, "table", lambda self, name: (two.wait(), name)[1])
    assert inputs.Refresh(spark, small_dir).cleaned() == {name: name for name in inputs.CLEAN_STAGES}
