"""The staged refresh: a rerun reads the committed stages instead of rewriting them,
and its result equals the enriched catalog."""

from __future__ import annotations

import os

from pubrank.plans import inputs as I
from pubrank.plans import jobs


def test_rerun_reuses_committed_stages(spark, small_dir):
    first = jobs.catalog_refresh(spark, small_dir, run_id="rerun-check")
    folder = I.Refresh(spark, small_dir, "rerun-check").folder
    local = folder.replace("file:", "")
    stamps = {n: os.path.getmtime(os.path.join(local, n, "_SUCCESS")) for n in
              ("games_clean", "combined", "combined_clean", "quarantine", "unreadable_ids", "cleaning_audit")}
    second = jobs.catalog_refresh(spark, small_dir, run_id="rerun-check")
    after = {n: os.path.getmtime(os.path.join(local, n, "_SUCCESS")) for n in stamps}
    assert stamps == after
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(first) == rows(second)
    assert rows(second) == rows(jobs.enrich_app_catalog(spark, small_dir).select(*first.columns))
    # Nothing half-written is left next to the stages.
    assert not [n for n in os.listdir(local) if n.startswith("_writing-")]
