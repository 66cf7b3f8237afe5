"""Stage tables: write a job's output once, then read it back.

Writing a stage cuts the lineage (a lost executor recomputes from the stage, not
from the raw exports) and lets a rerun resume: a stage folder holding Spark's
``_SUCCESS`` marker is complete and is read instead of recomputed; an
interrupted write leaves only a folder under another name.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import Clustering, commit_table, input_fingerprint, is_complete, read_clustered, work_dir

log = logging.getLogger("pubrank")


def run_folder(spark: SparkSession, job: str, data_dir: str, run_id: str | None = None) -> str:
    """Folder for one run of ``job`` over ``data_dir`` under the shared work folder.

    With ``run_id`` the folder is stable, so a rerun finds the stages of the stopped
    run; without one every call gets a fresh folder.
    """
    rid = run_id or uuid.uuid4().hex[:12]
    return work_dir(spark, "pubrank", job, input_fingerprint(data_dir, rid))


def stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame],
          by: Clustering | None = None, when_written: Callable[[str], object] | None = None) -> DataFrame:
    """Return the stage ``name`` under ``folder``, computing and writing it only when no
    complete copy exists. The write is committed by renaming a fresh folder into
    place, so a reader never sees a half-written stage. With ``by`` its rows are clustered;
    ``when_written`` is called with the written folder before anyone sees the stage."""
    path = f"{folder}/{name}"
    if is_complete(spark, path):
        log.info("stage %s already complete at %s", name, path)
    else:
        path = commit_table(spark, build(), path, by=by, when_written=when_written)
        log.info("stage %s written to %s", name, path)
    return read_clustered(spark, path, by) if by else spark.read.parquet(path)
