"""Shared building blocks of the composed jobs: the eight cleaned sources, the
combined table, the enriched catalog and the publisher table, each as a lazy
DataFrame over the raw exports in ``data_dir``."""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from .. import presets
from ..operators import catalog as C
from ..operators import cleaning as K
from ..operators import segments as S
from ..sources.tables import Clustering, read_raw, table_path
from .stages import run_folder, stage

RAW_TABLES = ("app_records", "genre_rows", "category_rows", "tag_rows", "description_rows", "promo_rows",
              "review_rows", "insight_rows")
# Exports that name the weekly batch of each row.
BATCHED = ("app_records", "insight_rows")


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: raw(spark, data_dir, n) for n in RAW_TABLES}


# Stage table names of the refresh and the cleaning job each one holds.
CLEAN_STAGES = {
    "games_clean": ("app_records", K.clean_app_records),
    "genres_clean": ("genre_rows", K.clean_genre_rows),
    "categories_clean": ("category_rows", K.clean_category_rows),
    "tags_clean": ("tag_rows", K.clean_tag_rows),
    "descriptions_clean": ("description_rows", K.clean_description_rows),
    "promotional_clean": ("promo_rows", K.clean_promo_rows),
    "reviews_clean": ("review_rows", K.clean_review_rows),
    "insights_clean": ("insight_rows", K.clean_insight_rows),
}


@functools.lru_cache(maxsize=1)
def _code_version() -> str:
    """Digest of this package's source (taken once per process), so stage tables of
    older code are not reused."""
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


# Stages with a row or more per app lie clustered by app id, one bucket for so many bytes of raw exports.
BUCKET_BYTES = 128 << 20
LEAST_BUCKETS = 8
BY_APP = (*CLEAN_STAGES, "combined", "combined_clean")


def input_version(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Digest of the raw exports (path, total size, number of files and modification time of each
    table) and of the code, as stage tables are reused only for the same input and code; and the bytes of
    the exports."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts, total = [_code_version()], 0
    for name in RAW_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(conf)
        held = fs.getContentSummary(p)
        total += held.getLength()
        parts.append(f"{p}:{held.getLength()}:{held.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16], total


class Refresh:
    """The stage tables of one catalog refresh over ``data_dir``.

    A stage is computed and written the first time it is asked for and read back
    afterwards; stages depend on written upstream stages, never on the raw plan.
    Without ``run_id`` the run folder is named after the input and code version, so
    jobs over the same exports share the stages. With ``last_batch`` the listings and insights
    of later export batches are left out, which gives the catalog as it stood then.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_id: str | None = None, last_batch: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.last_batch = last_batch
        version, size = input_version(spark, data_dir)
        run = run_id or version
        self.by_app = Clustering("app_id", max(LEAST_BUCKETS, -(-size // BUCKET_BYTES)))
        self.folder = run_folder(spark, "catalog_refresh", data_dir, run if last_batch is None else f"{run}-{last_batch}")

    def raw(self, name: str) -> DataFrame:
        df = raw(self.spark, self.data_dir, name)
        return df if self.last_batch is None or name not in BATCHED else df.where(df.batch_no <= self.last_batch)

    def table(self, name: str) -> DataFrame:
        if name in CLEAN_STAGES and self.last_batch is not None and CLEAN_STAGES[name][0] not in BATCHED:
            return Refresh(self.spark, self.data_dir).table(name)  # the same at every batch
        if name in CLEAN_STAGES:
            return self._cleaned(name)
        return stage(self.spark, self.folder, name, lambda: self._build(name), self.by_app if name in BY_APP else None)

    def _cleaned(self, name: str) -> DataFrame:
        """A cleaned table. Its export is counted while it is read for the stage; the counts are stored before the
        stage is complete, so a complete stage always has them."""
        source, job = CLEAN_STAGES[name]
        watch = Observation(name)

        def store_counts(written: str) -> None:
            rows = self.spark.read.parquet(written).count()
            counts = json.dumps({"rows_kept": rows} | watch.get, sort_keys=True)
            stage(self.spark, self.folder, f"{name}_counts", lambda: self.spark.createDataFrame([(counts,)], "counts string"))

        return stage(self.spark, self.folder, name, lambda: job(self.raw(source), watch), self.by_app, store_counts)

    def cleaned(self) -> dict[str, DataFrame]:
        """All cleaned tables by name. They do not depend on each other, so a few are made at a time, which keeps cores busy
        while the last tasks of one run."""
        with ThreadPool(4) as pool:
            return dict(zip(CLEAN_STAGES, pool.map(inheritable_thread_target(self.spark)(self.table), CLEAN_STAGES)))

    def counts(self, name: str) -> dict[str, int]:
        """Of the export behind the cleaned table ``name``: rows_read, rows_kept, bad_id_rows and what else its cleaning counts."""
        self.table(name)
        return json.loads(self.spark.read.parquet(f"{self.folder}/{name}_counts").first()["counts"])

    def _build(self, name: str) -> DataFrame:
        if name == "quarantine":
            return K.quarantine_overlong_rows(raw(self.spark, self.data_dir, "category_rows"),
                                              raw(self.spark, self.data_dir, "description_rows"))
        if name == "combined":
            t = self.cleaned()
            return C.combine_app_sources(t["games_clean"], t["descriptions_clean"], t["genres_clean"],
                                         t["promotional_clean"], t["insights_clean"], t["tags_clean"],
                                         t["reviews_clean"], t["categories_clean"])
        if name == "combined_clean":
            return C.enrich_app_catalog(self.table("combined"))
        if name == "publishers":
            return C.rollup_publisher_features(C.with_growth(self.table("combined_clean")))
        if name == "segments":
            return kmeans_points(self.table("publishers"))
        raise KeyError(name)


def combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return Refresh(spark, data_dir).table("combined")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Refresh(spark, data_dir).table("combined_clean")


def catalog_with_growth(spark: SparkSession, data_dir: str, as_of: str = presets.AS_OF_DATE) -> DataFrame:
    return C.with_growth(catalog(spark, data_dir), as_of)


def publishers(spark: SparkSession, data_dir: str, as_of: str = presets.AS_OF_DATE) -> DataFrame:
    """The publisher table: the twelve rolled-up model features per publisher."""
    if as_of != presets.AS_OF_DATE:
        return C.rollup_publisher_features(catalog_with_growth(spark, data_dir, as_of))
    return Refresh(spark, data_dir).table("publishers")


def standin_points(rollup: DataFrame, models=presets.MODELS) -> DataFrame:
    return S.standin_clusters(S.model_points(rollup, models))


def standin_summary(rollup: DataFrame, models=presets.MODELS) -> tuple[DataFrame, DataFrame]:
    """(labelled points, cluster summary) of the deterministic stand-in labels."""
    pts = standin_points(rollup, models)
    return pts, S.score_clusters(pts)


def standin_flags(rollup: DataFrame, models=presets.MODELS) -> DataFrame:
    pts, summ = standin_summary(rollup, models)
    return S.flag_best_clusters(pts, summ)


def kmeans_points(rollup: DataFrame, models=presets.MODELS, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Model points labelled by the best of ``restarts`` k-means fits per model."""
    pts = S.standardized_points(S.model_points(rollup, models))
    labels = S.kmeans_segments(pts, models, seed=seed, restarts=restarts)
    return pts.join(labels.select("publisher", "model", "cluster"), ["publisher", "model"])


def votes_of(flags: DataFrame, models=presets.MODELS) -> DataFrame:
    return S.consensus_votes(flags, models)

