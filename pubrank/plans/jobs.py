"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame over the raw
exports in ``data_dir`` (one Parquet table per export).

Cleaning jobs write their stage table under the shared work folder and return it
read back; analysis jobs return lazy plans. Jobs named ``*_standin`` use the
deterministic stand-in segment labels ((games + model number) mod k) in place of
k-means labels, which makes every downstream number reproducible for validation.
"""

from __future__ import annotations

import functools
import json
import logging
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import presets
from ..functions.text import parse_app_id, strip_ws
from ..operators import catalog as C
from ..operators import cleaning as K
from ..operators import current as N
from ..operators import history as H
from ..operators import portfolio as P
from ..operators import reports as R
from ..operators import segments as S
from ..operators.numbering import numbered
from . import inputs as I
from ..sources.csv import scan_csv
from ..sources.tables import input_fingerprint, is_complete, table_path, write_stats
from ..streaming.jobs import upsert_latest_records
from .stages import stage

log = logging.getLogger("pubrank")


def _cleaning_stage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A cleaned table, written once per input version as a stage of the refresh; logs what the cleaning counted."""
    refresh = I.Refresh(spark, data_dir)
    log.info("%s: %s", name, refresh.counts(name))
    return refresh.table(name)


def _report(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A result table written once per input version beside the stages of the refresh."""
    return stage(spark, I.Refresh(spark, data_dir).folder, name, build)


# ---------------------------------------------------------------- cleaning


def repair_wrapped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.repair_wrapped_records(I.raw(spark, data_dir, "app_records")).select("record_no", "cells")


def realign_price_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.realign_price_fields(I.raw(spark, data_dir, "app_records"))


def extract_listed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.extract_listed_prices(I.raw(spark, data_dir, "app_records"))


def normalize_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.normalize_release_dates(I.raw(spark, data_dir, "app_records"))


def canonical_app_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.canonical_app_languages(I.raw(spark, data_dir, "app_records"))


def clean_app_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "games_clean")


def canonical_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.canonical_genre_pairs(I.raw(spark, data_dir, "genre_rows"))


def clean_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "genres_clean")


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.translate_categories(I.raw(spark, data_dir, "category_rows"))


def clean_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "categories_clean")


def clean_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "tags_clean")


def clean_description_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "descriptions_clean")


def clean_promo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "promotional_clean")


def conform_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.conform_review_records(I.raw(spark, data_dir, "review_rows"))


def infer_review_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.infer_review_column_types(K.conform_review_records(I.raw(spark, data_dir, "review_rows")))


def classify_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.classify_review_text(infer_review_column_types(spark, data_dir))


def clean_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "reviews_clean")


def clean_insight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_stage(spark, data_dir, "insights_clean")


def developer_publisher_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.developer_publisher_mode(K.insight_keyed_rows(I.raw(spark, data_dir, "insight_rows")))


def split_owner_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.split_owner_ranges(I.raw(spark, data_dir, "insight_rows"))


def quarantine_overlong_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long rows with their overflow; writes them and reports their number per export."""
    aside = I.Refresh(spark, data_dir).table("quarantine")
    for row in aside.groupBy(aside.columns[0]).count().collect():
        log.warning("%s: %d over-long rows set aside", *row)
    return aside


def parse_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_ids = R.raw_id_texts(I.raw(spark, data_dir, "app_records"), I.raw(spark, data_dir, "genre_rows"),
                             I.raw(spark, data_dir, "description_rows"), I.raw(spark, data_dir, "review_rows"))
    return R.parse_app_ids(raw_ids)


# ---------------------------------------------------------------- wide table and catalog


def combine_app_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table; reports how many rows repeated keys of the joined tables add."""
    refresh = I.Refresh(spark, data_dir)
    combined = refresh.table("combined")
    log.info("combined: %d rows more than listings", combined.count() - refresh.table("games_clean").count())
    return combined


def enrich_app_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.catalog(spark, data_dir)


def convert_prices_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.combined(spark, data_dir).select("record_no", "app_id", C.price_in_eur().alias("price_in_eur"))


def merge_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..functions.values import merge_lists
    return I.combined(spark, data_dir).select(
        "record_no", "app_id", merge_lists("genres_x", "genres_y").alias("genres"),
        merge_lists("languages_x", "languages_y").alias("languages"))


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolve_company_names(I.combined(spark, data_dir))


def derive_app_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    df = I.combined(spark, data_dir).withColumn("price_in_eur", C.price_in_eur())
    return df.select("record_no", "app_id", *[v.alias(k) for k, v in C.kpi_columns().items()])


def app_growth_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.combined(spark, data_dir).select(
        "record_no", "app_id", *[v.alias(k) for k, v in C.growth_columns().items()])


def encode_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merge_genre_lists(spark, data_dir)
    top = C.top_list_items(merged, "genres", 10)
    return merged.select("record_no", "app_id", C.genre_flags("genres", top).alias("genre_flags"))


def publisher_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "publisher_kpis", lambda: C.publisher_risk_kpis(I.catalog(spark, data_dir)))


def rollup_publisher_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.publishers(spark, data_dir).select("publisher", *presets.PUBLISHER_FEATURES)


def publisher_features_of_file(spark: SparkSession, path: str) -> DataFrame:
    """The publisher features from a catalog that was saved as CSV, for example by a spreadsheet."""
    numbers = [c for c in presets.PUBLISHER_FEATURES if c not in C.PUBLISHER_COUNTS]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("publisher", "developer", "languages")])
    schema = schema.add("app_id", T.LongType())
    for name in numbers:
        schema = schema.add(name, T.DoubleType())
    rollup = C.rollup_publisher_features(scan_csv(spark, path, schema))
    return rollup.select("publisher", *presets.PUBLISHER_FEATURES)


def collect_publisher_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.collect_publisher_genres(I.catalog(spark, data_dir))


def standout_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.standout_publishers(I.catalog_with_growth(spark, data_dir))


# ---------------------------------------------------------------- scaling and stand-in segments


def standardize_publisher_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.standardize_publisher_features(I.publishers(spark, data_dir))


def weighted_minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weighted_minmax_scores(S.model_points(I.publishers(spark, data_dir)))


def score_standin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, summ = I.standin_summary(I.publishers(spark, data_dir))
    return summ


def flag_best_standin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.standin_flags(I.publishers(spark, data_dir))


def consensus_votes_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.votes_of(I.standin_flags(I.publishers(spark, data_dir)))


def rank_publishers_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "standin_ranking", lambda: S.rank_publishers(consensus_votes_standin(spark, data_dir)))


def _standin_z_points(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = I.publishers(spark, data_dir)
    return S.standin_clusters(S.standardized_points(S.model_points(rollup)))


def silhouette_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.silhouette(_standin_z_points(spark, data_dir))


def approx_silhouette_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_silhouette(_standin_z_points(spark, data_dir))


def kmeans_from_standin_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.refine_clusters(_standin_z_points(spark, data_dir))


def _standin_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights over the stand-in votes, written once as a stage of the refresh and
    shared by the weight, statistics and scenario jobs."""
    refresh = I.Refresh(spark, data_dir)

    def build() -> DataFrame:
        cat = C.with_growth(refresh.table("combined_clean"))
        rollup = refresh.table("publishers")
        votes = I.votes_of(I.standin_flags(rollup))
        return P.allocate_weights(P.voted_assets(votes, cat, rollup))

    return stage(spark, refresh.folder, "standin_portfolio", build)


def portfolio_from_standin_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standin_portfolio(spark, data_dir)


def portfolio_stats_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the stand-in portfolio; writes them as one JSON object."""
    stats = P.portfolio_stats(_standin_portfolio(spark, data_dir))
    write_stats(spark, stats, f"{I.Refresh(spark, data_dir).folder}/standin_portfolio_stats")
    return stats


def portfolio_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.evaluate_scenarios(_standin_portfolio(spark, data_dir))


def normalize_candidate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 candidate weightings per model, and the stand-in cluster that each ranks first."""
    return P.with_best_clusters(P.candidate_weights(spark), score_standin_clusters(spark, data_dir))


def weight_sensitivity_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, summ = I.standin_summary(I.publishers(spark, data_dir))
    return _report(spark, data_dir, "standin_best_weights",
                   lambda: P.weight_sensitivity(summ, S.best_clusters(summ), P.candidate_weights(spark)))


def _profile_rows(cat: DataFrame, ranking: DataFrame) -> DataFrame:
    """Catalog rows of the publishers to profile, with the counts of each publisher."""
    top = ranking.filter(F.col("publisher_id") <= presets.PROFILE_SIZE).select(strip_ws("publisher").alias("_pub"))
    cat = cat.join(F.broadcast(top), strip_ws("publisher") == F.col("_pub"), "left_semi")
    counts = C.publisher_counts(cat).select("publisher", "num_developers", "num_languages")
    return cat.join(counts, "publisher", "left")


def profile_standin_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    ranking = rank_publishers_standin(spark, data_dir)
    rows = _profile_rows(I.catalog_with_growth(spark, data_dir), ranking)
    return _report(spark, data_dir, "standin_attributes", lambda: P.profile_top_publishers(ranking, rows))


# ---------------------------------------------------------------- k-means pipelines


def kmeans_publisher_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = S.standardized_points(S.model_points(I.publishers(spark, data_dir)))
    return S.kmeans_segments(pts)


def _segment_fits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Standardized publisher points and the best fit per model and number of segments, fitted once per input version."""
    refresh = I.Refresh(spark, data_dir)
    points = S.standardized_points(S.model_points(refresh.table("publishers")))
    return points, stage(spark, refresh.folder, "segment_fits", lambda: S.segment_fits(points))


def elbow_sse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_fits(spark, data_dir)[1].select("model", "k", "sse")


def recommend_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, 2 to 10 publisher segments compared by squared error and silhouette; writes the comparison."""
    points, fits = _segment_fits(spark, data_dir)
    return _report(spark, data_dir, "segment_counts", lambda: S.compare_segment_counts(points, fits))


def rank_publishers_by_own_models(spark: SparkSession, data_dir: str, models=presets.OWN_MODELS) -> DataFrame:
    """All publishers ranked by the votes of the caller's own models; writes the ranking, each model's clusters and its
    silhouette."""
    refresh = I.Refresh(spark, data_dir)
    run = input_fingerprint(repr(models))

    def build() -> DataFrame:
        votes, clusters, silhouettes = S.own_model_votes(refresh.table("publishers"), models)
        stage(spark, refresh.folder, f"own_clusters_{run}", lambda: clusters)
        stage(spark, refresh.folder, f"own_silhouettes_{run}", lambda: silhouettes)
        return numbered(votes, [F.desc("weighted_votes"), F.desc("votes"), F.asc("publisher")], "place")

    return stage(spark, refresh.folder, f"own_ranking_{run}", build)


def consensus_publisher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means consensus: writes the publisher table, the segment labels, the cluster
    summaries, the silhouettes and the full ranking as stages, and returns the top-100
    ranking."""
    refresh = I.Refresh(spark, data_dir)
    labelled = refresh.table("segments")
    summary = stage(spark, refresh.folder, "cluster_summary", lambda: S.score_clusters(labelled))
    stage(spark, refresh.folder, "silhouettes", lambda: S.approx_silhouette(labelled))
    votes = S.consensus_votes(S.flag_best_clusters(labelled, summary))
    ranked = stage(spark, refresh.folder, "ranking", lambda: S.rank_publishers(votes, None))
    return ranked.filter(F.col("publisher_id") <= presets.RANKING_SIZE)


def _kmeans_votes(refresh: "I.Refresh") -> DataFrame:
    labelled = refresh.table("segments")
    return S.consensus_votes(S.flag_best_clusters(labelled, S.score_clusters(labelled)))


def _kmeans_portfolio(refresh: "I.Refresh") -> DataFrame:
    cat = C.with_growth(refresh.table("combined_clean"))
    rollup = refresh.table("publishers")
    return stage(refresh.spark, refresh.folder, "portfolio",
                 lambda: P.allocate_weights(P.voted_assets(_kmeans_votes(refresh), cat, rollup)))


def publisher_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio weights from the k-means consensus votes; writes the weights, the
    statistics (one JSON object) and the scenarios, and returns the weights."""
    refresh = I.Refresh(spark, data_dir)
    weights = _kmeans_portfolio(refresh)
    write_stats(spark, P.portfolio_stats(weights), f"{refresh.folder}/portfolio_stats")
    stage(spark, refresh.folder, "portfolio_scenarios", lambda: P.evaluate_scenarios(weights))
    return weights


def publisher_weight_drift(spark: SparkSession, data_dir: str, before: int | None = None,
                           after: int | None = None) -> DataFrame:
    """Change of each publisher's portfolio weight from the catalog as of batch ``before`` to that
    as of batch ``after``; by default from the last batch but one to all data. Without listings
    up to ``before`` there is no earlier portfolio. Writes the drift table."""
    batches = [I.raw(spark, data_dir, name).agg(F.max("batch_no")).first()[0] for name in I.BATCHED]
    newest = max((b for b in batches if b is not None), default=0)
    later = I.Refresh(spark, data_dir, last_batch=after)
    earlier = I.Refresh(spark, data_dir, last_batch=(after or newest) - 1 if before is None else before)

    def build() -> DataFrame:
        known = all(not earlier.raw(name).isEmpty() for name in I.BATCHED)
        later.cleaned()  # most of its tables serve the earlier catalog too
        with ThreadPool(2) as pool:
            weights = pool.map(inheritable_thread_target(spark)(_kmeans_portfolio), [later, earlier] if known else [later])
        return P.weight_drift(weights[1] if known else None, weights[0])

    return stage(spark, later.folder, f"weight_drift_{earlier.last_batch}", build)


def model_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the best of 5,000 signed weightings for its best k-means segment;
    writes the best-weights table."""
    refresh = I.Refresh(spark, data_dir)
    labelled = refresh.table("segments")
    summary = S.score_clusters(labelled)
    return stage(spark, refresh.folder, "best_model_weights",
                 lambda: P.weight_sensitivity(summary, S.best_clusters(summary), P.candidate_weights(spark)))


def top_publisher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute profile of the top 20 of the k-means consensus ranking; writes the
    attribute table."""
    refresh = I.Refresh(spark, data_dir)
    cat = C.with_growth(refresh.table("combined_clean"))
    ranking = S.rank_publishers(_kmeans_votes(refresh))
    return stage(spark, refresh.folder, "attributes", lambda: P.profile_top_publishers(ranking, _profile_rows(cat, ranking)))


def segment_publishers_by_settings(spark: SparkSession, data_dir: str, features=presets.SEGMENT_FEATURES,
                                   k: int = 4, best: int = 2) -> DataFrame:
    """Segments under the caller's own features, aggregates and weights; the ``best`` segments count."""
    refresh = I.Refresh(spark, data_dir)
    rollup = stage(spark, refresh.folder, f"rollup_{input_fingerprint(repr(features))}",
                   lambda: S.rollup_by_settings(refresh.table("combined_clean"), features))
    return S.segment_by_settings(rollup, features, k, best)


def kmeans_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and k-means segment: member publishers, the mean unscaled features,
    the weighted min-max score and whether it is the model's best segment."""
    labelled = I.Refresh(spark, data_dir).table("segments")
    summary = S.score_clusters(labelled)
    members = labelled.groupBy("model", "cluster").agg(F.count(F.lit(1)).alias("publishers"))
    best = S.best_clusters(summary)
    return summary.join(members, ["model", "cluster"]).join(best, "model").select(
        "model", "cluster", "publishers", "f1_mean", "f2_mean", "f3_mean", "score",
        (F.col("cluster") == F.col("best_cluster")).alias("is_best"))


def current_app_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One up-to-date row per app. New listing files are merged into the stored newest records
    (a stopped run goes on where it was); the other exports give each app its newest row.
    Writes the catalog table."""
    refresh = I.Refresh(spark, data_dir)

    def joined() -> DataFrame:
        listings = K.clean_app_records(upsert_latest_records(spark, table_path(data_dir, "app_records")))
        return N.join_newest(listings, *[refresh.table(f"{name}_clean") for name in ("genres", "insights", "reviews")])

    apps = stage(spark, refresh.folder, "current_apps_as_typed", joined)
    return stage(spark, refresh.folder, "current_apps", lambda: C.with_resolved_companies(apps))


def _apps_as_typed(refresh: I.Refresh) -> DataFrame:
    """One row per app of a refresh, which may stand at an earlier batch."""
    listings = K.clean_app_records(N.newest_records(refresh.raw("app_records")))
    return N.join_newest(listings, *[refresh.table(f"{name}_clean") for name in ("genres", "insights", "reviews")])


def _batches(spark: SparkSession, data_dir: str) -> list[int]:
    """All export batches, in order: one small number a week."""
    found = [I.raw(spark, data_dir, name).select("batch_no") for name in I.BATCHED]
    return sorted(r["batch_no"] for r in found[0].union(found[1]).distinct().collect() if r["batch_no"] is not None)


def _catalog_at(spark: SparkSession, data_dir: str, batch: int | None) -> DataFrame:
    if batch is None:
        return current_app_catalog(spark, data_dir)
    refresh = I.Refresh(spark, data_dir, last_batch=batch)
    apps = stage(spark, refresh.folder, "current_apps_as_typed", lambda: _apps_as_typed(refresh))
    return stage(spark, refresh.folder, "current_apps", lambda: C.with_resolved_companies(apps))


def catalog_change_report(spark: SparkSession, data_dir: str, before: int | None = None, after: int | None = None) -> DataFrame:
    """What changed in the catalog of one row per app between batch ``before`` and batch ``after``, by default what the last
    batch brought; writes the changes."""
    if before is None:
        before = (after or max(_batches(spark, data_dir), default=0)) - 1
    old, new = _catalog_at(spark, data_dir, before), _catalog_at(spark, data_dir, after)
    return _report(spark, data_dir, f"catalog_changes_{before}_{after}", lambda: N.catalog_changes(old, new))


def publisher_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's apps and estimated revenue as of every export batch; writes the trend."""
    folder = I.Refresh(spark, data_dir).folder

    def at_batch(nth: int, batch: int) -> DataFrame:
        refresh = I.Refresh(spark, data_dir, last_batch=batch)
        apps = _apps_as_typed(refresh).select("app_id", "publisher", "revenue_proxy")
        revenue = stage(spark, refresh.folder, "publisher_revenue", lambda: N.publisher_revenue(C.with_resolved_companies(apps, ["publisher"])))
        return revenue.select("*", F.lit(batch).alias("batch_no"), F.lit(nth).alias("nth"))

    def build() -> DataFrame:
        batches = _batches(spark, data_dir)
        if not batches:
            raise ValueError(f"{data_dir}: no export batches")
        for name in ("genres_clean", "reviews_clean"):  # shared by all batches
            I.Refresh(spark, data_dir).table(name)
        with ThreadPool(4) as pool:
            return N.revenue_trend(functools.reduce(DataFrame.union, pool.starmap(inheritable_thread_target(spark)(at_batch), enumerate(batches))))

    return stage(spark, folder, "revenue_trend", build)


def reconcile_app_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, where store listing and insights disagree on price, languages and genres."""
    refresh = I.Refresh(spark, data_dir)
    return N.reconcile_sources(refresh.raw("app_records"), refresh.table("genres_clean"), refresh.table("insights_clean"))


def genre_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.genre_market_shares(current_app_catalog(spark, data_dir))


def app_price_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and owner band of every app over time; writes the history table."""
    return stage(spark, I.Refresh(spark, data_dir).folder, "price_owner_history",
                 lambda: H.price_owner_history(I.raw(spark, data_dir, "insight_rows")))


def app_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.source_coverage(I.raw_tables(spark, data_dir), I.combined(spark, data_dir))


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed app id: listing records, distinct cell contents, records that repeat
    an earlier identical record, and the batches the app arrived in."""
    rep = K.repair_wrapped_records(I.raw(spark, data_dir, "app_records"))
    rows = rep.select(parse_app_id(F.get(F.col("cells"), 0)).alias("app_id"), "batch_no",
                      F.xxhash64(F.col("cells")).alias("_h"), F.col("cells"))
    # Identical records share a hash; the cells themselves decide equality within it.
    per_content = rows.filter(F.col("app_id").isNotNull()).groupBy("app_id", "_h", "cells").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("batch_no").alias("b"))
    return per_content.groupBy("app_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("b")))).alias("batches"))


# ---------------------------------------------------------------- full refresh


def catalog_refresh(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Run every cleaning stage from the raw exports to the enriched catalog.

    Input columns are validated first. Each stage (eight cleaned tables, the
    quarantined over-long rows, the rows without a readable id, the cleaning audit, the combined
    and the enriched table) is written once under the run folder; a rerun with the same ``run_id`` (by
    default the input and code version) reads the completed stages and redoes only
    missing or interrupted ones. Downstream stages read the written upstream tables.
    """
    from ..sources.tables import validate_inputs
    validate_inputs(spark, data_dir)
    refresh = I.Refresh(spark, data_dir, run_id)
    cleaned = refresh.cleaned()
    counts = {I.CLEAN_STAGES[name][0]: refresh.counts(name) for name in I.CLEAN_STAGES}
    refresh.table("quarantine")
    unreadable = {name: refresh.raw(name) for name, c in counts.items() if c["bad_id_rows"]}
    if unreadable:
        stage(spark, refresh.folder, "unreadable_ids", lambda: R.unreadable_id_rows(unreadable))
    _audit(refresh)
    report = f"{refresh.folder}/cleaning_report"
    if not is_complete(spark, report):
        figures = R.cleaning_figures(counts, cleaned)
        for name, row in sorted(figures.items()):
            log.info("%s: %s", name, row)
        write_stats(spark, spark.createDataFrame([(json.dumps(figures, sort_keys=True),)], "report string"), report)
    refresh.table("combined")
    return refresh.table("combined_clean").select(*C.CATALOG_COLUMNS)


# ---------------------------------------------------------------- reports


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.catalog_null_profile(I.combined(spark, data_dir))


def _audit(refresh: I.Refresh) -> DataFrame:
    counts = {source: refresh.counts(name) for name, (source, _) in I.CLEAN_STAGES.items()}
    rows = [(source, c["rows_read"], c["rows_kept"], c["bad_id_rows"]) for source, c in counts.items()]
    return stage(refresh.spark, refresh.folder, "cleaning_audit", lambda: refresh.spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_kept long, bad_id_rows long"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, rows_read, rows_kept, bad_id_rows) per raw export, as counted while it was cleaned; writes the audit."""
    return _audit(I.Refresh(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    ar = K.repair_wrapped_records(I.raw(spark, data_dir, "app_records"))
    ins = I.raw(spark, data_dir, "insight_rows")
    return R.late_arrival_audit({
        "app_records": (ar, parse_app_id(F.get(F.col("cells"), 0))),
        "insight_rows": (ins, F.col("app_id")),
    })


def raw_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "raw_marker_profile", lambda: R.raw_marker_profile(I.raw_tables(spark, data_dir)))


def publisher_revenue_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.publisher_revenue_top(I.catalog(spark, data_dir), 20)


def genre_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_revenue_summary(I.catalog(spark, data_dir))


def language_coverage_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.language_coverage_by_publisher(I.catalog(spark, data_dir))


def review_flag_mix_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_flag_mix_by_publisher(I.catalog(spark, data_dir))


def release_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.release_year_cohorts(I.catalog_with_growth(spark, data_dir))


def developer_publisher_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.developer_publisher_links(I.catalog(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_tags(I.raw(spark, data_dir, "tag_rows"))


def tag_pair_cooccurrence_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tag_pair_cooccurrence(I.raw(spark, data_dir, "tag_rows"), 50)


def approx_distinct_tags_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_tags_per_publisher(I.raw(spark, data_dir, "tag_rows"), I.catalog(spark, data_dir))


def approx_owner_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_owner_quantiles_by_genre(I.catalog(spark, data_dir))


def currency_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.currency_price_summary(K.clean_app_records(I.raw(spark, data_dir, "app_records")))


def category_feature_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_feature_share(K.translate_categories(I.raw(spark, data_dir, "category_rows")))
