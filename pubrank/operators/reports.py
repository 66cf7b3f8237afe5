"""Reports over the raw exports, the cleaned tables and the catalog: data-quality
audits, late-arrival checks and business summaries.

Every report is a grouped aggregate. Lists (genres, languages, tags) are exploded
and made distinct on their natural key before they are counted, so a hot key is
pre-aggregated map-side and never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import collapse_ws, parse_app_id, split_list, strip_ws
from .cleaning import repair_wrapped_records

# ---------------------------------------------------------------- data quality


def catalog_null_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null, null_pct) for every column, in one scan."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}")
                                                         for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"c{i}").alias("non_null")) for i, f in enumerate(fields)])
    out = counts.select("_rows", F.explode(entries).alias("e")).select("e.*", "_rows")
    return out.select("column_name", "data_type", "non_null",
                      F.when(F.col("_rows") > 0, F.lit(100.0) * (F.col("_rows") - F.col("non_null")) / F.col("_rows"))
                      .otherwise(F.lit(0.0)).alias("null_pct"))


def raw_marker_profile(tables: dict[str, DataFrame], markers=presets.RAW_PLACEHOLDERS) -> DataFrame:
    """(table_name, column_name, rows, nulls, blanks, markers) for every string column."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                F.count_if(strip_ws(c) == "").alias(f"b{i}"),
                F.count_if(F.col(c).isin(list(markers))).alias(f"m{i}"),
            ]
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                     F.col(f"b{i}").alias("blanks"), F.col(f"m{i}").alias("markers"))
                            for i, c in enumerate(cols)])
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "_rows", F.explode(entries).alias("e"))
                     .select("table_name", "e.column_name", F.col("_rows").alias("rows"), "e.nulls", "e.blanks", "e.markers"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_audit(batches: dict[str, tuple[DataFrame, object]]) -> DataFrame:
    """(source, batch_no, rows, late_rows, resent_rows) per export batch.

    ``batches`` maps a source name to (rows with batch_no and exported_at, app id column).
    A row is late when exported earlier than the latest export of any lower batch; it
    re-sends an app seen in a lower batch. Per-batch maxima and each app's first batch
    are small grouped tables joined back on batch_no and app id.
    """
    parts = []
    for source, (df, app_id) in batches.items():
        rows = df.select("batch_no", "exported_at", app_id.alias("_app"))
        per_batch = rows.groupBy("batch_no").agg(F.max("exported_at").alias("_max"))
        # Latest export of any lower batch: a running max over the batch table, which has
        # one row per batch.
        w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
        prior = per_batch.select("batch_no", F.max("_max").over(w).alias("_prior"))
        first = rows.filter(F.col("_app").isNotNull()).groupBy("_app").agg(F.min("batch_no").alias("_first"))
        joined = rows.join(prior, "batch_no", "left").join(first, "_app", "left")
        parts.append(joined.groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("exported_at") < F.col("_prior")).alias("late_rows"),
            F.count_if(F.col("_first") < F.col("batch_no")).alias("resent_rows"),
        ).select(F.lit(source).alias("source"), "batch_no", "rows", "late_rows", "resent_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_figures(counts: dict[str, dict[str, int]], cleaned: dict[str, DataFrame]) -> dict[str, dict]:
    """Per raw export, what its cleaning did: the counts taken while it ran, rows dropped, distinct genres, the
    review columns with their types, and insight rows dropped per rule with the publishers filled from the developer."""
    out = {name: {**c, "rows_dropped": c["rows_read"] - c["rows_kept"]} for name, c in counts.items()}
    genres = cleaned["genres_clean"].select(F.explode(split_list("genres")).alias("g"))
    out["genre_rows"]["distinct_genres"] = genres.agg(F.count_distinct("g")).first()[0]
    out["review_rows"]["columns"] = {c: t for c, t in cleaned["reviews_clean"].dtypes if c not in ("record_no", "flag")}
    insights = out["insight_rows"]
    insights["dropped_no_id"] = insights["bad_id_rows"]
    insights["dropped_no_publisher"] = insights["rows_dropped"] - insights["bad_id_rows"] - insights["dropped_no_names"]
    insights["publishers_filled"] = insights["rows_kept"] - insights.pop("named_rows")
    return out


def parse_app_ids(raw_ids: DataFrame) -> DataFrame:
    """(raw_id, app_id) for every distinct raw id text."""
    return raw_ids.filter(F.col("raw_id").isNotNull()).distinct().select(
        "raw_id", parse_app_id("raw_id").alias("app_id"))


def raw_id_texts(app_records: DataFrame, genre_rows: DataFrame, description_rows: DataFrame,
                 review_rows: DataFrame) -> DataFrame:
    """Every raw id text of the text-keyed sources, one row per occurrence."""
    first_cell = lambda df: repair_wrapped_records(df).select(F.get(F.col("cells"), 0).alias("raw_id"))
    return (first_cell(app_records)
            .unionByName(first_cell(review_rows))
            .unionByName(genre_rows.select(F.col("app_ref").alias("raw_id")))
            .unionByName(description_rows.select(F.col("app_ref").alias("raw_id"))))


def unreadable_id_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """(source, record): every raw row that a cleaning job drops because its app id is missing
    or does not parse, kept whole as JSON for review."""
    from .cleaning import review_records_with_status

    out = None
    for name, df in raw.items():
        if name == "review_rows":
            bad = review_records_with_status(df).filter(F.col("status") == "bad_id")
        elif name == "app_records":
            bad = repair_wrapped_records(df).filter(parse_app_id(F.get(F.col("cells"), 0)).isNull())
        elif "app_ref" in df.columns:
            bad = df.filter(parse_app_id("app_ref").isNull())
        else:
            bad = df.filter(F.col("app_id").isNull())
        rows = bad.select(F.lit(name).alias("source"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- tags


def normalized_tag(c: str = "tag"):
    """Backslashes removed, trimmed, inner white space collapsed; empty gives NULL."""
    t = collapse_ws(F.replace(F.col(c), F.lit("\\"), F.lit("")))
    return F.when(t != "", t)


def top_tags(tags: DataFrame, n: int = 10) -> DataFrame:
    """(rank, tag, rows): the n tag texts on most rows, ties by tag."""
    counted = tags.filter(F.col("tag").isNotNull() & (F.col("tag") != "")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("rows"))
    top = counted.orderBy(F.desc("rows"), F.asc("tag")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("tag"))).cast("int").alias("rank"),
                      "tag", "rows")


def _pair_counts(app_tags: DataFrame) -> DataFrame:
    """(tag_a, tag_b, apps) over (app_id, tag) rows, tag_a < tag_b."""
    per_app = app_tags.groupBy("app_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    pairs = per_app.select(F.posexplode("tags").alias("i", "tag_a"), "tags").select(
        "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("apps"))


def tag_pair_cooccurrence(tags: DataFrame, n: int = 50, probe_tags: int = 200) -> DataFrame:
    """(rank, tag_a, tag_b, apps): the n tag pairs shared by most apps, exactly.

    A pair cannot be on more apps than its rarer tag. The pairs among the
    ``probe_tags`` most frequent tags give a lower bound L on the n-th best count, so
    only tags on at least L apps can be in the answer; pairs are then formed per app
    from those tags alone. Both passes count pairs keyed by (tag_a, tag_b) with
    map-side partial aggregation, so a very common tag concentrates no work.
    """
    distinct = tags.filter(F.col("app_id").isNotNull()).select("app_id", normalized_tag().alias("tag")).filter(
        F.col("tag").isNotNull()).distinct().persist()
    freq = distinct.groupBy("tag").agg(F.count(F.lit(1)).alias("f"))
    probe = freq.orderBy(F.desc("f"), F.asc("tag")).limit(probe_tags).select("tag")
    probe_pairs = _pair_counts(distinct.join(F.broadcast(probe), "tag"))
    nth = probe_pairs.orderBy(F.desc("apps")).limit(n).agg(F.count(F.lit(1)).alias("k"), F.min("apps").alias("low")).first()
    bound = nth["low"] if nth["k"] == n else 0
    eligible = freq.filter(F.col("f") >= bound).select("tag")
    counted = _pair_counts(distinct.join(eligible, "tag", "left_semi"))
    order = [F.desc("apps"), F.asc("tag_a"), F.asc("tag_b")]
    top = counted.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tag_a", "tag_b", "apps")


def distinct_tags_per_publisher(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """(publisher, distinct_tags): number of different normalized tags, exact at every size.

    Catalog rows are first reduced to distinct (app_id, publisher) pairs, so repeated
    listing rows do not multiply tag rows in the join. Each (publisher, tag) pair is then
    one row before it is counted, whatever the number of apps behind it."""
    t = tags.filter(F.col("app_id").isNotNull()).select("app_id", normalized_tag().alias("tag")).filter(
        F.col("tag").isNotNull())
    apps = catalog.select("app_id", "publisher").filter(F.col("app_id").isNotNull()).distinct()
    # Merged, as neither side is small: the tags' compressed files only look so.
    pairs = t.hint("merge").join(apps, "app_id").select("publisher", "tag").distinct()
    return pairs.groupBy("publisher").agg(F.count(F.lit(1)).alias("distinct_tags"))


# ---------------------------------------------------------------- catalog summaries


def publisher_revenue_top(catalog: DataFrame, n: int = 20) -> DataFrame:
    """(rank, publisher, revenue, games): publishers with the largest summed revenue proxy."""
    agg = catalog.groupBy("publisher").agg(
        F.sum(F.coalesce("revenue_proxy", F.lit(0.0))).alias("revenue"),
        F.count_distinct("app_id").alias("games"))
    order = [F.desc("revenue"), F.asc("publisher")]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "publisher", "revenue", "games")


def _genre_rows(catalog: DataFrame, *cols: str) -> DataFrame:
    """One row per catalog row and distinct genre item."""
    return catalog.select(*cols, F.explode(F.array_distinct(split_list("genres"))).alias("genre"))


def genre_revenue_summary(catalog: DataFrame) -> DataFrame:
    rows = _genre_rows(catalog, "app_id", "revenue_proxy", "price_in_eur")
    return rows.groupBy("genre").agg(
        F.count_distinct("app_id").alias("games"),
        F.sum(F.coalesce("revenue_proxy", F.lit(0.0))).alias("revenue"),
        F.avg("price_in_eur").alias("mean_price_eur"))


def approx_owner_quantiles_by_genre(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(genre, games, p50_owners, p90_owners) with Spark's percentile sketch
    (relative rank error about 1 / accuracy)."""
    rows = _genre_rows(catalog, "app_id", "owners_avg")
    q = F.percentile_approx("owners_avg", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    out = rows.groupBy("genre").agg(F.count_distinct("app_id").alias("games"), q.alias("_q"))
    return out.select("genre", "games", F.col("_q")[0].alias("p50_owners"), F.col("_q")[1].alias("p90_owners"))


def language_coverage_by_publisher(catalog: DataFrame, language: str = "English") -> DataFrame:
    """(publisher, languages, games, english_share)."""
    langs = catalog.select("publisher", F.explode(split_list("languages")).alias("lang")).distinct().groupBy(
        "publisher").agg(F.count(F.lit(1)).alias("languages"))
    has = F.array_contains(split_list("languages"), F.lit(language))
    games = catalog.groupBy("publisher").agg(
        F.count_distinct("app_id").alias("games"),
        F.count_distinct(F.when(has, F.col("app_id"))).alias("_with"))
    out = games.join(langs, "publisher", "left")
    return out.select("publisher", F.coalesce("languages", F.lit(0)).cast("bigint").alias("languages"), "games",
                      F.when(F.col("games") > 0, F.col("_with") / F.col("games")).alias("english_share"))


def review_flag_mix_by_publisher(catalog: DataFrame) -> DataFrame:
    """(publisher, flag, rows, share); rows without a review form the NULL flag group."""
    per = catalog.groupBy("publisher", "flag").agg(F.count(F.lit(1)).alias("rows"))
    tot = catalog.groupBy("publisher").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(tot, "publisher").select("publisher", "flag", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def release_year_cohorts(catalog: DataFrame) -> DataFrame:
    """(year, games, free_share, mean_owners, mean_growth); NULL dates form one group."""
    return catalog.groupBy(F.year("release_date").alias("year")).agg(
        F.count_distinct("app_id").alias("games"),
        (F.count_if(F.col("is_free")) / F.count(F.lit(1))).alias("free_share"),
        F.avg("owners_avg").alias("mean_owners"),
        F.avg("growth_potential").alias("mean_growth"))


def developer_publisher_links(catalog: DataFrame) -> DataFrame:
    """(developer, publisher, games, publishers_of_developer)."""
    pairs = catalog.groupBy("developer", "publisher").agg(F.count_distinct("app_id").alias("games"))
    per_dev = pairs.groupBy("developer").agg(F.count(F.lit(1)).alias("publishers_of_developer"))
    return pairs.join(per_dev, "developer").select("developer", "publisher", "games", "publishers_of_developer")


def currency_price_summary(games: DataFrame, rates=presets.EUR_RATES) -> DataFrame:
    """(currency, listings, free, mean_paid_price, has_rate) over cleaned listing rows."""
    return games.groupBy("currency").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("is_free")).alias("free"),
        F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("mean_paid_price"),
    ).withColumn("has_rate", F.coalesce(F.col("currency").isin(list(rates)), F.lit(False)))


def category_feature_share(translated: DataFrame) -> DataFrame:
    """(category, apps, share): apps per translated label over apps with any label."""
    pairs = translated.select("app_id", "category").distinct()
    per = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("apps"))
    total = pairs.agg(F.count_distinct("app_id").alias("_all")).first()["_all"]
    return per.select("category", "apps", (F.col("apps") / F.lit(float(total or 1))).alias("share"))
