"""Catalog jobs: join the cleaned sources into one wide game table, enrich it, and
roll it up to publishers.

All joins are equi-joins on ``app_id`` or on a company spelling. Every side table is
already reduced to one row (or a few rows) per key before it is joined, so the wide
join shuffles each side once and Spark keeps the ``app_id`` partitioning of the
running result across the seven left joins. Tables with a row per app are never
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import collapse_ws, split_list, strip_ws
from ..functions.values import convert_currency, growth_days, growth_potential, merge_lists, safe_ratio

# ---------------------------------------------------------------- wide join

# Left-join order of the cleaned side tables onto the cleaned listing records.
SIDE_ORDER = ("descriptions", "genres", "promo", "insights", "tags", "reviews", "categories")

# Column order of the combined table.
COMBINED_COLUMNS = (
    "record_no", "app_id", "name", "release_date", "price_x", "currency", "is_free", "languages_x", "type",
    "summary", "extensive", "about", "genres_x", "header_image", "background", "screenshots", "movies",
    "developer", "publisher", "owners_min", "owners_max", "price_y", "initial_price", "discount",
    "concurrent_users_yesterday", "languages_y", "genres_y", "average_forever", "average_2weeks",
    "median_forever", "median_2weeks", "batch_no", "exported_at", "tag_count", "review_score",
    "review_score_description", "positive", "negative", "total", "metacritic_score", "reviews",
    "recommendations", "flag", "top_flags", "other_categories",
)


def suffix_join(left: DataFrame, right: DataFrame, key: str = "app_id") -> DataFrame:
    """Left join on ``key``; a column name on both sides gets ``_x`` (left) and ``_y`` (right).

    NULL keys never match. A key repeated on the right repeats the left row. Tables with a row per app are merged:
    by the size of their compressed files Spark would take large ones for small and send them whole through the driver.
    """
    clash = (set(left.columns) & set(right.columns)) - {key}
    if clash:
        left = left.withColumnsRenamed({c: f"{c}_x" for c in clash})
        right = right.withColumnsRenamed({c: f"{c}_y" for c in clash})
    return left.join(right.hint("merge"), key, "left")


def combine_app_sources(games: DataFrame, descriptions: DataFrame, genres: DataFrame, promo: DataFrame,
                        insights: DataFrame, tags: DataFrame, reviews: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """One wide row per cleaned listing record (times repeated side keys)."""
    sides = {
        "descriptions": descriptions, "genres": genres, "promo": promo, "insights": insights,
        "tags": tags, "reviews": reviews.drop("record_no"), "categories": categories,
    }
    out = games
    for name in SIDE_ORDER:
        out = suffix_join(out, sides[name])
    cols = [c for c in COMBINED_COLUMNS if c in out.columns]
    return out.select(*cols, *[c for c in out.columns if c not in cols])


# ---------------------------------------------------------------- column jobs on the wide table


def price_in_eur(amount: str = "price_y", currency: str = "currency", rates=presets.EUR_RATES) -> Column:
    return convert_currency(amount, currency, rates)


def owners_avg() -> Column:
    return (F.col("owners_min") + F.col("owners_max")).cast("double") / 2.0


def kpi_columns(price_eur: Column | None = None) -> dict[str, Column]:
    """The four per-game KPIs; NULL on a NULL operand or a zero denominator."""
    avg_owners = owners_avg()
    eur = F.col("price_in_eur") if price_eur is None else price_eur
    return {
        "owners_avg": avg_owners,
        "positive_score": safe_ratio("positive", "total"),
        "revenue_proxy": avg_owners * eur,
        "active_engagement_score": safe_ratio("concurrent_users_yesterday", avg_owners),
    }


def growth_columns(as_of: str = presets.AS_OF_DATE) -> dict[str, Column]:
    return {
        "days_since_release": growth_days("release_date", as_of),
        "growth_potential": growth_potential("owners_min", "owners_max", "release_date", as_of),
    }


def safe_slug(c: Column) -> Column:
    """Lower-case; each run of characters outside a-z0-9 becomes one '_'; edge '_' removed."""
    s = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def top_list_items(df: DataFrame, col: str, n: int = 10) -> list[str]:
    """The n most frequent items of a ', '-list column (one per row and item), ties by
    item. Only the n items reach the driver."""
    items = df.select(F.explode(split_list(col)).alias("item"))
    rows = items.groupBy("item").count().orderBy(F.desc("count"), F.asc("item")).limit(n).collect()
    return [r["item"] for r in rows]


def genre_flags(genres_col: str, top: list[str]) -> Column:
    """map genre{rank}_{slug} -> 1 when the row's list holds that genre exactly, else 0."""
    if not top:
        return F.create_map().cast("map<string,int>")
    items = split_list(genres_col)
    pairs = []
    for rank, g in enumerate(top, 1):
        key = F.concat(F.lit(f"genre{rank}_"), safe_slug(F.lit(g)))
        pairs += [key, F.array_contains(items, F.lit(g)).cast("int")]
    return F.create_map(*pairs)


# ---------------------------------------------------------------- company names


def with_company_key(df: DataFrame, col: str, out: str = "key", suffixes=presets.COMPANY_SUFFIXES) -> DataFrame:
    """Add ``out``, the token fingerprint of the spelling in ``col`` ('' when it has no
    token): lower-cased runs of letters, digits, '&' and '+', a lone '&' read as 'and',
    suffix words dropped (the longest token kept when nothing else is left), sorted
    and joined by one space."""
    toks = F.regexp_extract_all(F.lower(F.col(col)), F.lit(r"[\p{L}\p{N}&+]+"), 0)
    step = df.withColumn("_toks", F.transform(toks, lambda t: F.when(t == "&", F.lit("and")).otherwise(t)))
    step = step.withColumn("_kept", F.filter("_toks", lambda t: ~t.isin(list(suffixes))))
    longest = F.aggregate(
        "_toks", F.lit(None).cast("string"),
        lambda acc, t: F.when(acc.isNull() | (F.length(t) > F.length(acc)), t).otherwise(acc))
    key = (F.when(F.size("_kept") > 0, F.array_join(F.array_sort("_kept"), " "))
           .when(F.size("_toks") > 0, longest).otherwise(F.lit("")))
    return step.withColumn(out, key).drop("_toks", "_kept")


def company_spelling(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(presets.UNKNOWN_COMPANY))


def resolve_spellings(df: DataFrame, col: str, suffixes=presets.COMPANY_SUFFIXES) -> DataFrame:
    """(spelling, resolved) for every distinct spelling of ``col``.

    Rows are first reduced to one count per spelling (a hot publisher becomes one row
    after map-side partial aggregation), the fingerprint is computed once per spelling,
    and the representative of each fingerprint is the spelling on most rows, then the
    shortest, then the smallest. No window runs over the raw rows.
    """
    counts = df.groupBy(company_spelling(col).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = with_company_key(counts, "spelling", "key", suffixes)
    reps = keyed.filter(F.col("key") != "").groupBy("key").agg(
        F.min_by("spelling", F.struct((-F.col("rows")).alias("r"), F.length("spelling").alias("l"),
                                      F.col("spelling").alias("s"))).alias("rep"))
    blank = strip_ws("spelling") == ""
    return keyed.join(reps.hint("merge"), "key", "left").select(
        "spelling",
        F.when(blank, F.lit(presets.UNKNOWN_COMPANY))
        .when(F.col("key") != "", F.col("rep"))
        .otherwise(collapse_ws("spelling")).alias("resolved"))


def resolve_company_names(df: DataFrame, columns=("publisher", "developer"),
                          suffixes=presets.COMPANY_SUFFIXES) -> DataFrame:
    """One row per (column_name, distinct spelling): its resolved name."""
    parts = [resolve_spellings(df, c, suffixes).select(F.lit(c).alias("column_name"), "spelling", "resolved")
             for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_resolved_companies(df: DataFrame, columns=("publisher", "developer"), suffixes=presets.COMPANY_SUFFIXES,
                            key: str = "app_id") -> DataFrame:
    """``df`` with the company names in ``columns`` rewritten to the most common spelling of each company.

    Names are resolved on the few distinct (app, spelling) pairs and come back by app as one small map, so
    the wide table is joined by ``key`` alone: no publisher's games meet in one task, and a table clustered by
    ``key`` is not moved at all."""
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), company_spelling(c).alias("spelling")) for c in columns]))
    spellings = df.select(key, named.alias("n")).select(key, "n.*").distinct()
    resolved = spellings.hint("merge").join(resolve_company_names(df, columns, suffixes), ["column_name", "spelling"])
    entry = F.struct(F.concat_ws(":", "column_name", "spelling"), "resolved")
    names = resolved.groupBy(F.col(key).alias("_key")).agg(F.map_from_entries(F.collect_list(entry)).alias("_names"))
    joined = df.join(names.hint("merge"), F.col(key) == F.col("_key"), "left")
    # Rows without an app id have no map.
    name = lambda c: F.coalesce(F.try_element_at("_names", F.concat(F.lit(f"{c}:"), company_spelling(c))), company_spelling(c))
    return joined.withColumns({c: name(c) for c in columns}).drop("_key", "_names")


# ---------------------------------------------------------------- enriched catalog

CATALOG_COLUMNS = (
    "record_no", "app_id", "publisher", "developer", "price_in_eur", "genres", "languages",
    "owners_avg", "positive_score", "revenue_proxy", "active_engagement_score",
)


def enrich_app_catalog(combined: DataFrame, rates=presets.EUR_RATES, top_genres: int = 10,
                       suffixes=presets.COMPANY_SUFFIXES) -> DataFrame:
    """The analysis-ready game table.

    Listed columns first; every other combined column follows unchanged, then
    ``genre_flags`` (the top-genre indicators as a map).
    """
    df = combined.withColumns({
        "price_in_eur": price_in_eur("price_y", "currency", rates),
        "genres": merge_lists("genres_x", "genres_y"),
        "languages": merge_lists("languages_x", "languages_y"),
    })
    top = top_list_items(df, "genres", top_genres)
    df = with_resolved_companies(df, suffixes=suffixes).withColumns(kpi_columns())
    df = df.withColumn("genre_flags", genre_flags("genres", top))
    rest = [c for c in df.columns if c not in CATALOG_COLUMNS and c != "genre_flags"]
    return df.select(*CATALOG_COLUMNS, *rest, "genre_flags")


def with_growth(catalog: DataFrame, as_of: str = presets.AS_OF_DATE) -> DataFrame:
    return catalog.withColumns(growth_columns(as_of))


# ---------------------------------------------------------------- publisher rollups


# Publisher features that count the distinct values of a catalog column.
PUBLISHER_COUNTS = {"num_developers": "developer", "num_games": "app_id", "num_languages": "languages"}


def publisher_risk_kpis(catalog: DataFrame) -> DataFrame:
    """Distinct developers, games and language-list strings per publisher."""
    return catalog.groupBy("publisher").agg(
        F.count_distinct("developer").alias("unique_developers"),
        F.count_distinct("app_id").alias("games_per_pub"),
        F.count_distinct("languages").alias("languages_per_pub"),
    )


def rollup_publisher_features(catalog: DataFrame, features=presets.PUBLISHER_FEATURES) -> DataFrame:
    """Per publisher, the mean of each model feature with NULL counted as 0.

    The three risk counts are constant within a publisher, so their mean is the
    publisher's distinct count; computing them in the same aggregation replaces a
    second grouping and a join back.
    """
    aggs = []
    for f in features:
        if f in PUBLISHER_COUNTS:
            aggs.append(F.count_distinct(PUBLISHER_COUNTS[f]).cast("double").alias(f))
        else:
            aggs.append(F.avg(F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias(f))
    return catalog.groupBy("publisher").agg(*aggs)


def publisher_counts(catalog: DataFrame) -> DataFrame:
    """publisher with num_developers, num_languages, num_games (doubles)."""
    return publisher_risk_kpis(catalog).select(
        "publisher",
        F.col("unique_developers").cast("double").alias("num_developers"),
        F.col("languages_per_pub").cast("double").alias("num_languages"),
        F.col("games_per_pub").cast("double").alias("num_games"),
    )


def collect_publisher_genres(catalog: DataFrame) -> DataFrame:
    """Sorted distinct genre items of each publisher's rows (empty array when none).

    Items are made distinct per (publisher, genre) first, so a hot publisher never
    gathers more than its distinct genres in one task.
    """
    pairs = catalog.select("publisher", F.explode_outer(split_list("genres")).alias("genre")).distinct()
    return pairs.groupBy("publisher").agg(F.array_sort(F.collect_set("genre")).alias("genres"))


def standout_publishers(catalog_with_growth: DataFrame,
                        recommendations: float = presets.STANDOUT_RECOMMENDATIONS,
                        growth: float = presets.STANDOUT_GROWTH) -> DataFrame:
    """Mean recommendations and growth (NULL as 0) per publisher, and the standout flag."""
    out = catalog_with_growth.groupBy("publisher").agg(
        F.avg(F.coalesce(F.col("recommendations").cast("double"), F.lit(0.0))).alias("recommendations"),
        F.avg(F.coalesce(F.col("growth_potential"), F.lit(0.0))).alias("growth_potential"),
    )
    return out.withColumn("standout", (F.col("recommendations") > recommendations) | (F.col("growth_potential") > growth))
