"""Cleaning jobs: one raw export in, one typed table out.

Each job is a ``DataFrame -> DataFrame`` function built from column expressions, so
Catalyst prunes columns and pushes filters into the Parquet scan. Only bounded
results reach the driver: the review header (one record), the review column-type
counts (one row) and the top category labels (``top_n`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from .. import presets
from ..functions.markup import canonical_genres, translate_value, with_canonical_languages
from ..functions.text import (
    collapse_ws, is_digits, join_list, nullify, parse_app_id, split_csv_record, strip_ws,
)
from ..functions.values import (
    NUMBER_SHAPE, lexicon_flag, normalize_date, scale_minor_units, split_range, to_count,
    with_listed_price, with_listing_fields,
)


def watched(rows: DataFrame, watch: Observation | None, kept: Column | None, bad_id: Column, **more: Column) -> DataFrame:
    """``rows``, counted for ``watch`` while a job reads them: all, those it keeps before any grouping, those whose
    app id is missing or unreadable, and those that meet the conditions in ``more``."""
    if watch is None:
        return rows
    counts = {"bad_id_rows": bad_id, **({} if kept is None else {"rows_kept": kept}), **more}
    return rows.observe(watch, F.count(F.lit(1)).alias("rows_read"), *[F.count_if(c).alias(name) for name, c in counts.items()])


# ---------------------------------------------------------------- listing records


def repair_wrapped_records(df: DataFrame, cells: str = "cells") -> DataFrame:
    """Re-split records that arrived as one quoted cell holding the whole record."""
    c = F.col(cells)
    one = F.get(c, 0)
    wrapped = (F.size(c) == 1) & F.coalesce(one.contains(","), F.lit(False))
    return df.withColumn(cells, F.when(wrapped, split_csv_record(one)).otherwise(c))


def listing_marker_null(c) -> F.Column:
    """Trim; NULL when the value is a listing placeholder (any case)."""
    return nullify(c, presets.LISTING_MARKERS, prepare=strip_ws, ignore_case=True)


def realign_price_fields(records: DataFrame) -> DataFrame:
    """(record_no, layout, blob, price_text, currency_text, languages_raw, type_raw)."""
    return with_listing_fields(repair_wrapped_records(records).select("record_no", "cells")).select(
        "record_no", "layout", "blob", "price_text", "currency_text", "languages_raw", "type_raw")


def extract_listed_prices(records: DataFrame) -> DataFrame:
    """(record_no, price, currency) read from the price object or the price cells."""
    fields = with_listing_fields(repair_wrapped_records(records).select("record_no", "cells"))
    return with_listed_price(fields).select("record_no", "price", "currency")


def normalize_release_dates(records: DataFrame) -> DataFrame:
    rep = repair_wrapped_records(records)
    return rep.select("record_no", normalize_date(F.get(F.col("cells"), 2)).alias("release_date"))


def canonical_app_languages(records: DataFrame) -> DataFrame:
    """(record_no, languages array) from the realigned languages cell."""
    fields = with_listing_fields(repair_wrapped_records(records).select("record_no", "cells"))
    raw = fields.select("record_no", listing_marker_null("languages_raw").alias("_raw"))
    return with_canonical_languages(raw, "_raw").select("record_no", "languages")


def clean_app_records(records: DataFrame, watch: Observation | None = None) -> DataFrame:
    """One typed row per listing record with a readable id (re-sent copies stay)."""
    rep = repair_wrapped_records(records).select(
        "record_no", "cells", parse_app_id(F.get(F.col("cells"), 0)).alias("app_id"))
    readable = F.col("app_id").isNotNull()
    kept = watched(rep, watch, readable, ~readable).filter(readable)
    fields = with_listed_price(with_listing_fields(kept))
    typed = fields.select(
        "record_no", "app_id",
        listing_marker_null(F.get(F.col("cells"), 1)).alias("name"),
        normalize_date(F.get(F.col("cells"), 2)).alias("release_date"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.col("currency").alias("_currency"),
        listing_marker_null("languages_raw").alias("_languages_raw"),
        listing_marker_null("type_raw").alias("type"),
    )
    typed = with_canonical_languages(typed, "_languages_raw", "_languages")
    return typed.select(
        "record_no", "app_id", "name", "release_date", "price",
        F.when(F.col("price") != 0.0, F.col("_currency")).alias("currency"),
        (F.col("price") == 0.0).alias("is_free"),
        join_list(F.col("_languages")).alias("languages"), "type",
    )


# ---------------------------------------------------------------- genres, categories, tags


def kept_genre_rows(raw: DataFrame, watch: Observation | None = None) -> DataFrame:
    """Genre rows with a readable id and a genre that is not a placeholder."""
    df = raw.select(parse_app_id("app_ref").alias("app_id"), "genre")
    kept = (F.col("app_id").isNotNull() & F.col("genre").isNotNull()
            & ~strip_ws("genre").isin(list(presets.GENRE_MARKERS)))
    return watched(df, watch, kept, F.col("app_id").isNull()).filter(kept)


def canonical_genre_pairs(raw: DataFrame, rules=presets.GENRE_RULES) -> DataFrame:
    """Distinct (app_id, canonical genre) pairs."""
    kept = kept_genre_rows(raw)
    return kept.select("app_id", F.explode(canonical_genres("genre", rules)).alias("genre")).distinct()


def clean_genre_rows(raw: DataFrame, watch: Observation | None = None, rules=presets.GENRE_RULES) -> DataFrame:
    """One row per app: its sorted distinct canonical genres joined by ', '."""
    kept = kept_genre_rows(raw, watch)
    tokens = kept.select("app_id", F.explode(canonical_genres("genre", rules)).alias("genre"))
    return tokens.groupBy("app_id").agg(
        F.array_join(F.array_sort(F.collect_set("genre")), ", ").alias("genres"))


def translate_categories(raw: DataFrame, watch: Observation | None = None, synonyms=presets.CATEGORY_SYNONYMS) -> DataFrame:
    """Well-formed category rows with English labels (unknown labels pass through)."""
    kept = F.col("overflow").isNull() & F.col("app_id").isNotNull() & F.col("category").isNotNull()
    rows = watched(raw, watch, kept, F.col("app_id").isNull(), overlong_rows_set_aside=F.col("overflow").isNotNull())
    return rows.filter(kept).select("app_id", translate_value("category", synonyms).alias("category"))


def top_labels(df: DataFrame, col: str, n: int) -> list[str]:
    """The n labels on most rows, ties by label; a bounded list for the driver."""
    rows = (df.filter(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.asc(col)).limit(n).collect())
    return [r[col] for r in rows]


def clean_category_rows(raw: DataFrame, watch: Observation | None = None, top_n: int = 10, match: str = "exact",
                        synonyms=presets.CATEGORY_SYNONYMS) -> DataFrame:
    """One row per app: 0/1 flags of the ``top_n`` most frequent labels, and the rest.

    ``match="substring"`` sets a flag when the label occurs inside any of the app's
    labels (so ``Online Co-op`` also sets ``Co-op``).
    """
    rows = translate_categories(raw, watch, synonyms)
    labels = top_labels(rows, "category", top_n)
    top = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    # One row per (app, label) with its row count first: an app with very many rows
    # then gathers only its distinct labels, and repeats are restored from the counts.
    pairs = rows.groupBy("app_id", "category").agg(F.count(F.lit(1)).alias("n"))
    per_app = pairs.groupBy("app_id").agg(F.collect_list(F.struct("category", "n")).alias("_labels"))
    is_top = (lambda x: F.array_contains(top, x["category"])) if labels else (lambda x: F.lit(False))
    others = F.flatten(F.transform(
        F.array_sort(F.filter("_labels", lambda x: ~is_top(x))),
        lambda x: F.array_repeat(x["category"], x["n"].cast("int"))))

    def present(lab):
        if match == "substring":
            return F.exists("_labels", lambda x: F.instr(x["category"], lab) > 0)
        return F.exists("_labels", lambda x: x["category"] == lab)

    return per_app.select(
        "app_id",
        F.map_from_arrays(top, F.transform(top, lambda lab: present(lab).cast("int"))).alias("top_flags"),
        join_list(others).alias("other_categories"),
    )


def clean_tag_rows(raw: DataFrame, watch: Observation | None = None) -> DataFrame:
    """Per app, the number of rows with a non-empty tag (repeats included)."""
    present = F.col("tag").isNotNull() & (F.col("tag") != "")
    has_id = F.col("app_id").isNotNull()
    return watched(raw, watch, has_id, ~has_id).filter(has_id).groupBy("app_id").agg(
        F.count(F.when(present, 1)).alias("tag_count"))


# ---------------------------------------------------------------- descriptions, promo


def presence_flag(c: str) -> F.Column:
    """1 unless NULL or the trimmed, lower-cased text is '', 'n' or '\\n'."""
    gone = F.col(c).isNull() | F.lower(strip_ws(c)).isin("", "n", "\\n")
    return F.when(gone, 0).otherwise(1)


def clean_description_rows(raw: DataFrame, watch: Observation | None = None) -> DataFrame:
    """Distinct (app_id, summary, extensive, about) presence flags of well-formed rows."""
    df = raw.select(
        parse_app_id("app_ref").alias("app_id"),
        presence_flag("summary").alias("summary"),
        presence_flag("extensive").alias("extensive"),
        presence_flag("about").alias("about"),
        F.col("overflow").isNotNull().alias("overlong"),
    )
    kept = ~F.col("overlong") & F.col("app_id").isNotNull()
    df = watched(df, watch, kept, F.col("app_id").isNull(), overlong_rows_set_aside=F.col("overlong"))
    return df.filter(kept).drop("overlong").distinct()


def count_list_items(c: str) -> F.Column:
    """Comma-separated pieces, empty pieces included; 0 for NULL, empty, N or \\N."""
    gone = F.col(c).isNull() | (F.col(c) == "") | strip_ws(c).isin("N", "\\N")
    return F.when(gone, 0).otherwise(F.size(F.split(F.col(c), ",", -1)))


PROMO_COLUMNS = ("header_image", "background", "screenshots", "movies")


def clean_promo_rows(raw: DataFrame, watch: Observation | None = None, columns=PROMO_COLUMNS) -> DataFrame:
    return watched(raw, watch, F.lit(True), F.col("app_id").isNull()).select("app_id", *[count_list_items(c).alias(c) for c in columns])


def quarantine_overlong_rows(categories: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Rows that came from over-long CSV records (a non-NULL overflow cell)."""
    cat = categories.filter(F.col("overflow").isNotNull()).select(
        F.lit("category_rows").alias("source"), F.col("app_id").cast("string").alias("app_key"), "overflow")
    desc = descriptions.filter(F.col("overflow").isNotNull()).select(
        F.lit("description_rows").alias("source"), F.col("app_ref").alias("app_key"), "overflow")
    return cat.unionByName(desc)


# ---------------------------------------------------------------- reviews

REVIEW_ID = "app_id"


def review_header(raw: DataFrame) -> tuple[int, list[str]]:
    """The header record (smallest record_no): its number and trimmed cell names."""
    first = raw.select("record_no", "cells").orderBy("record_no").limit(1).collect()
    if not first:
        raise ValueError("review_rows is empty: no header record")
    names = [(x or "").strip() for x in first[0]["cells"]]
    return first[0]["record_no"], names


def review_records_with_status(raw: DataFrame, header: tuple[int, list[str]] | None = None) -> DataFrame:
    """Every record but the header, re-split when it arrived as one cell, with a status:
    ``empty`` (no cells, or only blank ones), ``header`` (a repeated header), ``bad_id``
    (first cell not all digits after trimming) or ``kept``."""
    header_no, names = header or review_header(raw)
    cells = F.when(F.size("cells") == 1, split_csv_record(F.get(F.col("cells"), 0))).otherwise(F.col("cells"))
    df = raw.filter(F.col("record_no") != header_no).select("record_no", cells.alias("cells"))
    first = strip_ws(F.get(F.col("cells"), 0))
    blank = ~F.exists("cells", lambda x: strip_ws(x) != "")
    status = (F.when((F.size("cells") == 0) | blank, F.lit("empty"))
              .when(F.lower(first) == REVIEW_ID, F.lit("header"))
              .when(~F.coalesce(is_digits(first), F.lit(False)), F.lit("bad_id"))
              .otherwise(F.lit("kept")))
    return df.withColumn("status", status)


def conform_review_records(raw: DataFrame, header: tuple[int, list[str]] | None = None,
                           watch: Observation | None = None) -> DataFrame:
    """Fit review records to the header: drop blank, header-like and bad-id records,
    pad with '' or cut to the header width; cells other than the id are kept as text."""
    header = header or review_header(raw)
    names = header[1]
    width = len(names)
    kept, bad_id = F.col("status") == "kept", F.col("status") == "bad_id"
    df = watched(review_records_with_status(raw, header), watch, kept, bad_id).filter(kept)
    fitted = F.concat(F.slice("cells", 1, width),
                      F.array_repeat(F.lit(""), F.greatest(F.lit(width) - F.size("cells"), F.lit(0))))
    df = df.select("record_no", fitted.alias("cells"))
    return df.select(
        "record_no",
        strip_ws(F.get(F.col("cells"), 0)).try_cast("bigint").alias(REVIEW_ID),
        *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(names) if i > 0],
    )


def review_value(c: str) -> F.Column:
    """Trim and collapse white space; review placeholders become NULL."""
    return nullify(c, presets.REVIEW_MARKERS, prepare=collapse_ws)


def infer_review_column_types(conformed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Clean placeholders, then type a column double when at least ``threshold`` of all
    rows (NULLs included) hold a decimal number; otherwise it stays text."""
    value_cols = [c for c in conformed.columns if c not in ("record_no", REVIEW_ID)]
    cleaned = conformed.select("record_no", REVIEW_ID, *[review_value(c).alias(c) for c in value_cols])
    counts = cleaned.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).rlike(NUMBER_SHAPE)).alias(c) for c in value_cols],
    ).collect()[0]
    total = counts["_rows"]
    numeric = {c for c in value_cols if counts[c] >= threshold * total}
    return cleaned.select(
        "record_no", REVIEW_ID,
        *[(F.when(F.col(c).rlike(NUMBER_SHAPE), F.col(c).try_cast("double")) if c in numeric else F.col(c)).alias(c)
          for c in value_cols],
    )


def classify_review_text(typed: DataFrame, col: str = "reviews", lexicons=presets.REVIEW_LEXICONS) -> DataFrame:
    return typed.select("record_no", lexicon_flag(col, lexicons).alias("flag"))


def clean_review_rows(raw: DataFrame, watch: Observation | None = None) -> DataFrame:
    typed = infer_review_column_types(conform_review_records(raw, watch=watch))
    return typed.withColumn("flag", lexicon_flag("reviews"))


# ---------------------------------------------------------------- insights

INSIGHT_COUNTS = ("concurrent_users_yesterday", "average_forever", "average_2weeks", "median_forever", "median_2weeks")


def insight_keyed_rows(raw: DataFrame, markers=presets.INSIGHT_MARKERS, watch: Observation | None = None) -> DataFrame:
    """Markers to NULL in the text columns; drop rows without id or without both names."""
    df = raw.withColumns({c: nullify(c, markers) for c in presets.INSIGHT_TEXT_COLUMNS})
    has_id, has_name = F.col("app_id").isNotNull(), F.col("developer").isNotNull() | F.col("publisher").isNotNull()
    df = watched(df, watch, None, ~has_id, dropped_no_names=has_id & ~has_name, named_rows=has_id & F.col("publisher").isNotNull())
    return df.filter(has_id & has_name)


def developer_publisher_mode(keyed: DataFrame) -> DataFrame:
    """Per developer: the publisher on most of its rows (ties: smallest), its row count,
    and how many of the developer's rows lack a publisher (the ones it fills)."""
    pairs = keyed.filter(F.col("developer").isNotNull() & F.col("publisher").isNotNull()).groupBy(
        "developer", "publisher").agg(F.count(F.lit(1)).alias("rows"))
    mode = pairs.groupBy("developer").agg(
        F.min_by(F.struct("publisher", "rows"), F.struct((-F.col("rows")).alias("n"), F.col("publisher"))).alias("m"))
    missing = keyed.filter(F.col("developer").isNotNull() & F.col("publisher").isNull()).groupBy(
        "developer").agg(F.count(F.lit(1)).alias("filled"))
    return mode.join(missing, "developer", "left").select(
        "developer", F.col("m.publisher").alias("publisher"), F.col("m.rows").alias("rows"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


def impute_publishers(keyed: DataFrame) -> DataFrame:
    """A missing publisher takes its developer's most frequent publisher; rows that
    still lack one are dropped. Only rows that need a fill take part in the join."""
    mode = developer_publisher_mode(keyed).select("developer", F.col("publisher").alias("_fill"))
    has = keyed.filter(F.col("publisher").isNotNull())
    need = keyed.filter(F.col("publisher").isNull()).hint("merge").join(mode, "developer", "inner").withColumn(
        "publisher", F.col("_fill")).drop("_fill")
    return has.unionByName(need)


def clean_insight_rows(raw: DataFrame, watch: Observation | None = None) -> DataFrame:
    df = impute_publishers(insight_keyed_rows(raw, watch=watch))
    owners = split_range("owners_range")
    return df.select(
        "app_id", "developer", "publisher",
        owners["min"].alias("owners_min"), owners["max"].alias("owners_max"),
        scale_minor_units("price").alias("price"),
        scale_minor_units("initial_price").alias("initial_price"),
        scale_minor_units("discount").alias("discount"),
        to_count("concurrent_users_yesterday").alias("concurrent_users_yesterday"),
        "languages", "genres",
        *[to_count(c).alias(c) for c in INSIGHT_COUNTS[1:]],
        "batch_no", "exported_at",
    )


def split_owner_ranges(raw: DataFrame) -> DataFrame:
    owners = split_range(nullify("owners_range", presets.INSIGHT_MARKERS))
    return raw.select("app_id", "owners_range", owners["min"].alias("owners_min"), owners["max"].alias("owners_max"))
