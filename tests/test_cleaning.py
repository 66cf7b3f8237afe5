"""Cleaning jobs on small hand-made rows covering each rule.

Every row here is made up for the tests, including the deliberately damaged records,
markup and placeholder values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pubrank.operators import cleaning as K

LISTING_SCHEMA = "record_no bigint, batch_no int, exported_at timestamp_ntz, cells array<string>"
TS = dt.datetime(2025, 6, 1)


def listings(spark, rows):
    return spark.createDataFrame([(i, 1, TS, cells) for i, cells in enumerate(rows, 1)], LISTING_SCHEMA)


def test_repair_wrapped_record_splits_and_is_idempotent(spark):
    df = listings(spark, [["7,Alpha,2020-01-02"], ['8,"Be, ta",x'], ["solo"], ["1", "a"]])
    once = K.repair_wrapped_records(df)
    got = {r["record_no"]: r["cells"] for r in once.collect()}
    assert got[1] == ["7", "Alpha", "2020-01-02"]
    assert got[2] == ["8", "Be, ta", "x"]
    assert got[3] == ["solo"]
    assert got[4] == ["1", "a"]
    twice = {r["record_no"]: r["cells"] for r in K.repair_wrapped_records(once).collect()}
    assert twice[1] == got[1] and twice[3] == got[3]


def test_three_listing_layouts_and_prices(spark):
    rows = [
        ["1", "A", "2020-01-02", "3", '{"currency": "USD"', ' "final": 1999}', "English", "game"],
        ["2", "B", "2020-01-02", "3", "English", "game", "4.50", "GBP"],
        ["3", "C", "2020-01-02", "3", "\\N", "English", "demo"],
        ["4", "D", "2020-01-02", "3", '{""final_formatted"": ""8,19€""}', "French", "dlc"],
    ]
    df = listings(spark, rows)
    fields = {r["record_no"]: r for r in K.realign_price_fields(df).collect()}
    assert [fields[i]["layout"] for i in (1, 2, 3, 4)] == [1, 2, 3, 1]
    assert fields[1]["languages_raw"] == "English" and fields[1]["type_raw"] == "game"
    assert fields[3]["languages_raw"] == "English" and fields[3]["type_raw"] == "demo"
    prices = {r["record_no"]: (r["price"], r["currency"]) for r in K.extract_listed_prices(df).collect()}
    assert prices[1] == (19.99, "USD")
    assert prices[2] == (4.5, "GBP")
    assert prices[3] == (None, None)
    assert prices[4] == (8.19, "EUR")
    clean = {r["record_no"]: r for r in K.clean_app_records(df).collect()}
    assert clean[3]["price"] == 0.0 and clean[3]["is_free"] and clean[3]["currency"] is None
    assert clean[1]["is_free"] is False and clean[1]["currency"] == "USD"


def test_bad_ids_are_dropped_and_ids_parse_with_zero_fraction(spark):
    df = listings(spark, [["x12", "A"], [" 12.0 ", "B"], ["12a", "C"], ["", "D"], ["\\N", "E"], ["5", "F"]])
    got = sorted((r["record_no"], r["app_id"]) for r in K.clean_app_records(df).collect())
    assert got == [(2, 12), (6, 5)]


def test_release_dates(spark):
    texts = ["2019-03-05", "Mar 5, 2019", "05 Mar, 2019", "2019/03/05", "5 mar, 2019", "MAR 05, 2019",
             " 2019-03-05 ", "2019-3-5", "5 mar,2019", "Mar  5 , 2019", "Coming soon", "2020-13-45", "2019-02-29", "2019-03/05", "Sept 5, 2019", None]
    df = listings(spark, [["1", "A", t] if t is not None else ["1", "A"] for t in texts])
    got = [r["release_date"] for r in K.normalize_release_dates(df).orderBy("record_no").collect()]
    d = dt.date(2019, 3, 5)
    assert got == [d] * 7 + [None] * 9


def test_languages_markup_translation_and_whole_word_br(spark):
    texts = [
        "Anglais<strong>*</strong>, Deutsch; English<br>languages with full audio support",
        "Hebrew, Portuguese - Brazil",
        "Simplified Chinese, Inglés &amp; Français",
        "<br/>",
    ]
    df = listings(spark, [["1", "A", "2020-01-01", "0", "\\N", t, "game"] for t in texts])
    got = [r["languages"] for r in K.canonical_app_languages(df).orderBy("record_no").collect()]
    assert got[0] == ["English", "German"]
    assert got[1] == ["Hebrew", "Portuguese - Brazil"]
    # "&" joins the two names into one token; the first matching rule names it.
    assert got[2] == ["Chinese - Simplified", "English"]
    assert got[3] is None


def test_genres_canonical_sorted_distinct(spark):
    raw = spark.createDataFrame(
        [(" 5 ", "Aktion/fps"), ("5", "动作"), ("5", "free-to-play"), ("5.0", "<b>Action</b>"), ("x7", "Action"),
         ("6", "\\N"), ("6", "\\n"), ("6", " "), ("7", None)], "app_ref string, genre string")
    got = {r["app_id"]: r["genres"] for r in K.clean_genre_rows(raw).collect()}
    assert got == {5: "Action, Free-To-Play, Shooter"}


def test_category_translation_and_exact_top_flags(spark):
    rows = [(1, "Mehrspieler", None), (1, "solo", None), (2, "Online Co-op", None), (3, "Co-op", None),
            (3, "Co-op", None), (4, "Stats", "extra"), (None, "Stats", None)]
    raw = spark.createDataFrame(rows, "app_id bigint, category string, overflow string")
    tr = sorted((r["app_id"], r["category"]) for r in K.translate_categories(raw).collect())
    assert tr == [(1, "Multi-player"), (1, "solo"), (2, "Online Co-op"), (3, "Co-op"), (3, "Co-op")]
    out = {r["app_id"]: r for r in K.clean_category_rows(raw, top_n=1).collect()}
    assert out[2]["top_flags"] == {"Co-op": 0}
    assert out[3]["top_flags"] == {"Co-op": 1}
    assert out[1]["other_categories"] == "Multi-player, solo"
    assert 4 not in out


def test_tags_promo_and_descriptions(spark):
    tags = spark.createDataFrame([(1, "Indie"), (1, "Indie"), (1, ""), (1, None), (2, None), (None, "x")],
                                 "app_id bigint, tag string")
    assert {r["app_id"]: r["tag_count"] for r in K.clean_tag_rows(tags).collect()} == {1: 2, 2: 0}
    promo = spark.createDataFrame([(1, "a,,b,", "N", None, "\\N")],
                                  "app_id bigint, header_image string, background string, screenshots string, movies string")
    r = K.clean_promo_rows(promo).first()
    assert (r["header_image"], r["background"], r["screenshots"], r["movies"]) == (4, 0, 0, 0)
    desc = spark.createDataFrame(
        [("1", "text", "N", None, None), ("1", "text", "N", None, None), ("1", "n ", "x", "\\n", None),
         ("2", "a", "b", "c", "extra"), ("x", "a", "b", "c", None)],
        "app_ref string, summary string, extensive string, about string, overflow string")
    got = sorted(tuple(r) for r in K.clean_description_rows(desc).collect())
    assert got == [(1, 0, 1, 0), (1, 1, 0, 0)]


def test_review_conform_typing_and_flags(spark):
    header = ["app_id", "score", "reviews"]
    rows = [header, ["1", "5"], ["2", "7", "Great fun", "extra"], [" App_ID ", "x", "y"], ["x9", "1", "a"],
            [], ['3,"8","good but lag, lag"'], ["4", "\\N", "No user reviews"]]
    raw = spark.createDataFrame([(i, c) for i, c in enumerate(rows, 1)], "record_no bigint, cells array<string>")
    conf = {r["app_id"]: r for r in K.conform_review_records(raw).collect()}
    assert sorted(conf) == [1, 2, 3, 4]
    assert conf[1]["reviews"] == "" and conf[2]["reviews"] == "Great fun"
    typed = K.infer_review_column_types(K.conform_review_records(raw))
    assert dict(typed.dtypes)["score"] == "double" and dict(typed.dtypes)["reviews"] == "string"
    flags = {r["record_no"]: r["flag"] for r in K.clean_review_rows(raw).collect()}
    assert flags == {2: "none", 3: "Quality & Evaluation", 7: "Bug / Technical", 8: "none"}


def test_review_typing_threshold_counts_nulls(spark):
    conformed = spark.createDataFrame(
        [(1, 1, "1"), (2, 2, "2"), (3, 3, "x"), (4, 4, "\\N")], "record_no bigint, app_id bigint, v string")
    typed = K.infer_review_column_types(conformed)
    assert dict(typed.dtypes)["v"] == "double"
    assert [r["v"] for r in typed.orderBy("record_no").collect()] == [1.0, 2.0, None, None]
    text = spark.createDataFrame(
        [(1, 1, "1"), (2, 2, "x"), (3, 3, "\\N"), (4, 4, "\\N")], "record_no bigint, app_id bigint, v string")
    assert dict(K.infer_review_column_types(text).dtypes)["v"] == "string"


def test_insight_publisher_imputation_and_ranges(spark):
    cols = ("app_id bigint, developer string, publisher string, owners_range string, price string, "
            "initial_price string, discount string, concurrent_users_yesterday string, languages string, "
            "genres string, average_forever string, average_2weeks string, median_forever string, "
            "median_2weeks string, batch_no int, exported_at timestamp_ntz")
    base = ["20,000 .. 50,000", "999", "999", "0", "7", "English", "Action", "1", "2", "3", "4", 1, TS]
    rows = [(1, "d1", "B", *base), (2, "d1", "A", *base), (3, "d1", None, *base), (4, "d2", "-", *base),
            (5, None, "\\N", *base), (None, "d1", "A", *base)]
    raw = spark.createDataFrame(rows, cols)
    got = {r["app_id"]: r for r in K.clean_insight_rows(raw).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[3]["publisher"] == "A"
    assert got[1]["owners_min"] == 20000 and got[1]["owners_max"] == 50000
    assert got[1]["price"] == 9.99 and got[1]["discount"] == 0.0
    mode = {r["developer"]: (r["publisher"], r["rows"], r["filled"])
            for r in K.developer_publisher_mode(K.insight_keyed_rows(raw)).collect()}
    assert mode == {"d1": ("A", 1, 1)}
    ranges = spark.createDataFrame([(1, "1.000 .. 5_000"), (2, "many"), (3, "0 - 20000"), (4, None)],
                                   "app_id bigint, owners_range string")
    got = {r["app_id"]: (r["owners_min"], r["owners_max"]) for r in K.split_owner_ranges(ranges).collect()}
    assert got == {1: (1000, 5000), 2: (None, None), 3: (None, None), 4: (None, None)}
