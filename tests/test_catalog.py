"""Catalog jobs: currency, list merging, company names, KPIs and growth.

Company names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pubrank.operators import catalog as C
from pubrank.operators import reports as R


def test_currency_conversion(spark):
    df = spark.createDataFrame([(10.0, "USD"), (10.0, "JPY"), (None, "EUR"), (2.0, None)],
                               "price_y double, currency string")
    got = [r[0] for r in df.select(C.price_in_eur()).collect()]
    assert got[0] == 8.5 and got[1] == 0.0 and got[2] is None and got[3] == 0.0


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "publisher string")


def resolved(spark, values):
    m = {r["spelling"]: r["resolved"] for r in C.resolve_spellings(names(spark, values), "publisher").collect()}
    return [m[v if v is not None else "Unknown"] for v in values]


def test_company_resolution_examples(spark):
    assert resolved(spark, ["Red Fox Games", "Red Fox Games", "Fox-Red Ltd.", None]) == [
        "Red Fox Games", "Red Fox Games", "Red Fox Games", "Unknown"]
    assert resolved(spark, ["Oak & Elm", "Elm and Oak Inc"]) == ["Oak & Elm", "Oak & Elm"]
    assert resolved(spark, ["青山 Studio", "白云 Studio"]) == ["青山 Studio", "白云 Studio"]
    assert resolved(spark, ["  ", "---"]) == ["Unknown", "---"]


def test_company_resolution_is_idempotent(spark):
    values = ["Hollowpine Interactive", "HOLLOWPINE INTERACTIVE", "Interactive Hollowpine", "Hollowpine",
              "Studio", "Games Studio", "Oak & Elm", "elm oak"]
    first = resolved(spark, values)
    assert resolved(spark, first) == first


def test_kpis_and_growth_examples(spark):
    df = spark.createDataFrame(
        [(0, 20000, 8.5, 80.0, 100.0, 50, dt.date(2025, 8, 15)),
         (0, 20000, None, 1.0, 0.0, 5, dt.date(2025, 8, 25)),
         (0, 20000, 1.0, None, 5.0, None, dt.date(2025, 8, 27)),
         (0, 0, 1.0, 1.0, 1.0, 3, None)],
        "owners_min bigint, owners_max bigint, price_in_eur double, positive double, total double, "
        "concurrent_users_yesterday bigint, release_date date")
    out = df.withColumns(C.kpi_columns()).withColumns(C.growth_columns()).collect()
    assert (out[0]["owners_avg"], out[0]["positive_score"], out[0]["revenue_proxy"],
            out[0]["active_engagement_score"]) == (10000.0, 0.8, 85000.0, 0.005)
    assert out[1]["positive_score"] is None and out[1]["revenue_proxy"] is None
    assert out[3]["active_engagement_score"] is None
    assert [r["growth_potential"] for r in out] == [2000.0, 20000.0, -10000.0, None]
    assert [r["days_since_release"] for r in out] == [10, 1, -2, None]


def test_top_genre_flags_and_slugs(spark):
    df = spark.createDataFrame([("Action, Free-To-Play",), ("Action",), (None,), ("RPG",)], "genres string")
    top = C.top_list_items(df, "genres", 2)
    assert top == ["Action", "Free-To-Play"]
    got = [r[0] for r in df.select(C.genre_flags("genres", top)).collect()]
    assert got[0] == {"genre1_action": 1, "genre2_free_to_play": 1}
    assert got[2] == {"genre1_action": 0, "genre2_free_to_play": 0}


def test_wide_join_suffixes_and_multiplies(spark):
    base = spark.createDataFrame([(1, 1, 2.0), (2, 2, 3.0)], "record_no bigint, app_id bigint, price double")
    side = spark.createDataFrame([(1, 5.0), (1, 6.0)], "app_id bigint, price double")
    out = C.suffix_join(base, side)
    assert set(out.columns) == {"record_no", "app_id", "price_x", "price_y"}
    assert out.count() == 3


def test_publisher_rollup_counts_nulls_as_zero(spark):
    cat = spark.createDataFrame(
        [("P", "d1", 1, "English", 10.0), ("P", "d2", 2, "English", None), ("Q", None, None, None, 4.0)],
        "publisher string, developer string, app_id bigint, languages string, owners_avg double")
    kpis = {r["publisher"]: tuple(r)[1:] for r in C.publisher_risk_kpis(cat).collect()}
    assert kpis == {"P": (2, 2, 1), "Q": (0, 0, 0)}
    roll = {r["publisher"]: r for r in C.rollup_publisher_features(
        cat, ("owners_avg", "num_developers", "num_games", "num_languages")).collect()}
    assert roll["P"]["owners_avg"] == 5.0 and roll["P"]["num_developers"] == 2.0


def test_tables_of_apps_are_not_sent_through_the_driver(spark, tmp_path):
    spark.createDataFrame([(1, "a", "Ace", "Dev")], "app_id long, tag string, publisher string, developer string").write.parquet(f"{tmp_path}/t")
    t = spark.read.parquet(f"{tmp_path}/t")  # its file is small enough for Spark to broadcast it
    for df in (C.suffix_join(t, t.select("app_id", "tag")), R.distinct_tags_per_publisher(t, t)):
        assert "SortMergeJoin" in (plan := df._jdf.queryExecution().executedPlan().toString()) and "Broadcast" not in plan
