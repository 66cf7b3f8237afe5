"""Catalog reports and audits against pandas restatements over whole tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from pubrank import presets
from pubrank.plans import jobs


def items(s):
    return [] if s is None or (isinstance(s, float) and math.isnan(s)) else [x.strip() for x in s.split(",") if x.strip()]


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def cat(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    df = jobs.enrich_app_catalog(spark, path)
    pdf = df.select("record_no", "app_id", "publisher", "developer", "genres", "languages", "revenue_proxy",
                    "price_in_eur", "owners_avg", "flag", "is_free", "release_date", "recommendations",
                    "owners_min", "owners_max").toPandas()
    return path, pdf


def test_genre_summary(spark, cat):
    path, pdf = cat
    rows = []
    for _, r in pdf.iterrows():
        for g in dict.fromkeys(items(r.genres)):
            rows.append((g, r.app_id, r.revenue_proxy, r.price_in_eur))
    g = pd.DataFrame(rows, columns=["genre", "app_id", "rev", "price"])
    want = {k: (v.app_id.nunique(), v.rev.fillna(0).sum(), v.price.mean()) for k, v in g.groupby("genre")}
    got = {r["genre"]: (r["games"], r["revenue"], r["mean_price_eur"]) for r in jobs.genre_revenue_summary(spark, path).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and close(got[k][1], want[k][1]) and close(got[k][2], want[k][2])


def test_language_coverage_and_links(spark, cat):
    path, pdf = cat
    got = {r["publisher"]: r for r in jobs.language_coverage_by_publisher(spark, path).collect()}
    for pub, v in pdf.groupby("publisher"):
        langs = {x for s in v.languages for x in items(s)}
        games = v.app_id.dropna().nunique()
        eng = v[v.languages.map(lambda s: "English" in items(s))].app_id.dropna().nunique()
        r = got[pub]
        assert r["languages"] == len(langs) and r["games"] == games
        assert close(r["english_share"], eng / games if games else None)
    links = {(r["developer"], r["publisher"]): (r["games"], r["publishers_of_developer"])
             for r in jobs.developer_publisher_links(spark, path).collect()}
    per_dev = pdf.groupby("developer").publisher.nunique()
    for (d, p), v in pdf.groupby(["developer", "publisher"]):
        assert links[(d, p)] == (v.app_id.dropna().nunique(), per_dev[d])


def test_flag_mix_and_revenue_top(spark, cat):
    path, pdf = cat
    got = {(r["publisher"], r["flag"]): (r["rows"], r["share"]) for r in jobs.review_flag_mix_by_publisher(spark, path).collect()}
    tot = pdf.groupby("publisher").size()
    want = pdf.assign(flag=pdf.flag.where(pdf.flag.notna(), None)).groupby(["publisher", "flag"], dropna=False).size()
    assert len(got) == len(want)
    for (p, f), n in want.items():
        f = None if (isinstance(f, float) and math.isnan(f)) else f
        assert got[(p, f)][0] == n and close(got[(p, f)][1], n / tot[p])
    rev = pdf.groupby("publisher").agg(revenue=("revenue_proxy", lambda s: s.fillna(0).sum()),
                                       games=("app_id", "nunique"))
    order = sorted(rev.index, key=lambda p: (-rev.revenue[p], p.encode()))[:20]
    top = jobs.publisher_revenue_top20(spark, path).orderBy("rank").collect()
    assert [r["publisher"] for r in top] == order


def test_year_cohorts_and_standouts(spark, cat):
    path, pdf = cat
    years = {r["year"]: r for r in jobs.release_year_cohorts(spark, path).collect()}
    pdf = pdf.assign(year=pd.to_datetime(pdf.release_date).dt.year)
    assert sum(1 for _ in years) == pdf.year.nunique(dropna=False)
    for y, v in pdf.groupby("year", dropna=False):
        key = None if (isinstance(y, float) and math.isnan(y)) else int(y)
        r = years[key]
        assert r["games"] == v.app_id.dropna().nunique()
        assert close(r["free_share"], v.is_free.sum() / len(v))
        assert close(r["mean_owners"], v.owners_avg.mean() if v.owners_avg.notna().any() else None)
    st = {r["publisher"]: r for r in jobs.standout_publishers(spark, path).collect()}
    assert set(st) == set(pdf.publisher)


def test_currency_and_category_share(spark, cat):
    path, _ = cat
    games = jobs.clean_app_records(spark, path).toPandas()
    got = {r["currency"]: r for r in jobs.currency_price_summary(spark, path).collect()}
    for cur, v in games.groupby("currency", dropna=False):
        key = None if (isinstance(cur, float) and math.isnan(cur)) else cur
        r = got[key]
        paid = v[v.price > 0].price
        assert r["listings"] == len(v) and r["free"] == int(v.is_free.sum())
        assert close(r["mean_paid_price"], paid.mean() if len(paid) else None)
        assert r["has_rate"] == (key in presets.EUR_RATES)
    tr = jobs.translate_categories(spark, path).toPandas()
    share = {r["category"]: (r["apps"], r["share"]) for r in jobs.category_feature_share(spark, path).collect()}
    allapps = tr.app_id.nunique()
    for c, v in tr.groupby("category"):
        assert share[c][0] == v.app_id.nunique() and close(share[c][1], v.app_id.nunique() / allapps)


def test_quantiles_within_rank_bound(spark, cat):
    path, pdf = cat
    got = {r["genre"]: r for r in jobs.approx_owner_quantiles_by_genre(spark, path).collect()}
    for g in got:
        vals = np.sort(pdf[pdf.genres.map(lambda s: g in items(s))].owners_avg.dropna().to_numpy())
        n = len(vals)
        for q, col in ((0.5, "p50_owners"), (0.9, "p90_owners")):
            if n == 0:
                assert got[g][col] is None
                continue
            exact_rank = math.ceil(q * n)
            ranks = np.flatnonzero(vals == got[g][col]) + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= 0.01 * n + 1e-9


def test_cleaning_audit_and_late_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    audit = {r["table_name"]: r for r in jobs.cleaning_audit(spark, path).collect()}
    tags = pd.read_parquet(os.path.join(path, "tag_rows.parquet"))
    assert audit["tag_rows"]["rows_read"] == len(tags) and audit["tag_rows"]["bad_id_rows"] == tags.app_id.isna().sum()
    assert audit["app_records"]["rows_kept"] == jobs.clean_app_records(spark, path).count()
    assert audit["review_rows"]["rows_kept"] == jobs.conform_review_records(spark, path).count()
    ins = pd.read_parquet(os.path.join(path, "insight_rows.parquet"))
    late = {(r["source"], r["batch_no"]): r for r in jobs.late_arrival_audit(spark, path).collect()}
    first = ins.dropna(subset=["app_id"]).groupby("app_id").batch_no.min()
    for b, v in ins.groupby("batch_no"):
        prior = ins[ins.batch_no < b].exported_at.max()
        r = late[("insight_rows", b)]
        assert r["rows"] == len(v)
        assert r["late_rows"] == (int((v.exported_at < prior).sum()) if pd.notna(prior) else 0)
        assert r["resent_rows"] == int(v.app_id.map(first).lt(b).sum())


def test_duplicate_listing_report(spark, data_root):
    path = os.path.join(data_root, "odd")
    rep = jobs.repair_wrapped_records(spark, path).toPandas()
    raw = pd.read_parquet(os.path.join(path, "app_records.parquet"))[["record_no", "batch_no"]]
    rep = rep.merge(raw, on="record_no")

    def pid(x):
        t = (x or "").strip()
        import re
        return int(t.split(".")[0]) if re.fullmatch(r"[0-9]+(\.0+)?", t) else None

    rep["app_id"] = rep.cells.map(lambda c: pid(c[0]) if len(c) else None)
    rep = rep[rep.app_id.notna()]
    rep["key"] = rep.cells.map(tuple)
    got = {r["app_id"]: r for r in jobs.duplicate_listing_report(spark, path).collect()}
    assert set(got) == set(rep.app_id.astype(int))
    for a, v in rep.groupby("app_id"):
        r = got[int(a)]
        assert r["records"] == len(v) and r["distinct_records"] == v.key.nunique()
        assert r["repeated_records"] == len(v) - v.key.nunique()
        assert r["batches"] == sorted(v.batch_no.unique().tolist())


def test_segment_profile_is_consistent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    prof = jobs.kmeans_segment_profile(spark, path).toPandas()
    pubs = jobs.rollup_publisher_features(spark, path).count()
    for m, v in prof.groupby("model"):
        assert v.publishers.sum() == pubs
        assert v.is_best.sum() == 1
        k = next(s.k for s in presets.MODELS if s.name == m)
        assert len(v) <= k


@pytest.mark.parametrize("n,probe", [(3, 2), (10, 5), (50, 1)])
def test_tag_pairs_exact_under_pruning(spark, data_root, n, probe):
    from itertools import combinations

    from pubrank.operators.reports import tag_pair_cooccurrence

    path = os.path.join(data_root, "sf0.01")
    raw = pd.read_parquet(os.path.join(path, "tag_rows.parquet"))
    raw = raw[raw.app_id.notna() & raw.tag.notna()]
    norm = raw.tag.str.replace("\\", "", regex=False).str.strip().str.replace(r"\s+", " ", regex=True)
    sets = pd.DataFrame({"app_id": raw.app_id, "tag": norm})
    sets = sets[sets.tag != ""].drop_duplicates()
    counts: dict[tuple, int] = {}
    for _, v in sets.groupby("app_id"):
        for a, b in combinations(sorted(v.tag, key=lambda t: t.encode()), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:n]
    got = tag_pair_cooccurrence(spark.read.parquet(os.path.join(path, "tag_rows.parquet")), n, probe)
    assert [(r["tag_a"], r["tag_b"], r["apps"]) for r in got.orderBy("rank").collect()] == [
        (a, b, c) for (a, b), c in want]


def test_profile_of_top_publishers(spark, data_root, cat):
    path, pdf = cat
    ranking = jobs.rank_publishers_standin(spark, path).toPandas()
    top = ranking[ranking.publisher_id <= 20]
    full = jobs.enrich_app_catalog(spark, path).toPandas()
    kpis = jobs.publisher_risk_kpis(spark, path).toPandas().set_index("publisher")
    got = {r["publisher_id"]: r for r in jobs.profile_standin_top_publishers(spark, path).collect()}
    for _, t in top.iterrows():
        rows = full[full.publisher.str.strip() == t.publisher.strip()]
        if rows.empty:
            assert t.publisher_id not in got
            continue
        r = got[t.publisher_id]
        for k in ("recommendations", "price_in_eur", "owners_avg", "revenue_proxy", "positive", "total"):
            want = rows[k].astype(float).fillna(0).mean()
            assert abs(r[k] - want) <= 0.0051, (k, r[k], want)
        assert r["num_developers"] == float(kpis.unique_developers[t.publisher])
        genres = sorted({g for s in rows.genres for g in items(s)}, key=lambda g: g.encode())
        assert r["genres_combined"] == (", ".join(genres) if genres else None)


def test_publisher_genre_lists(spark, cat):
    path, pdf = cat
    got = {r["publisher"]: r["genres"] for r in jobs.collect_publisher_genres(spark, path).collect()}
    for p, v in pdf.groupby("publisher"):
        assert got[p] == sorted({g for s in v.genres for g in items(s)}, key=lambda g: g.encode())


def test_null_and_marker_profiles(spark, data_root):
    path = os.path.join(data_root, "odd")
    comb = jobs.combine_app_sources(spark, path)
    prof = {r["column_name"]: r for r in jobs.catalog_null_profile(spark, path).collect()}
    pdf = comb.toPandas()
    assert set(prof) == set(comb.columns)
    for c in comb.columns:
        nn = int(pdf[c].notna().sum())
        assert prof[c]["non_null"] == nn
        assert close(prof[c]["null_pct"], 100.0 * (len(pdf) - nn) / len(pdf))
    markers = set(presets.RAW_PLACEHOLDERS)
    got = {(r["table_name"], r["column_name"]): r for r in jobs.raw_marker_profile(spark, path).collect()}
    for t in ("genre_rows", "insight_rows", "description_rows"):
        df = pd.read_parquet(os.path.join(path, f"{t}.parquet"))
        for c in df.columns:
            if df[c].dtype != object or c == "cells":
                continue
            r = got[(t, c)]
            s = df[c]
            assert r["rows"] == len(df) and r["nulls"] == int(s.isna().sum())
            assert r["blanks"] == int(s.dropna().map(lambda x: x.strip() == "").sum())
            assert r["markers"] == int(s.dropna().isin(markers).sum())


def test_parsed_ids_and_distinct_tags(spark, data_root, cat):
    path = os.path.join(data_root, "sf0.01")
    got = {r["raw_id"]: r["app_id"] for r in jobs.parse_app_ids(spark, path).collect()}
    genres = pd.read_parquet(os.path.join(path, "genre_rows.parquet"))
    for ref in genres.app_ref.dropna().unique():
        t = ref.strip()
        import re
        want = int(t.split(".")[0]) if re.fullmatch(r"[0-9]+(\.0+)?", t) else None
        assert got[ref] == want
    _, pdf = cat
    tags = pd.read_parquet(os.path.join(path, "tag_rows.parquet"))
    tags = tags[tags.app_id.notna() & tags.tag.notna()]
    tags["norm"] = tags.tag.str.replace("\\", "", regex=False).str.strip().str.replace(r"\s+", " ", regex=True)
    tags = tags[tags.norm != ""]
    apps = pdf[["app_id", "publisher"]].dropna().drop_duplicates()
    exact = tags.merge(apps, on="app_id").groupby("publisher").norm.nunique()
    got = {r["publisher"]: r["distinct_tags"] for r in jobs.approx_distinct_tags_per_publisher(spark, path).collect()}
    assert set(got) == set(exact.index)
    for p, n in exact.items():
        assert got[p] == n if n < 100 else abs(got[p] - n) <= 0.05 * n
