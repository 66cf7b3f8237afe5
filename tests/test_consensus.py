"""Ranking, portfolio and segments of planted publishers, with results worked out by hand.

The publishers and their games are made up for the tests. They form four groups whose members agree in
every feature, so k-means has one right answer:

| publishers | games each | owners (mean) | price | growth a day | developers, language lists |
| --- | --- | --- | --- | --- | --- |
| Amber, Azure | 2 | 2,000,000 | 20 | 20,000 | 2 |
| Birch, Briar, Brook | 1 | 300,000 | 10 | 2,000 | 1 |
| Cedar, Clove, Coral | 1 | 30,000 | 5 | 200 | 1 |
| Daisy, Delta, Dune, Dusk | 3 | 1,000 | 1 | 20 | 1 |

The first group leads the models of revenue, reviews, engagement and growth; the last one that of many
games from few developers.
"""

from __future__ import annotations

import datetime
import math

import pytest

from pubrank.plans import jobs
from pubrank.presets import OwnModel
from pubrank.sources.tables import RAW_COLUMNS

GROUPS = [
    # names, games, owners, price, players yesterday, positive and all reviews, recommendations
    (["Amber", "Azure"], 2, "1,000,000 .. 3,000,000", 20, 20_000, (9000, 10_000), 50_000),
    (["Birch", "Briar", "Brook"], 1, "200,000 .. 400,000", 10, 1500, (800, 1000), 100),
    (["Cedar", "Clove", "Coral"], 1, "20,000 .. 40,000", 5, 90, (35, 50), 30_000),
    (["Daisy", "Delta", "Dune", "Dusk"], 3, "0 .. 2,000", 1, 1, (6, 10), 0),
]
RELEASED = "2025-05-17"  # 100 days before the ranking's date
TYPES = {"record_no": "long", "batch_no": "int", "exported_at": "timestamp_ntz", "cells": "array<string>", "app_id": "long"}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    at = datetime.datetime(2025, 8, 1)
    rows = {name: [] for name in RAW_COLUMNS}
    rows["review_rows"].append((0, "app_id,review_score,review_score_description,positive,negative,total,metacritic_score,reviews,recommendations".split(",")))
    app = 0
    for names, games, owners, price, players, (positive, total), recommended in GROUPS:
        for publisher in names:
            for game in range(games):
                app += 1
                two = names[0] == "Amber"
                languages = "English, German" if two and game else "English"
                developer = f"{publisher} {'North' if game else 'South'}" if two else publisher
                rows["app_records"].append((app, 1, at, [str(app), f"Game {app}", RELEASED, "0", languages, "game", f"{price}.00", "EUR"]))
                rows["genre_rows"].append((str(app), "RPG" if game else "Action"))
                rows["category_rows"].append((app, "Single-player", None))
                rows["tag_rows"].append((app, "Indie"))
                rows["description_rows"].append((str(app), "short", "long", "about", None))
                rows["promo_rows"].append((app, "a", "b", "c", "d"))
                rows["review_rows"].append((app, [str(app), "8", "Good", str(positive), str(total - positive), str(total), "80", "fun", str(recommended)]))
                rows["insight_rows"].append((app, developer, publisher, owners, str(price * 100), str(price * 100), "0", str(players), languages,
                                             "Action", "1", "1", "1", "1", 1, at))
    folder = str(tmp_path_factory.mktemp("planted"))
    for name, columns in RAW_COLUMNS.items():
        schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in columns)
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


FIRST, SECOND, THIRD, LAST = (names for names, *_ in GROUPS)


def test_consensus_ranking(spark, exports):
    got = [tuple(r) for r in jobs.consensus_publisher_ranking(spark, exports).orderBy("publisher_id").collect()]
    votes = [(p, 4, 1.0) for p in FIRST] + [(p, 1, 0.1) for p in LAST] + [(p, 0, 0.0) for p in SECOND + THIRD]
    assert got == [(i, *v) for i, v in enumerate(votes, 1)]


def test_portfolio_of_the_ranking(spark, exports):
    got = {r.publisher: r for r in jobs.publisher_portfolio(spark, exports).collect()}
    assert got.keys() == {*FIRST, *LAST}
    # Two of six publishers have double the developers and languages: z-scores of sqrt(2) against -sqrt(1/2).
    for names, growth, risk, proxy, weight in ((FIRST, 20_000, math.sqrt(6), 0, 0.5), (LAST, 20, math.sqrt(1.5), 1, 0)):
        for r in map(got.get, names):
            assert (r.growth_potential, r.risk_agg, r.risk_proxy, r.opt_weight) == pytest.approx((growth, risk, proxy, weight))
    folder = jobs.I.Refresh(spark, exports).folder
    stats = spark.read.json(f"{folder}/portfolio_stats").first()
    assert stats.n_assets == 6 and stats.portfolio_return == pytest.approx(1)
    assert stats.portfolio_risk == pytest.approx(math.sqrt(0.5)) and stats.sharpe_proxy == pytest.approx(math.sqrt(2))


def test_profile_of_the_top_publishers(spark, exports):
    got = {r.publisher: r for r in jobs.top_publisher_profile(spark, exports).collect()}
    assert len(got) == 12
    assert got["Amber"].owners_avg == 2_000_000 and got["Amber"].price_in_eur == 20 and got["Dusk"].recommendations == 0


def test_standout_publishers(spark, exports):
    got = {r.publisher: (r.recommendations, r.growth_potential, r.standout) for r in jobs.standout_publishers(spark, exports).collect()}
    assert got["Amber"] == (50_000, 20_000, True) and got["Birch"] == (100, 2000, False)
    assert got["Cedar"] == (30_000, 200, True) and got["Daisy"] == (0, 20, False)


def test_own_models_decide_the_ranking(spark, exports):
    rich, many = {"revenue_proxy": 1.0}, {"num_games": 1.0}

    def ranking(*models):
        rows = jobs.rank_publishers_by_own_models(spark, exports, models).orderBy("place").collect()
        assert [r.place for r in rows] == list(range(1, 13))
        return [(r.publisher, r.votes, r.weighted_votes) for r in rows]

    weighted = ranking(OwnModel("rich", rich, k=4), OwnModel("many", many, k=3, vote_weight=3))
    assert weighted == [(p, 1, 3.0) for p in LAST] + [(p, 1, 1.0) for p in FIRST] + [(p, 0, 0.0) for p in SECOND + THIRD]
    more = ranking(OwnModel("rich", rich, k=4, best=2), OwnModel("many", many, k=3))
    assert more == [(p, 1, 1.0) for p in FIRST + SECOND + LAST] + [(p, 0, 0.0) for p in THIRD]


def test_recommended_number_of_segments(spark, exports):
    rows = jobs.recommend_segment_counts(spark, exports).collect()
    assert {(r.model, r.k) for r in rows if r.recommended} == {("model1", 4), ("model2", 4), ("model3", 4), ("model4", 4), ("model5", 3)}
    for k in range(2, 11):
        members = [r.publishers for r in rows if (r.model, r.k) == ("model1", k)]
        assert sum(members) == 12 and len(members) == min(k, 4)
    best = [r for r in rows if r.recommended]
    assert all(r.silhouette == pytest.approx(1) and r.sse == pytest.approx(0, abs=1e-9) for r in best)
