"""The stand-in ranking, portfolio and weight search against a pandas restatement of
their definitions, starting from the job's own publisher table."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from pubrank import presets
from pubrank.plans import jobs


def minmax(s: pd.Series) -> pd.Series:
    lo, hi = s.min(), s.max()
    return (s - lo) / (hi - lo) if hi != lo else s * 0.0


def zscore(s: pd.Series) -> pd.Series:
    sd = s.std(ddof=0)
    return (s - s.mean()) / sd if sd > 0 else s * 0.0


@pytest.fixture(scope="module")
def chain(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    roll = jobs.rollup_publisher_features(spark, path).toPandas().set_index("publisher")
    summaries, flags = [], {}
    for i, m in enumerate(presets.MODELS, 1):
        f = roll[list(m.features)].copy()
        f.columns = ["f1", "f2", "f3"]
        f["cluster"] = ((roll.num_games.astype(int) + i) % m.k).astype(int)
        s = f.groupby("cluster")[["f1", "f2", "f3"]].mean()
        score = sum(w * minmax(s[c]) for w, c in zip(m.weights, ["f1", "f2", "f3"]))
        s = s.assign(score=score, model=m.name)
        summaries.append(s)
        best = sorted(s.index, key=lambda c: (-round(s.score[c], 9), c))[0]
        flags[m.name] = f.cluster == best
    votes = pd.DataFrame(flags)
    votes["votes"] = votes.sum(axis=1)
    votes["weighted_votes"] = sum(votes[m.name] * m.vote_weight for m in presets.MODELS).round(9)
    return path, roll, summaries, votes


def test_cluster_scores_and_votes(spark, chain):
    path, roll, summaries, votes = chain
    got = {(r["model"], r["cluster"]): r["score"] for r in jobs.score_standin_clusters(spark, path).collect()}
    want = {(s.model.iloc[0], c): s.score[c] for s in summaries for c in s.index}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    v = {r["publisher"]: (r["votes"], r["weighted_votes"]) for r in jobs.consensus_votes_standin(spark, path).collect()}
    assert v == {p: (int(votes.votes[p]), float(votes.weighted_votes[p])) for p in votes.index}


def test_ranking_order(spark, chain):
    path, _, _, votes = chain
    order = sorted(votes.index, key=lambda p: (-votes.weighted_votes[p], -votes.votes[p], p.encode()))[:100]
    got = [r["publisher"] for r in jobs.rank_publishers_standin(spark, path).orderBy("publisher_id").collect()]
    assert got == order


def test_portfolio_weights_and_scenarios(spark, chain):
    path, _, _, votes = chain
    voted = votes.index[votes.votes > 0]
    got = jobs.portfolio_from_standin_votes(spark, path).toPandas().set_index("publisher")
    assert set(got.index) <= set(voted)
    assert abs(got.opt_weight.sum() - 1.0) < 1e-9
    a = got[["num_developers", "num_languages", "num_games"]].apply(zscore)
    risk_agg = np.sqrt((a ** 2).sum(axis=1))
    assert np.allclose(risk_agg.values, got.risk_agg.values)
    mu = minmax(got.growth_potential)
    w = (mu * (1 + (1 - minmax(risk_agg)))).clip(lower=0)
    w = w / w.sum() if w.sum() > 0 else w * 0 + 1 / len(w)
    assert np.allclose(w.values, got.opt_weight.values)
    pf = got.sort_index(key=lambda s: s.map(lambda x: x.encode()))
    sc = {r["scenario"]: r for r in jobs.portfolio_scenarios(spark, path).collect()}
    assert len(sc) == 201
    i = np.arange(1, len(pf) + 1)
    for s in (0, 1, 7, 200):
        shift = 0.0 if s == 0 else (((s * 7919 + i * 104729) % 1001) - 500) / 10000.0
        wp = np.maximum(pf.opt_weight.values + shift, 0.0)
        wp = wp / wp.sum() if wp.sum() > 0 else np.full(len(wp), 1 / len(wp))
        assert math.isclose(sc[s]["portfolio_return"], float((wp * pf.mu.values).sum()), abs_tol=1e-9)
        assert math.isclose(sc[s]["portfolio_risk"], float(np.sqrt(((wp * pf.risk_agg.values) ** 2).sum())),
                            abs_tol=1e-9)


def test_weight_search(spark, chain):
    path, _, summaries, _ = chain
    got = {r["model"]: r for r in jobs.weight_sensitivity_standin(spark, path).collect()}
    for i, (m, s) in enumerate(zip(presets.MODELS, summaries), 1):
        best = sorted(s.index, key=lambda c: (-round(s.score[c], 9), c))[0]
        target = np.array([minmax(s[c])[best] for c in ["f1", "f2", "f3"]])
        c = np.arange(1, 5001)[:, None]
        f = np.arange(1, 4)[None, :]
        raw = (((c * 48271 + f * 16807 + i * 69621) % 1000) + 1) * np.where((c * 3 + f + i) % 4 == 0, -1, 1)
        wts = raw / np.abs(raw).sum(axis=1, keepdims=True)
        scores = wts @ target
        win = int(np.flatnonzero(scores == scores.max())[0])
        assert got[m.name]["candidate"] == win + 1
        assert math.isclose(got[m.name]["score"], float(scores[win]), abs_tol=1e-12)


def test_silhouettes_match_pairwise_numpy(spark, chain):
    path, roll, _, _ = chain
    exact = {r["model"]: r["silhouette"] for r in jobs.silhouette_standin(spark, path).collect()}
    approx = {r["model"]: r["silhouette"] for r in jobs.approx_silhouette_standin(spark, path).collect()}
    for i, m in enumerate(presets.MODELS, 1):
        x = np.column_stack([zscore(roll[f]).to_numpy() for f in m.features])
        lab = ((roll.num_games.astype(int) + i) % m.k).to_numpy()
        d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
        s = []
        for p in range(len(x)):
            own = lab == lab[p]
            if own.sum() <= 1:
                s.append(0.0)
                continue
            a = d[p, own].sum() / (own.sum() - 1)
            b = min(d[p, lab == c].mean() for c in set(lab) if c != lab[p])
            s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
        want = float(np.mean(s)) if len(set(lab)) > 1 else None
        assert (exact[m.name] is None) == (want is None)
        if want is not None:
            assert abs(exact[m.name] - want) < 1e-9
            assert abs(approx[m.name] - want) <= 0.02


def test_refine_from_standins_converges(spark, chain):
    path, roll, _, _ = chain
    out = jobs.kmeans_from_standin_start(spark, path).toPandas()
    for i, m in enumerate(presets.MODELS, 1):
        x = np.column_stack([zscore(roll[f]).to_numpy() for f in m.features])
        v = out[out.model == m.name].set_index("publisher").loc[roll.index]
        lab = v.cluster.to_numpy()
        centres = {c: x[lab == c].mean(axis=0) for c in set(lab)}
        sse = sum(((x[lab == c] - centres[c]) ** 2).sum() for c in centres)
        assert abs(v.sse.iloc[0] - sse) < 1e-6 * max(1.0, sse)
        # On convergence every point is nearest its own centre.
        for p in range(len(x)):
            dist = {c: ((x[p] - centres[c]) ** 2).sum() for c in centres}
            assert dist[lab[p]] <= min(dist.values()) + 1e-9
