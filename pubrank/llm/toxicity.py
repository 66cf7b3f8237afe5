"""Toxic documents by weak supervision.

Words and word stems that are typical of toxic documents are mined from labelled rows. Each of
them votes on a document, as do patterns over all of them (several different ones, a high rate).
A generative model then estimates from the votes alone how reliable each voter is, and
how far voters only repeat each other; its posterior, not the label, is what a linear
classifier learns, on features that every document has. The fit sees a bounded sample of
rows; scoring is one pass over all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .words import hash_runs, hash_words

LETTERS = re.compile(r"[^\W\d_]+")
STEM_LETTERS = range(4, 9)
SAMPLE_ROWS = 12_000
MOST_TERMS = 200
HEAD = 3
LEAST_GAIN = 10.0


def terms_of(words: set[str]) -> set[str]:
    """Words, and stems (marked with *) of longer words."""
    return words.union(*({w[:k] + "*" for w in words if len(w) > k} for k in STEM_LETTERS))


def mine_terms(texts: list[str], toxic: np.ndarray, most: int = MOST_TERMS) -> list[str]:
    """Terms much more common in toxic than in other documents.

    A stem that says no more than a shorter one is left out, as is a word under a stem."""
    seen, seen_toxic = Counter(), Counter()
    for text, bad in zip(texts, toxic):
        found = terms_of(set(LETTERS.findall(text.lower())))
        seen.update(found)
        if bad:
            seen_toxic.update(found)
    share = toxic.mean()
    scored = []
    for term, hits in seen_toxic.items():
        # Likelihood ratio of the term's own share of toxic documents against the overall one.
        own = hits / seen[term]
        gain = hits * np.log(own / share) + (seen[term] - hits) * np.log(max(1e-9, 1 - own) / max(1e-9, 1 - share))
        # The odds of being toxic at least triple, which any share of toxic documents leaves room for.
        if own * (1 - share) > 3 * share * (1 - own) and gain > LEAST_GAIN:
            scored.append((gain, -len(term), term))
    chosen: list[str] = []
    for _, _, term in sorted(scored, reverse=True):
        stem = term.rstrip("*")
        if len(chosen) < most and not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(term)
    return sorted(chosen)


@dataclass(frozen=True)
class Lexicon:
    words: frozenset[str]
    stems: frozenset[str]
    heads: frozenset[str]

    @staticmethod
    def of(terms: list[str]) -> Lexicon:
        return Lexicon(frozenset(t for t in terms if t[-1] != "*"), frozenset(t[:-1] for t in terms if t[-1] == "*"),
                       frozenset(t[:HEAD] for t in terms))

    def hits(self, text: str) -> tuple[int, list[str]]:
        """Number of words of a text, and those that are in the lexicon."""
        words = LETTERS.findall(text.lower())
        near = [w for w in words if w[:HEAD] in self.heads]
        return len(words), [w for w in near if w in self.words or any(len(w) > k and w[:k] in self.stems for k in STEM_LETTERS)]


def features(lexicon: Lexicon, texts: list[str]) -> np.ndarray:
    """Per text: different words of the lexicon, all of them (both as logarithms), their rate, and length."""
    rows = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        n, hits = lexicon.hits(text)
        rows[i] = np.log1p(len(set(hits))), np.log1p(len(hits)), min(10.0, 100 * len(hits) / max(1, n)), np.log1p(n) / 5
    return rows


def votes(lexicon: Lexicon, terms: list[str], texts: list[str]) -> np.ndarray:
    """One column per voter: each term, and five patterns over all terms."""
    out = np.zeros((len(texts), len(terms) + 5), bool)
    place = {t.rstrip("*"): i for i, t in enumerate(terms)}
    for i, text in enumerate(texts):
        n, hits = lexicon.hits(text)
        for w in set(hits):
            for k in range(1, len(w) + 1):
                if w[:k] in place:
                    out[i, place[w[:k]]] = True
        different, rate = len(set(hits)), len(hits) / max(1, n)
        out[i, len(terms):] = different >= 2, different >= 3, rate > 1 / 200, rate > 1 / 100, len(hits) >= 2 and rate > 1 / 400
    return out


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior that a document is toxic, from votes without labels.

    A document is one of two hidden classes; each voter has a chance to speak up in either.
    Expectation-maximization estimates both chances per voter and the size of the classes.
    Voters that agree beyond what the class explains are correlated: each one's evidence is
    divided by the number of voters it amounts to."""
    v = votes.astype(float)
    post = np.clip(v.mean(axis=1) / max(1e-9, np.quantile(v.mean(axis=1), 1 - prior)), 0.02, 0.98)
    share = np.ones(v.shape[1])
    for _ in range(rounds):
        size = np.clip(post.mean(), 0.01, 0.5)
        yes = np.clip((post @ v + 0.5) / (post.sum() + 1), 1e-4, 1 - 1e-4)
        no = np.clip(((1 - post) @ v + 0.5) / ((1 - post).sum() + 1), 1e-4, 1 - 1e-4)
        rest = v - np.outer(post, yes) - np.outer(1 - post, no)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        related = np.abs(rest.T @ rest / len(v)) / np.outer(spread, spread)
        share = 1 / np.where(related > 0.1, related, 0).sum(axis=1).clip(1)
        odds = np.log(size / (1 - size)) + v @ (share * np.log(yes / no)) + (1 - v) @ (share * np.log((1 - yes) / (1 - no)))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - post).max() < 1e-6:
            break
        post = new
    return post


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights (last: constant) of a logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...]

    def scores(self, texts: list[str]) -> np.ndarray:
        z = features(self.lexicon, texts) @ np.array(self.weights[:-1]) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _least_run(text: str) -> int | str:
    """The smallest hash of five words in a row, which near-copies have in common."""
    runs = hash_runs(hash_words(text.encode().split()), 5)
    return int(runs.min()) if len(runs) else text


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic; rows without a label or text are left out. Without any toxic
    row the model scores every document near 0; toxic rows alone leave nothing to compare with and are an error."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = sorted(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .dropDuplicates(["doc_id"]).collect())
    # A group of near-copies would make its own words look typical, so it counts once.
    rows = list({_least_run(r["text"]): r for r in rows}.values())
    texts, toxic = [r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool)
    if len(toxic) and toxic.all():
        raise ValueError("the labelled documents are all toxic; clean ones are needed to compare with")
    terms = mine_terms(texts, toxic) if toxic.any() else []
    lexicon = Lexicon.of(terms)
    if not terms:
        return ToxicityModel(lexicon, (0.0, 0.0, 0.0, 0.0, -5.0))
    post = label_model(votes(lexicon, terms, texts), float(toxic.mean()))
    return ToxicityModel(lexicon, tuple(fit_linear(features(lexicon, texts), post).tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the text is toxic. NULL and empty texts get the
    score of a text without words; a column named score is replaced."""
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def score(batches):
        for batch in batches:
            found = model.scores([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; every fifth one by the checksum of its id is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def toxicity_digest(docs: DataFrame, labels: DataFrame) -> DataFrame:
    model = fit_toxicity(docs, training_labels(labels))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(labels)))
    return scored.where(F.col("score") < threshold).select(*docs.columns)
