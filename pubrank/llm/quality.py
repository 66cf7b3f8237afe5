"""Quality rules with a ledger of failures.

Every rule is evaluated once per document; the ledger keeps its measurements and one bit per
failed rule. Policies are versions of which rules count, so a new policy, or the question what
a rule costs, is answered from the bits and reads no text again.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import hash_runs, hash_words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_small", "n_loud", "n_stutters")

#: Bit number, name and condition of failure, over the measurements.
RULES = (
    (0, "few_words", "n_words < 20"),
    (1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    (2, "symbols", "10 * n_symbols > n_words"),
    (3, "capitals", "n_capitals > n_small"),
    (4, "repeated_lines", "2 * n_dup_lines > n_lines"),
    (5, "word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    (6, "exclamations", "10 * n_loud > n_words"),
    (7, "stutters", "10 * n_stutters > 3 * n_words"),
)
BASE = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A version of the rules that count; a document that fails one of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << bit for bit, name, _ in RULES}
        return sum(bits[name] for name in set(self.rules))


LENIENT = Policy("1", BASE)
STANDARD = Policy("2", tuple(name for _, name, _ in RULES))


def repeated_words(hashes: np.ndarray, window: int = 8) -> int:
    """Words inside windows that stand in the text at least twice, the first one included."""
    if len(hashes) <= window:
        return 0
    runs = hash_runs(hashes, window)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    start = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    ends = np.minimum(start + window, np.append(start[1:], len(hashes)))
    return int((ends - start).sum())


@cache
def _letter_kinds() -> np.ndarray:
    """Per code point: 1 for a capital, 2 for any other letter, else 0."""
    kinds = (unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1))
    return np.fromiter((1 if k == "Lu" else 2 if k[0] == "L" else 0 for k in kinds), np.uint8, sys.maxunicode + 1)


def count_letters(text: str) -> tuple[int, int]:
    """Capitals and other letters of any script; letters of scripts without case are no capitals."""
    if text.isascii():
        counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
        return int(counts[65:91].sum()), int(counts[97:123].sum())
    counts = np.bincount(_letter_kinds()[np.frombuffer(text.encode("utf-32-le"), "<u4")], minlength=3)
    return int(counts[1]), int(counts[2])


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    raw = text.encode()
    hashes = hash_words(raw.split())
    seen, repeats, lines = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            lines += 1
            repeats += line in seen
            seen.add(line)
    return (len(hashes), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeats, repeated_words(hashes),
            lines, *count_letters(text), text.count("!"), int((hashes[1:] == hashes[:-1]).sum()))


def _measured(batches):
    for batch in batches:
        rows = [measure(t or "") for t in batch["text"].to_pylist()]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *MEASURES])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every text and ``failed``, a long with one bit per failed rule of RULES.

    One row per row of ``docs``; NULL and empty texts measure zero and fail ``few_words``."""
    ledger = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measured, ", ".join(f"{c} long" for c in ("doc_id", *MEASURES)))
    failed = F.lit(0).cast("long")
    for bit, _, condition in RULES:
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return ledger.withColumn("failed", failed)


def keeps(policy: Policy) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each policy keeps, and would keep without one of its rules.

    Returns version, without (NULL for the whole policy), kept and total. The ledger is first
    counted by its bits, of which there are at most 2^rules different values."""
    bits = {name: 1 << bit for bit, name, _ in RULES}
    trials = [(p.version, rule, p.mask & ~bits.get(rule, 0)) for p in policies for rule in (None, *p.rules)]
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    trial = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.lit(r).cast("string").alias("without"), F.lit(m).cast("long").alias("mask"))
                                for v, r, m in trials]))
    return (counts.select("n", "failed", trial.alias("t")).groupBy("t.version", "t.without")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("t.mask")) == 0, F.col("n")).otherwise(0)).alias("kept"), F.sum("n").alias("total")))


def quality_verdicts(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger's measurements with the verdict of one policy.

    ``only_rule`` names the rule that alone keeps a document out, so without it the document
    would stay."""
    counted = F.col("failed").bitwiseAND(F.lit(policy.mask))
    only = F.coalesce(*[F.when(counted == 1 << bit, F.lit(name)) for bit, name, _ in RULES])
    base = Policy("", BASE).mask
    return ledger.select("doc_id", *MEASURES[:5], (F.col("failed").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
                         (keeps(policy) & (F.col("failed").bitwiseAND(F.lit(base)) == 0)).alias("kept"), "failed", only.alias("only_rule"))
