"""Mixing sources to target weights by pivotal rounding.

Each document of a source is due the same number of copies: the source's target over its
size. The whole part is taken as it is; the fractions are rounded together. Two
documents with fractional copies at a time pass words between them, in a random direction
with mean zero, until one of them is at a whole number; the other one goes on. So the words
due in a source never change, and each group of documents ends with one fraction at most.
These leftovers meet in groups again, level by level, until a source has one. It is often a long
document, and taking all or nothing of it misses the target, so a few shorter ones make up for that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import ROW_KEYS, WORD_PATTERN, saved, with_row_keys

GROUP_ROWS = 20_000
FAN_IN = 1_000


def source_targets(sizes: dict[str | None, int], weights=(1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight, at most ``most`` times a source's size.

    Sources take the weights in turn, by code point with None last. What a full source cannot
    take is shared again by weight among the others, until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        for s in full or order:
            if s in open_:
                out[s] = most * sizes[s] if full else unit * weight[s]
        if not full:
            break
        rest -= sum(out[s] for s in full)
        open_ -= set(full)
    return out


def round_together(sizes: np.ndarray, shares: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move words between documents until at most one share lies strictly between 0 and 1.

    The sum of sizes * shares stays the same, and so does the expectation of every share."""
    size, out = sizes.tolist(), shares.tolist()
    draw = random.random(len(size)).tolist()
    held = None
    for j in range(len(size)):
        if not 0.0 < out[j] < 1.0:
            continue
        if held is None:
            held = j
            continue
        a, b = size[held] * out[held], size[j] * out[j]
        up, down = min(size[held] - a, b), min(a, size[j] - b)
        gain = up if draw[j] * (up + down) < down else -down
        a, b = a + gain, b - gain
        whole = [a <= 1e-9 * size[held], a >= (1 - 1e-9) * size[held], b <= 1e-9 * size[j], b >= (1 - 1e-9) * size[j]]
        out[held] = 0.0 if whole[0] else 1.0 if whole[1] else a / size[held]
        out[j] = 0.0 if whole[2] else 1.0 if whole[3] else b / size[j]
        held = j if 0.0 < out[j] < 1.0 else held if 0.0 < out[held] < 1.0 else None
    return np.array(out)


def _rounded(table: DataFrame, keys: list[str], seed: int) -> DataFrame:
    def one_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: the fraction that is left then tends to be a small one's.
        pdf = pdf.sort_values(["size", "doc_id", *ROW_KEYS], ascending=[False, True, True, True], kind="stable")
        random = np.random.default_rng([seed, *(int(k) for k in key)])
        return pdf.assign(share=round_together(pdf["size"].to_numpy(), pdf["share"].to_numpy(), random))
    return table.groupBy(*keys).applyInPandas(one_group, table.schema)


def _settled(mixed: DataFrame, gaps: dict[int, float], most: int) -> DataFrame:
    """``mixed`` with single copies added or left out, so that each source comes within reach of its target.

    ``gaps`` are the words that sources still lack. Documents are taken from a few candidates per power of two in
    size, the largest first, while that brings the source closer."""
    size_class = F.floor(F.log2("size")).alias("size_class")
    pick = F.struct(F.xxhash64("doc_id", *ROW_KEYS).alias("h"), "size", *ROW_KEYS)
    candidates = mixed.where("size > 0").groupBy("source_no", size_class, F.pmod(F.xxhash64(*ROW_KEYS), F.lit(4)).alias("nth")).agg(
        F.min(F.when(F.col("copies") < most, pick)).alias("more"), F.min(F.when(F.col("copies") > 0, pick)).alias("less"))
    changes = []
    for r in sorted(candidates.collect(), key=lambda r: (-r["size_class"], r["nth"])):
        gap = gaps[r["source_no"]]
        found, sign = (r["more"], 1) if gap > 0 else (r["less"], -1)
        if found and found["size"] < 2 * abs(gap):
            gaps[r["source_no"]] -= sign * found["size"]
            changes.append((*[found[k] for k in ROW_KEYS], sign))
    table = mixed.sparkSession.createDataFrame(changes, ", ".join([f"{k} long" for k in ROW_KEYS] + ["change int"]))
    return mixed.join(F.broadcast(table), list(ROW_KEYS), "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")


def _with_copies(rows: DataFrame, weights, most: float, seed: int, group_rows: int) -> DataFrame:
    """``rows`` (doc_id, source, size and row keys) with source_size, target and copies.

    The driver holds one row per source and, of each source, a few documents per power of two in size."""
    stats = {r["source"]: (r["size"], r["n"]) for r in
             rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in stats.items()}, weights, most)
    order = sorted(stats, key=lambda s: (s is None, s or ""))
    table = rows.sparkSession.createDataFrame(
        [(i, s, stats[s][0], targets[s], targets[s] / stats[s][0] if stats[s][0] else 0.0, -(-stats[s][1] // group_rows)) for i, s in enumerate(order)],
        "source_no int, source string, source_size long, target double, due double, groups long")
    due = rows.join(table, rows.source.eqNullSafe(table.source)).drop(table.source)
    due = due.withColumn("whole", F.floor(F.col("due") + 1e-12)).withColumn("share", F.greatest(F.lit(0.0), F.col("due") - F.col("whole")))
    due = due.withColumn("share", F.when(F.col("size") == 0, 0.0).otherwise(F.col("share")))
    due = due.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), "groups"))
    first = saved(_rounded(due, ["source_no", "group"], seed), "rounded")

    # Leftovers, at most one for each group of the level below.
    open_ = F.col("share").between(1e-12, 1 - 1e-12)
    left = first.where(open_)
    groups, settled = max([1, *(-(-n // group_rows) for _, n in stats.values())]), None
    level = 0
    while groups > 1:
        level += 1
        groups = -(-groups // FAN_IN)
        left = saved(_rounded(left.withColumn("up", F.floor(F.col("group") / F.lit(FAN_IN**level))),
                              ["source_no", "up"], seed + level).drop("up"), "rounded")
        done = left.where(~open_)
        settled = done if settled is None else settled.union(done)
        left = left.where(open_)
    # One document of a source may be left: it goes to the nearer side.
    left = left.withColumn("share", F.round("share"))
    settled = left if settled is None else settled.union(left)
    whole = first.where(~open_).union(settled).withColumn("copies", (F.col("whole") + F.round("share")).cast("int"))
    taken = {r["source_no"]: r["taken"] for r in whole.groupBy("source_no").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    whole = _settled(whole, {i: targets[s] - taken.get(i, 0) for i, s in enumerate(order)}, int(most))
    return whole.select("doc_id", "source", "size", *ROW_KEYS, "source_size", "target", "copies")


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")


def mix_sources(docs: DataFrame, weights=(1, 2, 3), most: float = 3.0, seed: int = 7,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """Number of copies of every document that brings each source near its target.

    Returns one row per row of ``docs``: doc_id, source, size (words), source_size, target and copies, at most
    ``most``. NULL sources form one source; NULL texts have size 0 and are taken 0 or more times without effect.
    Reruns over the same rows agree, whatever their order; repeated rows are told apart by number only.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "source", _word_count())
    # Rows that agree in all three columns are one row with a count: they differ in nothing that matters here.
    rows = rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("times"))
    rows = rows.select("doc_id", "source", "size", F.xxhash64("doc_id", "source", "size").alias(ROW_KEYS[0]),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias(ROW_KEYS[1]))
    return _with_copies(saved(rows, "sizes"), weights, most, seed, group_rows).drop(*ROW_KEYS)


def mixture_digest(mixed: DataFrame) -> DataFrame:
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def mixed_documents(docs: DataFrame, weights=(1, 2, 3), most: float = 3.0, seed: int = 7, group_rows: int = GROUP_ROWS,
                    stored: bool = False) -> DataFrame:
    """``docs`` with every row repeated as often as the mixture takes it; rows taken 0 times go.

    Sources, NULL and empty texts count as in ``mix_sources``, and rows may share a doc_id or have none: each is
    a document of its own. ``stored``: see ``with_row_keys``. Texts move once, to meet their number of copies."""
    keyed = with_row_keys(docs, stored)
    rows = saved(keyed.select(F.col("doc_id").cast("long"), "source", _word_count(), *ROW_KEYS), "sizes")
    taken = _with_copies(rows, weights, most, seed, group_rows).where("copies > 0").select(*ROW_KEYS, F.col("copies").alias("_row_copies"))
    repeated = keyed.join(taken, list(ROW_KEYS)).withColumn("_row_copy", F.explode(F.sequence(F.lit(1), "_row_copies")))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
