"""Exact search for the vectors with the highest inner products, in three phases.

The dimensions are cut into slices, and each slice ranks all vectors by its own part of the inner
product. First every task reports, per query, the vectors that head its slices' lists; the k-th
highest whole score among them is a score that the answer reaches for certain. Then this cutoff
goes to all tasks: a vector can only reach it if one of its m parts reaches an m-th of it, so every
list gives up just the entries from there on. Last, the scores of these few are completed
exactly, and those that reach the cutoff are ranked.

Vectors are held as blocks of some thousand rows. The blocks of queries are laid beside all other
blocks in portions of bounded size, and a task keeps no more than k results per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import saved

BLOCK_BYTES = 2_000_000
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
PORTION_BLOCKS = 32
SLICES = 2
# Squared length of scaled vectors from which scores may not fit a long.
LARGEST = 2**62
CUTOFFS = "array<struct<place:long,score:long>>"


def vectors_of(column: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The vectors that hold finite numbers only, by length: {length: (row numbers, matrix of doubles)}."""
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.drop_null()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    bad = np.zeros(len(rows) + 1, np.int64)
    ends = np.cumsum(lengths)
    np.add.at(bad, np.searchsorted(ends, np.flatnonzero(~np.isfinite(values)), "right"), 1)
    fine, found = bad[:-1] == 0, {}
    for length in np.unique(lengths[fine]).tolist():
        at = np.flatnonzero(fine & (lengths == length))
        found[length] = rows[at], values[(ends[at] - length)[:, None] + np.arange(length)]
    return found


def _blocks(vectors: DataFrame, id_column: str, vector_column: str, scale: float, most_rows: int) -> DataFrame:
    """Rows (dim, ids, cells) of up to ``most_rows`` vectors of one length, with components floor(scale * x) as doubles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, cells = (np.concatenate(x).tobytes() for x in zip(*held.pop(dim)))
            return pa.RecordBatch.from_pydict({"dim": [dim], "ids": [ids], "cells": [cells]})

        for batch in batches:
            ids = batch[0].to_numpy(zero_copy_only=False)
            for dim, (rows, cells) in vectors_of(batch[1]).items():
                cells = np.floor(cells * scale)
                small = (cells * cells).sum(1) < LARGEST
                rows, cells = rows[small], cells[small]
                most = max(1, min(most_rows, BLOCK_BYTES // (8 * max(1, dim))))
                for i in range(0, len(rows), most):
                    held.setdefault(dim, []).append((ids[rows[i:i + most]], cells[i:i + most]))
                    if sum(len(x) for x, _ in held[dim]) >= most:
                        yield block(dim)
        for dim in list(held):
            yield block(dim)

    named = vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), vector_column)
    return named.mapInArrow(pack, "dim long, ids binary, cells binary")


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which every sum of products of rows of ``a`` and ``b`` is exact."""
    most = np.sqrt((a * a).sum(1).max(initial=0)) * np.sqrt((b * b).sum(1).max(initial=0))
    return np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64


def _best(place: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each place, ties to the smaller id."""
    order = np.lexsort((ids, -score, place))
    place, ids, score = place[order], ids[order], score[order]
    keep = np.arange(len(place)) - np.searchsorted(place, place) < k
    return place[keep], ids[keep], score[keep]


def _scan(pairs: DataFrame, k: int, slices: int) -> DataFrame:
    """(block, place, query_id, vec_id, score): up to k vectors per query from each task.

    Queries without a cutoff get the best of those that head the slices' lists, the others the best of
    those that reach the cutoff."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, names = {}, {}
        for batch in batches:
            for row in batch.to_pylist():
                block, dim = row["block"], row["dim"]
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                cells, queries = np.frombuffer(row["cells"]).reshape(len(ids), dim), np.frombuffer(row["query_cells"]).reshape(len(own), dim)
                kind = _exact_type(queries, cells)
                cells, queries = cells.astype(kind), queries.astype(kind)
                edges = [dim * i // slices for i in range(slices + 1)]
                parts = [queries[:, i:j] @ cells[:, i:j].T for i, j in zip(edges, edges[1:])]
                if row["cutoffs"] is None:
                    listed = np.zeros((len(own), len(ids)), bool)
                    heads = min(k + 1, len(ids))  # one more, as the query may head its own list
                    for part in parts:
                        np.put_along_axis(listed, np.argpartition(part, len(ids) - heads, axis=1)[:, -heads:], True, axis=1)
                else:
                    cutoff = np.full(len(own), -LARGEST)
                    cutoff[[c["place"] for c in row["cutoffs"]]] = [c["score"] for c in row["cutoffs"]]
                    share = -(-cutoff // slices)
                    listed = np.logical_or.reduce([part >= share.astype(kind)[:, None] for part in parts])
                place, column = np.nonzero(listed)
                score = sum(part[place, column] for part in parts).astype(np.int64)
                fits = ids[column] != own[place]
                if row["cutoffs"] is not None:
                    fits &= score >= cutoff[place]
                found = place[fits], ids[column[fits]], score[fits]
                if block in best:
                    found = tuple(map(np.concatenate, zip(best[block], found)))
                best[block], names[block] = _best(*found, k), own
        for block, (place, ids, score) in best.items():
            yield pa.RecordBatch.from_pydict({"block": np.full(len(place), block), "place": place, "query_id": names[block][place],
                                              "vec_id": ids, "score": score})

    return pairs.mapInArrow(scan, "block long, place long, query_id long, vec_id long, score long")


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, slices: int = SLICES,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row of ``queries``, all if there are fewer.

    Components count as floor(scale * x), so scores are whole numbers and exact. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and rows with the query's own id are left
    out. Vectors are compared with those of their own length. No part take rows without an id or vector,
    vectors that hold NULL or a number that is not finite, and vectors whose scaled length is over 2^31,
    whose scores a long may not hold. Repeated queries are answered each.
    """
    spark = vectors.sparkSession
    asked = saved(queries.select(id_column, vector_column), "queries")
    asked = asked.repartition(max(1, -(-asked.count() // QUERY_ROWS)))
    asked = _blocks(asked, id_column, vector_column, scale, QUERY_ROWS).withColumn("block", F.monotonically_increasing_id())
    asked = saved(asked.select("block", "dim", F.col("ids").alias("query_ids"), F.col("cells").alias("query_cells")), "query-blocks")
    numbers = sorted(r["block"] for r in asked.select("block").collect())  # one for up to QUERY_ROWS queries
    blocks = _blocks(vectors, id_column, vector_column, scale, BLOCK_ROWS)

    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for i in range(0, len(numbers), PORTION_BLOCKS):
        portion = asked.where(F.col("block").isin(numbers[i:i + PORTION_BLOCKS]))
        heads = _scan(blocks.join(F.broadcast(portion.withColumn("cutoffs", F.lit(None).cast(CUTOFFS))), "dim"), k, slices)
        cutoffs = _ranked(heads).where(F.col("rank") == k).groupBy("block").agg(
            F.collect_list(F.struct("place", "score")).alias("cutoffs"))
        cut = saved(portion.join(cutoffs, "block", "left").withColumn("cutoffs", F.coalesce("cutoffs", F.array().cast(CUTOFFS))), "cutoffs")
        found = _ranked(_scan(blocks.join(F.broadcast(cut), "dim"), k, slices)).where(F.col("rank") <= k)
        results = results.union(saved(found.select("query_id", "rank", "vec_id", "score"), "neighbours"))
    return results
