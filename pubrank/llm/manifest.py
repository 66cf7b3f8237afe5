"""A Merkle manifest of a table: one digest for all rows, one per group, and a proof for every row.

The rows of a group are the leaves of a tree, ranked by key. Every node is labelled with the
interval of leaf ranks that it covers, so kinship is a question of numbers: a node's ancestor on a
level is the one whose interval contains its own, found by an equality join on the level's bucket
of ranks, and its siblings are what the parent's interval holds beside it. The digests of the
groups are the leaves of one more tree, whose top stands for the whole table.

A proof holds the digests beside a row's way to the top. It is made from the top down: each node
passes its own way on to its children, so no join is wider than one level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import saved

RUN = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as UTF-8 length, colon and text, a NULL as a dash."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest and more) with lo, the rank in the tree from 0, hi and size, the tree's leaves.

    The table is dealt by ranges and numbered part by part; a tree may span any number of parts."""
    order = ["tree", "key", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = saved(placed, "ranked-leaves").withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = saved(runs.select(F.col("part").alias("_part"), F.col("tree").alias("_tree"), F.sum("n").over(tree).alias("size"),
                             (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")), "runs")
    joined = placed.join(runs, (F.col("part") == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree")))
    lo = F.col("at") + F.col("shift")
    return joined.select(*leaves.columns, lo.alias("lo"), (lo + 1).alias("hi"), "size")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above ``leaves`` (tree, lo, hi, size, digest), level by level, each with its children."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves, 1
    while largest > width:
        width *= RUN
        groups = below.where(F.col("size") > width // RUN).groupBy("tree", F.floor(F.col("lo") / width).alias("bucket"), "size")
        nodes = groups.agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        nodes = nodes.select("tree", F.array_min("children.lo").alias("lo"), F.array_max("children.hi").alias("hi"), "size",
                             F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children")
        below = saved(nodes, "nodes")
        levels.append(below)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the node that covers each whole tree."""
    tops = None
    for nodes in (leaves, *levels):
        found = nodes.where("lo = 0 and hi = size").select("tree", "digest", (F.col("hi") - F.col("lo")).alias("n"))
        tops = found if tops is None else tops.union(found)
    return tops.select("tree", "digest")


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the columns of ``tops`` (tree, path and more), path being led on down to each leaf.

    A step of a path holds the joined digests before and after the node within its parent."""
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    tops = tops.withColumnRenamed("tree", "_tree")
    above = None
    for level in range(len(levels), -1, -1):
        nodes, width = levels[level - 1] if level else leaves, RUN**(level + 1)
        whole = nodes.where(F.col("size") <= RUN**level).join(tops, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        if above is not None:
            parents = above.select(F.col("tree").alias("_tree"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                                   F.col("children").alias("_children"), F.col("path").alias("_path"), *carried)
            same_bucket = (F.floor(F.col("lo") / width) == F.floor(F.col("_lo") / width)) & F.col("tree").eqNullSafe(F.col("_tree"))
            held = nodes.where(F.col("size") > RUN**level).join(
                parents, same_bucket & (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi")))
            before = F.filter("_children", lambda c: c.hi <= F.col("lo")).digest
            after = F.filter("_children", lambda c: c.lo >= F.col("hi")).digest
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            held = held.withColumn("path", F.concat(F.array(step), "_path"))
            whole = whole.unionByName(held.select(*whole.columns))
        above = whole
    return above


def row_proofs(docs: DataFrame, group: str = "lang", key: str = "doc_id", columns: tuple[str, ...] = COLUMNS,
               received: dict[str, Column] | None = None) -> DataFrame:
    """The manifest's view of every row of ``docs``, and whether a received copy of the row agrees with it.

    Rows are grouped by ``group`` and ranked by ``key``, NULL first; rows with equal keys are ranked by
    their digests, so the order of the input does not matter and repeated rows have a leaf each.
    ``received`` gives the values of a copy where they may differ from the row's own. Returns key,
    leaf, subroot (the group's digest), root (that of all rows), path (the digests beside the row's way to
    the root, one step a level), received_leaf and folded_root, what the copy leads to along that path. No
    rows give no rows.
    """
    received = received or {}
    leaves = docs.select(F.col(group).alias("tree"), F.col(key).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"),
                         row_digest([received.get(c, F.col(c)) for c in columns]).alias("received_leaf"))
    leaves = _ranked(saved(leaves, "leaves"))
    levels = _levels(leaves)
    groups = _tops(leaves, levels).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest")
    groups = _ranked(groups)
    upper = _levels(groups)
    root = _tops(groups, upper).select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    subroots = _with_paths(groups, upper, root).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    rows = _with_paths(leaves, levels, subroots)
    folded = F.aggregate("path", F.col("received_leaf"), lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))
    return rows.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "received_leaf",
                       folded.alias("folded_root"))


def proof_digest(proofs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``row_proofs`` with one digest in place of each path, and whether the copy leads to the root."""
    beside = F.array_join(F.transform("path", lambda s: F.concat(s.before, s.after)), "")
    return proofs.select(key, "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
