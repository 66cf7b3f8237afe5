"""Resharding with the fewest bytes moved.

Every shard is a set of blocks. From the bytes that each old shard holds and the bytes that
each new shard may take, a minimum-cost flow says how many bytes go from where to where;
whole blocks are then picked to match it, and the shards that win or lose one are rewritten.
The plan is made from one row per block, whatever the number of documents.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import work_dir

BLOCKS = 512
SLOT_ROWS = 50_000
DOCUMENT_OVERHEAD = 8


def cheapest_flow(supply: list[int], capacity: list[int], cost) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard i to each new shard j, at the least total of
    bytes * cost(i, j). The capacities must hold the supply. Augments along shortest paths."""
    left, room, flow = list(supply), list(capacity), defaultdict(int)
    while any(left):
        # Cheapest way from any shard with bytes left to each node, where ways may undo earlier flow.
        old = {i: 0 if left[i] else None for i in range(len(left))}
        new, came_old, came_new, changed = {}, {}, {}, True
        while changed:
            changed = False
            for i, spent in old.items():
                if spent is None:
                    continue
                for j in range(len(room)):
                    if j not in new or spent + cost(i, j) < new[j]:
                        new[j], came_new[j], changed = spent + cost(i, j), i, True
            for (i, j), sent in flow.items():
                if sent and j in new and (old[i] is None or new[j] - cost(i, j) < old[i]):
                    old[i], came_old[i], changed = new[j] - cost(i, j), j, True
        end = min((j for j in range(len(room)) if room[j]), key=lambda j: (new[j], j))
        path, j, amount = [], end, room[end]
        while True:
            i = came_new[j]
            path.append((i, j, 1))
            if i not in came_old:
                amount = min(amount, left[i])
                break
            j = came_old[i]
            path.append((i, j, -1))
            amount = min(amount, flow[i, j])
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def place_blocks(blocks: dict[tuple[int, int], int], capacity: list[int], cost) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, number) -> bytes, following the cheapest flow.

    Blocks are whole, so a flow is met as nearly as they allow: the largest block goes where
    most is still to be sent. Then blocks change place while that brings the fullest and
    the emptiest shard closer to their capacities."""
    shards = len(capacity)
    supply = [0] * max([shards, *(i + 1 for i, _ in blocks)])
    for (i, _), size in blocks.items():
        supply[i] += size
    due = defaultdict(dict)
    for (i, j), amount in cheapest_flow(supply, capacity, cost).items():
        due[i][j] = amount
    place, over = {}, [-c for c in capacity]
    for (i, b), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        wanted = due[i] or {min(range(shards), key=lambda j: (cost(i, j), over[j], j)): 0}
        j = max(wanted, key=lambda j: (wanted[j], -j))
        place[i, b] = j
        wanted[j] -= size
        due[i] = wanted
        over[j] += size
    held = defaultdict(set)
    for block, j in place.items():
        held[j].add(block)
    for _ in range(len(blocks)):
        most, least = max(range(shards), key=lambda j: (over[j], -j)), min(range(shards), key=lambda j: (over[j], j))
        gap = over[most] - over[least]
        fits = [b for b in held[most] if 0 < blocks[b] < gap]
        if not fits:
            break
        block = min(fits, key=lambda b: (abs(2 * blocks[b] - gap), b))
        held[most].remove(block)
        held[least].add(block)
        place[block] = least
        over[most] -= blocks[block]
        over[least] += blocks[block]
    return place


def stored_bytes(text: Column) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + DOCUMENT_OVERHEAD


def reshard(docs: DataFrame, old_shard: Column, shards: int = 24, cost=lambda i, j: int(i != j)) -> DataFrame:
    """``docs`` in ``shards`` shards of near equal bytes, with old_shard, shard and slot.

    ``old_shard`` (NULL: 0) tells where a row is now; ``cost(i, j)`` is the price of moving a byte
    from i to j. Slots number the rows of a shard from 0 without gaps. Shards that win or lose
    a block are written as Parquet files below one new folder and read back from there; the
    others stay as they are. NULL and empty texts count with their overhead; columns of
    ``docs`` named old_shard, shard or slot are replaced.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("old_shard", "shard", "slot")]
    key = F.xxhash64("doc_id", "text")
    rows = docs.withColumn("old_shard", F.coalesce(old_shard.cast("int"), F.lit(0))).select(*names, "old_shard")
    rows = rows.withColumn("_block", F.pmod(key, F.lit(BLOCKS)).cast("int"))
    sizes = rows.groupBy("old_shard", "_block").agg(F.sum(stored_bytes(F.col("text"))).alias("size"), F.count("*").alias("n")).collect()
    total, count = sum(r["size"] for r in sizes), sum(r["n"] for r in sizes)
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    place = place_blocks({(r["old_shard"], r["_block"]): r["size"] for r in sizes}, capacity, cost)
    touched = {s for (i, _), j in place.items() if i != j for s in (i, j)}

    plan = spark.createDataFrame([(i, b, j) for (i, b), j in place.items()], "old_shard int, _block int, shard int")
    placed = rows.join(F.broadcast(plan), ["old_shard", "_block"])
    # A shard is numbered in parts: each part counts its rows and starts where the ones before it end.
    parts = max(1, -(-count // SLOT_ROWS))
    placed = placed.withColumn("_part", F.pmod(F.shiftright(key, 16), F.lit(parts)).cast("int"))
    starts = placed.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "_part", (F.sum("n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("n")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "old_shard"))
    placed = placed.withColumn("_nth", within).join(F.broadcast(starts), ["shard", "_part"])
    placed = placed.select(*names, "old_shard", (F.col("_start") + F.col("_nth") - 1).alias("slot"), "shard")
    if not touched:
        return placed
    path = work_dir(spark, "corpus", f"shards-{uuid.uuid4().hex}")
    placed.where(F.col("shard").isin(*touched)).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(placed.schema).parquet(path).select(placed.columns)
    return written if touched.issuperset(range(shards)) else written.union(placed.where(~F.col("shard").isin(*touched)))


def shard_digest(resharded: DataFrame) -> DataFrame:
    return resharded.select("doc_id", stored_bytes(F.col("text")).alias("size"), F.crc32("text").alias("text_crc32"),
                            F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
