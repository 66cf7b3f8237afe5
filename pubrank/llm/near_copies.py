"""Near-copies of documents by SimHash fingerprints, compared exactly tile by tile.

Equal fingerprints are one row from the start. The distinct ones are laid into tiles by
the number of set bits in each quarter of the fingerprint. Two fingerprints that differ
in r bits differ by at most r in these four counts together, so only tiles within that
distance meet; their members are compared by exclusive-or and bit counts in numpy. Each
comparison returns a spanning forest of the links found, not the links themselves, so a
group of near-copies costs as many rows as it has members.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components, smallest_reachable
from .words import ROW_KEYS, saved, texts_of, with_row_keys, without_rows

SEED = 42
LANES = np.uint64(0x0101010101010101)
TILE_ROWS = 4096
FLUSH_HASHES = 500_000


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text the 64 bits that are set in over half of its hashes; ``counts`` are hashes per text."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    starts = np.cumsum(n) - n
    # Eight bits are counted at once, one in each byte, so a block may hold 255 hashes.
    blocks = -(-n // 255)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    edges = np.repeat(starts, blocks) + 255 * within
    for i in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(i)) & LANES, edges)
        totals = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out[full] |= (2 * totals[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + i)
    return out


def fingerprints(texts: list[bytes], shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included; A-Z count as a-z.

    A text with fewer words is one shingle; a text without words has fingerprint zero."""
    out, hashes, counts, held = [], [], [], 0
    for text in texts:
        words = text.lower().split()
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            n = len(words) - shingle_words + 1
        else:
            shingles, n = [b" ".join(words)], min(1, len(words))
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n))
        counts.append(n)
        held += n
        if held > FLUSH_HASHES:
            out.append(_majority_bits(np.concatenate(hashes), np.array(counts)))
            hashes, counts, held = [], [], 0
    if counts:
        out.append(_majority_bits(np.concatenate(hashes), np.array(counts)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs from a and b that differ in at most ``radius`` bits."""
    nodes = np.concatenate([a, b])
    joined = np.zeros(len(nodes), np.int64) + np.arange(len(nodes))
    step = max(1, 1_000_000 // len(b))
    for i in range(0, len(a), step):
        x, y = np.nonzero(np.bitwise_count(a[i:i + step, None] ^ b[None, :]) <= radius)
        if len(x):
            own = np.arange(len(nodes))
            joined = smallest_reachable(len(nodes), np.concatenate([own, x + i]), np.concatenate([joined, y + len(a)]))
    far = np.flatnonzero(nodes != nodes[joined])
    return nodes[far], nodes[joined[far]]


def near_copy_links(prints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (distinct longs, column ``fp``) within ``radius`` bits."""
    quarters = [F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    base = 17 + 2 * radius
    cell = sum((q.cast("long") * base**i for i, q in enumerate(quarters)), F.lit(0))
    prints = prints.select("fp", cell.alias("cell"))
    # At most 17^4 cells exist, whatever the input.
    counts = prints.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = (prints.join(F.broadcast(counts), "cell")
             .groupBy("cell", F.pmod(F.xxhash64("fp"), "tiles").alias("tile"))
             .agg(F.collect_list("fp").alias("fps")))
    tiles = saved(tiles, "tiles")
    # Each pair of cells once: of the steps to a neighbour and back, the positive one.
    steps = [sum(d * base**i for i, d in enumerate(ds))
             for ds in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, ds)) <= radius]
    near = tiles.select(F.col("tile").alias("tile_a"), F.col("fps").alias("fps_a"), F.col("cell").alias("cell_a"),
                        F.explode(F.array(*[F.lit(s) for s in steps if s >= 0])).alias("step"))
    near = near.withColumn("cell", F.col("cell_a") + F.col("step"))
    pairs = near.join(tiles, "cell").where("step > 0 or tile_a <= tile").select("fps_a", "fps")

    def compare(batches):
        for batch in batches:
            found = [_links(np.asarray(x, np.int64).view(np.uint64), np.asarray(y, np.int64).view(np.uint64), radius)
                     for x, y in zip(_rows(batch["fps_a"]), _rows(batch["fps"]))]
            if found:
                a, b = (np.concatenate(c).view(np.int64) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    values, edges = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [values[i:j] for i, j in zip(edges, edges[1:])]


def _fingerprinted(docs: DataFrame, keys: list[str], shingle_words: int) -> DataFrame:
    """The columns ``keys`` as longs, and fp, the fingerprint of the text as a signed long."""
    def mark(batches):
        for batch in batches:
            fps = fingerprints(texts_of(batch["text"]), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*[batch[k] for k in keys], pa.array(fps)], [*keys, "fp"])

    return saved(docs.select(*[F.col(k).cast("long") for k in keys], "text").mapInArrow(
        mark, ", ".join(f"{k} long" for k in (*keys, "fp"))), "fingerprints")


def _with_components(classes: DataFrame, radius: int) -> DataFrame:
    """fp, first and component, a name for all fingerprints that link, of one row per fingerprint."""
    nodes = connected_components(near_copy_links(classes.select("fp"), radius))
    return classes.join(nodes, classes.fp == nodes.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``radius`` or fewer differing bits.

    Returns one row per row of ``docs``: doc_id, fp (the fingerprint as a signed long) and
    component_id, the smallest doc_id reachable over links, itself included. NULL and blank
    texts have fingerprint zero and link like any other; rows that share a doc_id keep a row
    each; component_id is NULL only where no row of the group has a doc_id.
    """
    marked = _fingerprinted(docs, ["doc_id"], shingle_words)
    named = _with_components(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), radius)
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.select("fp", "component").join(firsts, "component").select("fp", "component_id")
    return marked.join(ids, "fp").select("doc_id", "fp", "component_id")


def near_copy_digest(groups: DataFrame) -> DataFrame:
    """doc_id, the fingerprint as 16 hexadecimal digits, and component_id."""
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3, stored: bool = False) -> DataFrame:
    """``docs`` with one row of each group of near-copies: the one with the smallest doc_id.

    Rows without a doc_id come last. Groups are told apart by their texts alone, so different texts
    stay even if they share a doc_id or have none. ``stored``: see ``with_row_keys``."""
    keyed = with_row_keys(docs, stored)
    marked = _fingerprinted(keyed, ["doc_id", *ROW_KEYS], shingle_words)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEYS)
    named = _with_components(marked.groupBy("fp").agg(F.min(order).alias("first")), radius)
    kept = named.groupBy("component").agg(F.min("first").alias("kept"))
    kept = saved(named.select("fp", "component").join(kept, "component").select("fp", *[F.col(f"kept.{k}").alias(f"_kept{k}") for k in ROW_KEYS]), "kept")
    same = [F.col(k) == F.col(f"_kept{k}") for k in ROW_KEYS]
    return without_rows(keyed, marked.join(kept, "fp").where(~(same[0] & same[1])))
