"""Removal of passages that repeat across documents.

Seed and extend: every window of ``length`` words is represented by its winnowed
anchor, the smallest hash among the short word runs inside it. Equal windows share
their anchor, so documents are first joined on anchors alone; only windows whose anchor
occurs in two documents are extended to both sides up to the full length and joined
again on all their words. Covered windows that follow each other make up the maximal
repeats.

Both joins run between buckets of documents and ranges of hashes, not between pairs of
documents: a passage that stands in a million documents is sent once per bucket, and a
range answers each bucket with the hashes it has to know about.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hash_runs, hash_words, text_bytes, texts_of

BUCKET_BYTES = 12_000_000
NO_ID = np.iinfo(np.int64).max


class _Bucket:
    """Documents of one bucket by ascending id, with the word hashes of all of them in one array."""

    def __init__(self, table: pa.Table, length: int):
        ids = table["doc_id"].fill_null(NO_ID).to_numpy().astype(np.int64)
        order = np.argsort(ids, kind="stable")
        self.null = table["doc_id"].is_null().to_numpy(zero_copy_only=False)[order]
        self.ids = ids[order]
        texts = texts_of(table["text"])
        self.texts = [texts[i] for i in order]
        parts = [hash_words(t.split()) for t in self.texts]
        self.counts = np.array([len(p) for p in parts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        # Document of each word, and where a window of ``length`` words of one document starts.
        self.doc = np.repeat(np.arange(len(parts), dtype=np.int32), self.counts)
        n = max(0, len(self.hashes) - length + 1)
        self.window = np.flatnonzero(self.doc[:n] == self.doc[length - 1:]) if n else np.zeros(0, np.int64)

    def anchors(self, length: int, seed_words: int) -> np.ndarray:
        """Anchor of every window: its smallest hash of ``seed_words`` consecutive words."""
        runs = hash_runs(self.hashes, seed_words)
        n = max(0, len(self.hashes) - length + 1)
        least = runs[:n].copy()
        for j in range(1, length - seed_words + 1):
            np.minimum(least, runs[j:j + n], out=least)
        return least[self.window]


def _first_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the first and the last document of each; ``docs`` ascends."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[start], docs[start], docs[np.append(start[1:], len(keys)) - 1] if len(keys) else docs[:0]


def _by_range(bucket: int, ranges: int, keys: np.ndarray, *columns: np.ndarray) -> dict[str, list]:
    """Rows (bucket, range, packed columns) of ascending keys, cut into equal ranges of hashes."""
    # Only ranges that hold a key are visited, so the cost does not grow with their number.
    part = keys // np.uint64(2**64 // ranges + 1) if ranges > 1 else np.zeros(len(keys), np.uint64)
    edges = np.flatnonzero(np.diff(part)) + 1
    edges = [0, *edges.tolist(), len(keys)] if len(keys) else [0]
    spans = [(int(part[a]), a, b) for a, b in zip(edges, edges[1:])]
    rows = {"bucket": [bucket] * len(spans), "part": [i for i, _, _ in spans]}
    for name, column in zip(("keys", "firsts"), (keys, *columns)):
        rows[name] = [column[a:b].tobytes() for _, a, b in spans]
    return rows


def _unpack(column: pa.ChunkedArray, kind=np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(b, kind) for b in column.to_pylist()]


def _known(values: np.ndarray, told: pa.Table) -> np.ndarray:
    """Which values are among the keys that the ranges sent back to this bucket."""
    keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *_unpack(told["keys"])]))
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def remove_repeats(docs: DataFrame, length: int = 13, seed_words: int = 5, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Drop every word that a window of ``length`` words covers whose words also start in a
    document with a smaller ``doc_id``.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one blank) and
    repeats (array of (start, end) word positions, the maximal repeats). Windows are judged
    on the input. A NULL text has no words; rows with the same doc_id never remove each
    other's words; a row without a doc_id counts as later than all others.
    """
    if not 0 < seed_words <= length:
        raise ValueError("seed_words must lie between 1 and length")
    buckets = max(1, -(-text_bytes(docs) // bucket_bytes))
    rows = docs.select("doc_id", "text",
                       F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(buckets)).cast("int").alias("bucket"))

    def seeds(table: pa.Table) -> pa.Table:
        b = _Bucket(table, length)
        keys, first, last = _first_documents(b.anchors(length, seed_words), b.doc[b.window])
        # An anchor that two documents of this bucket share is sent twice, so its range knows.
        keys = np.repeat(keys, 1 + (first != last))
        return pa.table(_by_range(table["bucket"][0].as_py(), buckets, keys), schema=packed)

    def shared(table: pa.Table) -> pa.Table:
        sent = _unpack(table["keys"])
        keys = np.sort(np.concatenate(sent))
        keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
        back = [np.intersect1d(s, keys) for s in sent]
        return pa.table({"bucket": table["bucket"], "keys": [k.tobytes() for k in back]}, schema=told)

    def extend(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return packed_first.empty_table()
        b = _Bucket(table, length)
        seeded = _known(b.anchors(length, seed_words), known)
        keys, first, _ = _first_documents(hash_runs(b.hashes, length)[b.window][seeded], b.doc[b.window][seeded])
        return pa.table(_by_range(table["bucket"][0].as_py(), buckets, keys, b.ids[first]), schema=packed_first)

    def earlier(table: pa.Table) -> pa.Table:
        keys, firsts = _unpack(table["keys"]), _unpack(table["firsts"], np.int64)
        all_keys, all_firsts = np.concatenate(keys), np.concatenate(firsts)
        order = np.lexsort((all_firsts, all_keys))
        distinct, at = np.unique(all_keys[order], return_index=True)
        least = all_firsts[order][at]
        back = [k[least[np.searchsorted(distinct, k)] < f] for k, f in zip(keys, firsts)]
        return pa.table({"bucket": table["bucket"], "keys": [k.tobytes() for k in back]}, schema=told)

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        b = _Bucket(table, length)
        keys, docs_of = hash_runs(b.hashes, length)[b.window], b.doc[b.window]
        distinct, first, _ = _first_documents(keys, docs_of)
        here = b.ids[first][np.searchsorted(distinct, keys)] < b.ids[docs_of]
        start = b.window[here | _known(keys, known)]
        depth = np.zeros(len(b.hashes) + 1, np.int32)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + length, -1)
        covered = np.cumsum(depth[:-1]) > 0
        kept, repeats = [], []
        for i, text in enumerate(b.texts):
            gone = covered[b.starts[i]:b.starts[i + 1]]
            words = text.split()
            if gone.any():
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                repeats.append([{"start": s, "end": e} for s, e in edge.reshape(-1, 2).tolist()])
                words = compress(words, (~gone).tolist())
            else:
                repeats.append([])
            kept.append(b" ".join(words))
        removed = np.add.reduceat(np.append(covered, False).astype(np.int64), b.starts[:-1]) * (b.counts > 0)
        return pa.table({"doc_id": pa.array(b.ids, mask=b.null), "n_words": b.counts, "n_removed": removed,
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string()), "repeats": repeats}, schema=result)

    packed = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary())])
    packed_first = packed.append(pa.field("firsts", pa.binary()))
    told = pa.schema([("bucket", pa.int32()), ("keys", pa.binary())])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string()), ("repeats", pa.list_(span))])

    by_bucket = rows.groupBy("bucket")
    anchors = by_bucket.applyInArrow(seeds, "bucket int, part int, keys binary")
    candidates = anchors.groupBy("part").applyInArrow(shared, "bucket int, keys binary")
    windows = by_bucket.cogroup(candidates.groupBy("bucket")).applyInArrow(
        extend, "bucket int, part int, keys binary, firsts binary")
    found = windows.groupBy("part").applyInArrow(earlier, "bucket int, keys binary")
    return by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string, "
                "repeats array<struct<start: long, end: long>>")


def removal_digest(cleaned: DataFrame) -> DataFrame:
    """One row per document with the digest of its kept words instead of the words."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")
