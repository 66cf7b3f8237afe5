"""Finding benchmark items inside documents, with DataFrame functions only.

Documents are cut into windows as long as an item. A window and an item of that length are
compared when their SimHash fingerprints differ in at most ``radius`` bits: the fingerprint
is split into radius + 1 blocks, and two fingerprints within the radius agree in one block
at least, so an equality join on blocks misses none of them. What it finds is then judged
by the weighted similarity of the word shingles themselves.

Only windows that can reach the similarity are fingerprinted: one that does has a shingle in
common with its item, so windows are laid where a document's shingle is one of the
benchmark's, at the offset which that shingle has in the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import ROW_KEYS, saved, with_row_keys, without_rows

SHINGLE_WORDS = 5
INDEX_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; NULL has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(F.col(words), at + i) for i in range(SHINGLE_WORDS)])


def _shingles(words: str) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), lambda i: _shingle(words, i))


# Bit b is set if more than half of the shingle hashes have it.
FINGERPRINT = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(cast(
    2 * aggregate(shingles, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int)) > size(shingles) as bigint), b))"""

# Of all distinct shingles of both sides, each with its weight: the smaller over the larger number of occurrences.
# A shingle that the item does not have weighs as much as the item's own do on average.
SIMILARITY = """aggregate(array_distinct(concat(shingles, item_shingles)), named_struct('both', 0D, 'any', 0D), (s, h) ->
    named_struct(
        'both', s.both + coalesce(weights[h], mean_weight) * least(size(filter(shingles, x -> x = h)), size(filter(item_shingles, x -> x = h))),
        'any', s.any + coalesce(weights[h], mean_weight) * greatest(size(filter(shingles, x -> x = h)), size(filter(item_shingles, x -> x = h)))),
    s -> s.both / s.any)"""


def _fingerprint() -> Column:
    return F.coalesce(F.expr(FINGERPRINT), F.lit(0))


def _blocks(radius: int) -> Column:
    """The fingerprint's radius + 1 blocks as (number, value)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("no"), F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 15) -> DataFrame:
    """Pairs of a document and a benchmark item that one of its windows matches.

    Returns doc_id, item_id, start (first word of the best window), n_words, distance (bits)
    and similarity. Words are compared without case, punctuation and decoration. A shingle
    counts less the more item texts have it; a text listed under several ids is one. Items and documents with fewer than five words match
    nothing, nor do NULL texts; repeated rows give one match. The index of the benchmark is
    broadcast in portions of at most ``INDEX_ROWS`` shingles, each held against all documents.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS).distinct()
    items = saved(items.select("item_id", F.size("words").alias("n_words"), _shingles("words").alias("shingles")), "items")
    spots = items.select("item_id", "n_words", F.posexplode("shingles").alias("at", "shingle"))
    portions = max(1, -(-spots.count() // INDEX_ROWS))

    pages = docs.select("doc_id", plain_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    pages = pages.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("pos"))
    pages = pages.withColumn("shingle", _shingle("words", F.col("pos")))
    windows = None
    for portion in range(portions):
        index = spots.where(F.pmod("shingle", F.lit(portions)) == portion).select("n_words", "at", "shingle").distinct()
        begin = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.size("words") - F.col("n_words")))
        found = (pages.join(F.broadcast(index), "shingle")
                 .select("doc_id", "n_words", begin.alias("start"), F.slice("words", begin + 1, F.col("n_words")).alias("words")))
        windows = found if windows is None else windows.union(found)
    windows = saved(windows.distinct().select("doc_id", "n_words", "start", _shingles("words").alias("shingles")), "windows")
    windows = windows.withColumn("fp", _fingerprint()).withColumn("block", _blocks(radius))

    texts = items.select(F.xxhash64("shingles").alias("item_text"), F.explode("shingles").alias("shingle"))
    weights = texts.groupBy("shingle").agg((1 / F.count_distinct("item_text")).alias("weight"))
    weights = (spots.select("item_id", "shingle").distinct().join(weights, "shingle")
               .groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"), F.avg("weight").alias("mean_weight")))
    known = (items.withColumn("fp", _fingerprint()).join(weights, "item_id")
             .select("item_id", "n_words", F.col("shingles").alias("item_shingles"), "weights", "mean_weight", F.col("fp").alias("item_fp"),
                     _blocks(radius).alias("block")))
    near = windows.join(known, ["n_words", "block"])
    near = near.withColumn("distance", F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp")))).where(F.col("distance") <= radius)
    # A pair that agrees in several blocks is judged once, at the first of them.
    first = [F.shiftrightunsigned(F.col("fp").bitwiseXOR(F.col("item_fp")), a).bitwiseAND(F.lit((1 << (b - a)) - 1)) != 0
             for a, b in ((64 * i // (radius + 1), 64 * (i + 1) // (radius + 1)) for i in range(radius + 1))]
    once = F.lit(False)
    for i in range(radius + 1):
        before = F.lit(True)
        for different in first[:i]:
            before = before & different
        once = once | ((F.col("block.no") == i) & before)
    judged = near.where(once).withColumn("similarity", F.expr(SIMILARITY)).where(F.col("similarity") >= similarity)
    best = judged.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "similarity", (-F.col("distance")).alias("closeness"), (-F.col("start")).alias("early"), "n_words")).alias("m"))
    return best.select("doc_id", "item_id", (-F.col("m.early")).cast("long").alias("start"), F.col("m.n_words").cast("long").alias("n_words"),
                       (-F.col("m.closeness")).alias("distance"), F.col("m.similarity").alias("similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 15, stored: bool = False) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; each row is judged by itself, whatever its doc_id.

    ``stored``: see ``with_row_keys``."""
    keyed = with_row_keys(docs, stored)
    found = benchmark_matches(keyed.select(F.struct(*ROW_KEYS).alias("doc_id"), "text"), benchmark, similarity, radius)
    return without_rows(keyed, found.select("doc_id.*"))
