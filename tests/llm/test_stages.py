"""Steps that keep, repeat and move whole documents: no row is lost, whatever the ids. All rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubrank.llm.decontamination import without_benchmark
from pubrank.llm.mixing import mix_sources, mixed_documents
from pubrank.llm.near_copies import keep_one_per_group
from pubrank.llm.resharding import reshard
from pubrank.llm.words import release_saved, saved

# Column names that the operators use for themselves must pass through untouched.
SCHEMA = "doc_id long, text string, source string, size int, copies int, shard_no int, fp string"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 50 == 0 else i // 2, words(i % 280, 10 + i % 90) if i % 40 else None, f"s{i % 5}", 1, 2, 3, "x") for i in range(600)]
    return saved(spark.createDataFrame(rows, SCHEMA).repartition(4), "test-docs")


@pytest.mark.parametrize("stored", [True, False])
def test_one_row_of_each_group_stays(docs, stored):
    kept = keep_one_per_group(docs, radius=0, stored=stored).collect()
    assert Counter(r.text for r in kept) == Counter({t: 1 for t in {r.text for r in docs.collect()}})
    assert kept[0].asDict().keys() == set(docs.columns)


@pytest.mark.parametrize("stored", [True, False])
def test_rows_with_benchmark_items_go(spark, docs, stored):
    item = words(3, 60)
    leaks = spark.createDataFrame([(None, f"before {item} after", "s1", 1, 2, 3, "x"), (5, item, "s1", 1, 2, 3, "x")], SCHEMA)
    table = saved(docs.where("not contains(text, 'w3757') or text is null").union(leaks), "test-leaks")
    benchmark = spark.createDataFrame([("b", item)], "item_id string, text string")
    left = Counter(r.text for r in without_benchmark(table, benchmark, stored=stored).collect())
    assert not [t for t in left if t and item in t] and sum(left.values()) >= table.count() - 4


@pytest.mark.parametrize("stored", [True, False])
def test_mixture_repeats_whole_rows(docs, stored):
    mixed = mixed_documents(docs, stored=stored, group_rows=50)
    copies = Counter(tuple(r) for r in mixed.collect())
    rows = Counter(tuple(r) for r in docs.collect())
    assert copies.keys() <= rows.keys() and all(n <= 3 * rows[r] for r, n in copies.items())
    targets = {r.source: r.target for r in mix_sources(docs).select("source", "target").distinct().collect()}
    taken = Counter()
    for (_, text, source, *_), n in copies.items():
        taken[source] += n * len((text or "").split())
    assert all(abs(taken[s] - t) < 50 for s, t in targets.items())


@pytest.mark.parametrize("before, after", [(4, 2), (48, 24), (2, 5), (1, 1)])
def test_resharding_keeps_every_row(docs, before, after):
    moved = reshard(docs, F.pmod(F.hash("text"), F.lit(before)), after).collect()
    assert Counter(r.text for r in moved) == Counter(r.text for r in docs.collect())
    shards = Counter(r.shard for r in moved)
    assert set(shards) == set(range(after))
    assert {(r.shard, r.slot) for r in moved} == {(s, i) for s, n in shards.items() for i in range(n)}


def test_released_tables_are_gone_but_for_the_one_in_use(spark):
    kept, gone = saved(spark.range(5), "kept"), saved(spark.range(5), "gone")
    path = gone.inputFiles()[0].removeprefix("file://")
    release_saved(kept)
    assert kept.count() == 5
    with pytest.raises(FileNotFoundError):
        open(path).close()
