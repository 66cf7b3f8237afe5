"""From raw documents to training shards.

Five stages, each over everything the one before it kept: toxic documents go, one document
of each group of near-copies stays, documents that hold benchmark items go, sources are mixed to
their target weights by repeating or leaving out documents, and the result is laid into shards of
equal bytes. A stage takes (spark, docs, data_dir) and returns a DataFrame. Its docs are a stored table, so what
earlier stages kept for themselves is deleted when it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubrank.llm.decontamination import without_benchmark
from pubrank.llm.mixing import mixed_documents
from pubrank.llm.near_copies import keep_one_per_group
from pubrank.llm.queries import SHARDS, source_shard
from pubrank.llm.resharding import reshard
from pubrank.llm.toxicity import without_toxic
from pubrank.llm.words import release_saved, saved
from pubrank.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    release_saved(docs)
    return keep_one_per_group(docs, shingle_words=3, radius=3, stored=True)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    release_saved(docs)
    return without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")), stored=True)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    release_saved(docs)
    return mixed_documents(docs, stored=True)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    release_saved(docs)
    return reshard(docs, source_shard(), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of ``data_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
