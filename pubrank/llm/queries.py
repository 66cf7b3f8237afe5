"""The corpus operators as jobs of (spark, data_dir) over the whole ``documents`` table.

``data_dir`` holds Parquet tables: documents (doc_id, text, lang, source, n_chars), labels
(doc_id, toxic), benchmark (item_id, text) and embeddings (vec_id, embedding). Each job returns one
row per document or vector, or one per match, with digests in place of texts.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import decontamination, manifest, mixing, near_copies, quality, repeats, resharding, secrets, tokens, toxicity, vector_search, whitening

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: known formats and random strings."""
    return secrets.secret_digest(secrets.find_secrets(_table(spark, data_dir, "documents")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 13 or more words that stand in an earlier one."""
    return repeats.removal_digest(repeats.remove_repeats(_table(spark, data_dir, "documents"), length=13))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    return quality.quality_verdicts(quality.quality_ledger(_table(spark, data_dir, "documents")))


def token_output(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, read back: where each document starts, its length and checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    manifest = tokens.write_token_files(_table(spark, data_dir, "documents"), path, tokens.token_folder(spark))
    return tokens.read_token_files(spark, manifest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; every fifth label is held out."""
    return toxicity.toxicity_digest(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_shard(shards: int = SHARDS):
    """Where a document lies before resharding: each source's documents are in one shard."""
    return F.pmod(F.crc32("source"), F.lit(shards))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near equal bytes, moved from one shard per source."""
    return resharding.shard_digest(resharding.reshard(_table(spark, data_dir, "documents"), source_shard(), SHARDS))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the place and the similarity."""
    return decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    return near_copies.near_copy_digest(near_copies.near_copy_groups(_table(spark, data_dir, "documents"), shingle_words=3, radius=3))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mixture_digest(mixing.mix_sources(_table(spark, data_dir, "documents")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.whitened_vectors(_table(spark, data_dir, "embeddings"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, tried on copies of which a third lost their capitals."""
    docs = _table(spark, data_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, small).otherwise(F.col("text"))
    return manifest.proof_digest(manifest.row_proofs(docs, received={"text": copied}))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
