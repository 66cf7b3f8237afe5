"""Words and word hashes of whole texts, as numpy arrays inside Spark tasks.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage return),
which is what ``bytes.split`` returns. Texts are read as UTF-8 bytes; a NULL text has
no words.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
WORD_PATTERN = r"[^ \t-\r]+"
# A row's file and place in it, as two longs.
ROW_KEYS = ("_row_file", "_row_number")
# Rows of row keys that are sent to every task; with more, the documents are shuffled.
BROADCAST_KEYS = 1_000_000

_saved: list[str] = []


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= MIX
        out += hashes[j:j + n]
    out ^= out >> np.uint64(32)
    out *= MIX
    out ^= out >> np.uint64(29)
    return out


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(F.col(column)))).first()[0] or 0


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared work folder and read it back.

    Later steps then start from the files: a lost executor costs them no recomputation."""
    path = work_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _saved.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_saved(docs: DataFrame) -> None:
    """Delete the tables that ``saved`` wrote in this process, but for those that ``docs`` reads.

    For the start of a step that needs nothing else of the ones before it."""
    spark, files = docs.sparkSession, docs.inputFiles()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in list(_saved):
        if not any(f"/{path.rsplit('/', 1)[1]}/" in file for file in files):
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            _saved.remove(path)


def with_row_keys(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` with the columns ``ROW_KEYS``, which differ for all rows, whatever their doc_id.

    They name the row's place in its file. ``stored`` says that ``docs`` is a Parquet table as read, with no
    steps after it; anything else is written first."""
    if not stored:
        docs = saved(docs, "keyed")
    return docs.select("*", F.xxhash64("_metadata.file_path").alias(ROW_KEYS[0]), F.col("_metadata.row_index").alias(ROW_KEYS[1]))


def without_rows(keyed: DataFrame, gone: DataFrame) -> DataFrame:
    """``keyed`` (with row keys) without the rows whose keys ``gone`` lists, and without the keys.

    Up to ``BROADCAST_KEYS`` keys go to the documents, so no text moves; more are joined by a shuffle."""
    gone = saved(gone.select(*ROW_KEYS).distinct(), "gone")
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_KEYS else gone
    return keyed.join(gone, list(ROW_KEYS), "left_anti").drop(*ROW_KEYS)
