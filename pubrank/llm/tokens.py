"""Token files for training: the ids of many documents in one array, with packed boundaries.

A file holds the documents of one range of doc_id: a header, the document ids and the document ends
as Elias-Fano sequences, and the token ids as unsigned 16- or 32-bit integers. An Elias-Fano
sequence of n ascending numbers below u takes about 2 + log2(u / n) bits each and still gives any
one of them at once: its low bits lie in a plain array, its high bits are the positions of the ones
in a bit string, found by select over samples of every 512th one.
"""

from __future__ import annotations

import io
import re
import struct
import unicodedata
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import work_dir
from .words import saved, text_bytes, texts_of

MAGIC = b"TOKENS01"
HEADER = struct.Struct("<8sQQQBx6x")
SEQUENCE = struct.Struct("<QQB7x")
SAMPLE = 512
FILE_BYTES = 16_000_000
CACHED_WORDS = 500_000

LETTERS_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
# Capitals whose lower case depends on the letters around them, or has several characters.
UNLIKE_LOWER = re.compile("[\u03a3\u0130]")
# Byte-level vocabularies spell bytes without a printable Latin-1 character as letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass
class EliasFano:
    """``count`` ascending numbers from 0 to ``top``."""

    count: int
    top: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @staticmethod
    def pack(values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(ones[-1]) + 1) if n else 0, np.uint8)
        high[ones] = 1
        return EliasFano(n, top, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                         np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th number, from one sample and the bits after it."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        left += int(np.bitwise_count(self.high[byte] & np.uint8((1 << at % 8) - 1)))
        step = 128
        while (ones := int(np.bitwise_count(self.high[byte:byte + step]).sum())) <= left:
            left, byte = left - ones, byte + step
        bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + step], bitorder="little"))
        return self._join(byte * 8 + int(bits[left]) - i, i)

    def _join(self, high: int, i: int) -> int:
        a = i * self.width
        chunk = int.from_bytes(self.low[a // 8:(a + self.width + 7) // 8].tobytes(), "little")
        return high << self.width | (chunk >> a % 8) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64)
        high = (ones - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.width)
        bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        return high | (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def write(self, out: io.BufferedIOBase) -> None:
        out.write(SEQUENCE.pack(self.count, self.top, self.width))
        for part in (self.low, self.high, self.samples.view(np.uint8)):
            out.write(struct.pack("<Q", part.nbytes))
            out.write(part.tobytes())

    @staticmethod
    def read(data: memoryview, at: int) -> tuple[EliasFano, int]:
        count, top, width = SEQUENCE.unpack_from(data, at)
        at, parts = at + SEQUENCE.size, []
        for _ in range(3):
            (size,) = struct.unpack_from("<Q", data, at)
            parts.append(np.frombuffer(data[at + 8:at + 8 + size], np.uint8))
            at += 8 + size
        return EliasFano(count, top, width, parts[0], parts[1], np.frombuffer(parts[2].tobytes(), "<u4")), at


class TokenFile:
    """A token file in memory; ``document(i)`` returns the ids of its i-th document."""

    def __init__(self, data: bytes | memoryview):
        data = memoryview(data)
        magic, self.documents, self.tokens, self.first_null, size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids, at = EliasFano.read(data, HEADER.size)
        self.ends, at = EliasFano.read(data, at)
        self.ids = np.frombuffer(data[at:at + self.tokens * size], f"<u{size}")

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


def token_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, nulls: int = 0) -> bytes:
    """Bytes of a file of documents by ascending, not negative id; the last ``nulls`` have none."""
    size = 2 if not len(ids) or int(ids.max()) < 2**16 else 4
    out = io.BytesIO()
    out.write(HEADER.pack(MAGIC, len(lengths), len(ids), len(lengths) - nulls, size))
    EliasFano.pack(doc_ids[:len(lengths) - nulls]).write(out)
    EliasFano.pack(np.cumsum(lengths)).write(out)
    out.write(ids.astype(f"<u{size}").tobytes())
    return out.getvalue()


class _KnownWords(dict):
    """Packed ids by word; a word is encoded when it is first looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class WordEncoder:
    """Encodes whole texts with a tokenizer that splits at blanks and lowers case, word by word.

    Each different word is encoded once and remembered; the ids of a text are those of its
    words in a row."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_file(path), Tokenizer.from_file(path).model
        self.known = _KnownWords(self._encode)

    def _encode(self, word: bytes) -> bytes:
        # Most words are ASCII letters, perhaps with a mark at the end, which is a piece of its own.
        letters = word.rstrip(b".,;:!?")
        if letters.isalpha():
            if len(letters) < len(word):
                return self.known[letters] + self.known[word[len(letters):]]
            return _packed([t.id for t in self.pieces.tokenize(letters.lower().decode())])
        # Letters, then marks other than an apostrophe, are two pieces of the model. All else takes the whole way.
        parts = LETTERS_AND_MARKS.fullmatch(word.decode("utf-8", "replace"))
        if parts and parts[1].isalpha() and b"<|" not in word and not UNLIKE_LOWER.search(parts[1]):
            letters = parts[1].lower()
            if unicodedata.is_normalized("NFC", letters):
                stem = self.known.get(letters.encode()) if parts[2] else None
                return (stem or self._piece(letters)) + (self._piece(parts[2]) if parts[2] else b"")
        return _packed(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        return _packed([t.id for t in self.pieces.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))])

    def encode(self, text: bytes) -> np.ndarray:
        # Case may only be lowered here where no special token is spelled out.
        words = (text if b"<|" in text else text.lower()).split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


_encoders: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it knows from task to task.

    Tasks must call this function: a closure that named ``_encoders`` would be sent with its own empty copy."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files by ascending doc_id.

    Returns the manifest, one row per file: path, documents, tokens and start, the number of
    tokens in the files before it. ``tokenizer`` is the path of a tokenizers JSON file that all
    executors can read. A task that runs again writes a new file, and only the files in the
    manifest count. NULL and empty texts have the end id alone; rows without a doc_id come last.
    """
    files = max(1, -(-text_bytes(docs) // file_bytes))
    spread = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, F.asc_nulls_last("doc_id"), spread)
    rows = rows.sortWithinPartitions(F.asc_nulls_last("doc_id"), spread)

    def write(batches):
        encoder = encoder_for(tokenizer)
        doc_ids, lengths, ids, nulls = [], [], [], 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            doc_ids.append(batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False))
            nulls += batch["doc_id"].null_count
            for text in texts_of(batch["text"]):
                found = encoder.encode(text)
                ids += [found.astype(np.uint16) if end_id < 2**16 and (not len(found) or found.max() < 2**16) else found, end]
                lengths.append(len(found) + 1)
        if lengths:
            part = TaskContext.get().partitionId()
            path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.ids"
            system, name = filesystems.FileSystem.from_uri(path)
            with system.open_output_stream(name) as out:
                out.write(token_file(np.concatenate(doc_ids), np.array(lengths), np.concatenate(ids), nulls))
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [len(lengths)], "tokens": [sum(lengths)]})

    manifest = saved(rows.mapInArrow(write, "part long, path string, documents long, tokens long"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (over 32-bit little-endian ids) of all documents in the files.

    Documents without an id have a NULL one, and empty texts the end id alone; an empty manifest gives no rows."""
    first = manifest.select("path").first()
    if first is None:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")

    def read(batches):
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"]):
                file = TokenFile(content.as_buffer())
                ends = file.ends.all().astype(np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                wide = memoryview(file.ids.astype("<u4")).cast("B")
                known = file.doc_ids.all().astype(np.int64).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(known + [None] * (file.documents - len(known)), pa.int64()),
                    pa.array(begins + start), pa.array(ends - begins),
                    pa.array([zlib.crc32(wide[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # Files that tasks left behind when they ran again are not in the manifest.
    name = F.substring_index("path", "/", -1).alias("name")
    stored = spark.read.format("binaryFile").load(first["path"].rsplit("/", 1)[0]).select(name, "content")
    return stored.join(manifest.select(name, "start"), "name").select("start", "content").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files below the shared work folder, as a URI that names its file system."""
    path = work_dir(spark, "corpus", f"tokens-{uuid.uuid4().hex}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target)
    uri = fs.makeQualified(target).toString()
    return f"file://{uri[5:]}" if re.match("file:/[^/]", uri) else uri
