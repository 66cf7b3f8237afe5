"""Delimited-text readers for exports that arrive as CSV files.

``read_records`` puts damaged files (byte-order mark, backslash escapes, blanks after commas, line
breaks inside quotes) into records, in parallel within a file; ``headed_records`` deals with
over-long ones in one of three ways, and ``scan_csv`` returns typed columns. ``scan_aliased`` detects the delimiter from the header line and
finds the id and label columns by any of their aliases, ignoring case.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from ..functions.values import to_integer, to_number

log = logging.getLogger("pubrank")

# One field: quoted, with doubled quotes, or bare. With escapes, blanks may come first and a backslash inside quotes.
_FIELD = r'(?s)(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)(?=,|\z)'
_ESCAPED_FIELD = r'(?s)(?<=^|,) *+("[^"\\]*+(?:(?:\\.|"")[^"\\]*+)*+"|[^,]*+)(?=,|\z)'
_ESCAPED = r'(?s)\\(.)|"(")'
NULL_TEXT = r"\N"
CANDIDATE_DELIMITERS = (",", ";", "\t", "|")


class MissingColumnError(KeyError):
    """A required column (under any of its aliases) is absent from the header."""


class OverlongRowError(ValueError):
    """An over-long row was found where the dialect treats it as fatal."""


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of file blocks, in order, put into records. ``place`` is "whole", "start" for a block's last record, which may
    go on in the next block, and "rest" for lines that go on with a record of an earlier block."""
    block, inside, records, held, out = None, 0, 0, [], []

    def put(place: str) -> None:
        if held:
            out.append((*block, place if records else "rest", block[1] == 0 and records == 1, "\n".join(held)))

    for batch in batches:
        files, starts = batch["file"].to_numpy(), batch["block"].to_numpy()
        edges = np.flatnonzero((starts[1:] != starts[:-1]) | (files[1:] != files[:-1])) + 1
        for first, end in zip([0, *edges], [*edges, len(batch)]):
            if first == end:
                continue
            if block != (files[first], starts[first]):
                put("start")
                block, inside, records, held = (files[first], starts[first]), int(batch["opened"].iat[first]), 0, []
            lines, quotes = batch["line"].iloc[first:end].tolist(), batch["quotes"].iloc[first:end].to_numpy()
            before = inside + np.cumsum(quotes) - quotes
            inside = int(before[-1] + quotes[-1]) % 2
            at = 0
            for start in np.flatnonzero(before % 2 == 0).tolist():
                held += lines[at:start]
                put("whole")
                held, at, records = [], start, records + 1
            held += lines[at:]
        yield pd.DataFrame(out, columns=["file", "block", "place", "is_first", "text"])
        out = []
    put("start")
    yield pd.DataFrame(out, columns=["file", "block", "place", "is_first", "text"])


def read_records(spark: SparkSession, path: str, escapes: bool = True) -> DataFrame:
    """(file, cells, is_first) per record of the CSV files at ``path``; empty lines are left out.

    A bare empty field is NULL, a quoted one is text; a doubled quote inside quotes is one. With ``escapes``, as
    databases write them, a backslash takes the next character as it is, a bare ``\\N`` is NULL too, and blanks
    before a field don't count. Files are read in blocks, as Spark splits them. Whether a block starts inside quotes
    follows from the number of quotes before it; knowing that, each block is put into records where it is read, and
    only records that reach over the end of a block are moved. So one large file is spread like many small ones."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    plain = F.regexp_replace("line", r"\\.", "") if escapes else F.col("line")
    lines = lines.withColumn("quotes", F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit(""))))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")).select(
        "file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("opened"))
    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "opened", "line", "quotes").mapInPandas(
        _whole_records, "file string, block long, place string, is_first boolean, text string")
    # The parts of a record that was cut: the last one begun before them, and all that goes on with it.
    upto = Window.partitionBy("file").orderBy("block", F.col("place") == "start").rowsBetween(Window.unboundedPreceding, 0)
    cut = pieces.where("place != 'whole'").withColumn("owner", F.last(F.when(F.col("place") == "start", F.col("block")), ignorenulls=True).over(upto))
    joined = cut.groupBy("file", "owner").agg(
        F.max("is_first").alias("is_first"), F.array_join(F.array_sort(F.collect_list(F.struct("block", "text"))).text, "\n").alias("text"))
    records = pieces.where("place = 'whole'").select("file", "is_first", "text").union(joined.select("file", "is_first", "text"))
    text = F.regexp_replace("text", r"\A\x{FEFF}|\r\z", "")
    records = records.withColumn("text", text).where("text != ''")

    def value(field):
        inner = F.substring(field, 2, F.length(field) - 2)
        text = F.regexp_replace(inner, _ESCAPED, "$1$2") if escapes else F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), text).when(~field.isin(*([NULL_TEXT] if escapes else []), ""), field)

    fields = F.regexp_extract_all("text", F.lit(_ESCAPED_FIELD if escapes else _FIELD), 1)
    return records.select("file", F.transform(fields, value).alias("cells"), "is_first")


def headed_records(spark: SparkSession, path: str, columns: Sequence[str], on_overlong: str = "warn",
                   escapes: bool = True) -> tuple[DataFrame, DataFrame, list[str]]:
    """(records that fit the header, over-long records, header) of the CSV files at ``path``; records have ``cells``.

    ``on_overlong``: "skip" sets over-long records aside, "warn" also logs their number, "fail"
    raises. Files whose headers differ or lack one of ``columns`` raise."""
    return split_by_header(read_records(spark, path, escapes), path, columns, on_overlong)


def split_by_header(records: DataFrame, path: str, columns: Sequence[str], on_overlong: str = "warn") -> tuple[DataFrame, DataFrame, list[str]]:
    """``headed_records`` of records that were read from ``path``; they are gone through more than once."""
    headers = [r["cells"] for r in records.where("is_first").select("cells").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise MissingColumnError(f"{path}: files with different headers")
    header = headers[0] if headers else list(columns)
    missing = [c for c in columns if c not in header]
    if missing:
        raise MissingColumnError(f"{path}: missing columns {missing}")
    rows = records.where("not is_first").select("cells")
    fits = F.size("cells") <= len(header)
    overlong = rows.where(~fits)
    if on_overlong != "skip":
        count = overlong.count()
        if count and on_overlong == "fail":
            raise OverlongRowError(f"{path}: {count} over-long records")
        if count:
            log.warning("%s: %d over-long records set aside", path, count)
    return rows.where(fits), overlong, header


def scan_csv(spark: SparkSession, path: str, schema: StructType, escapes: bool = False, on_overlong: str = "warn") -> DataFrame:
    """The columns of ``schema`` from headed CSV files, such as a spreadsheet saves.

    Columns may come in any order, beside others. Text stays as it is. Numbers may carry blanks around them
    and a comma between thousands; what isn't a number is NULL."""
    rows, _, header = headed_records(spark, path, schema.names, on_overlong, escapes)

    def typed(field: StructField) -> Column:
        value = F.get("cells", F.lit(header.index(field.name)))
        if isinstance(field.dataType, IntegralType):
            return to_integer(value, strip_commas=True).try_cast(field.dataType)
        return to_number(value, strip_commas=True).cast(field.dataType) if isinstance(field.dataType, NumericType) else value.try_cast(field.dataType)

    return rows.select(*[typed(f).alias(f.name) for f in schema])


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of the file(s) at ``path`` (one line reaches the driver)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise MissingColumnError(f"{path}: empty file, no header")
    return first[0][0].lstrip("﻿")


def detect_delimiter(line: str, candidates: Sequence[str] = CANDIDATE_DELIMITERS) -> str:
    """The candidate delimiter that occurs most often in the header line."""
    counts = {d: line.count(d) for d in candidates}
    best = max(candidates, key=lambda d: counts[d])
    return best if counts[best] > 0 else ","


def scan_aliased(spark: SparkSession, path: str, aliases: dict[str, Sequence[str]]) -> DataFrame:
    """Read a delimited file whose delimiter and column names vary.

    ``aliases`` maps each output name to the header names it may have (compared
    ignoring case and surrounding blanks); the first alias found wins. All values are
    read as text. Raises ``MissingColumnError`` when a column has none of its aliases.
    """
    line = header_line(spark, path)
    sep = detect_delimiter(line)
    df = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    by_lower = {c.strip().lower(): c for c in df.columns}
    chosen = {}
    for out, names in aliases.items():
        found = next((by_lower[a.lower()] for a in names if a.lower() in by_lower), None)
        if found is None:
            raise MissingColumnError(f"{path}: no column named any of {list(names)}")
        chosen[out] = found
    return df.select(*[F.col(f"`{src}`").cast("string").alias(out) for out, src in chosen.items()])
