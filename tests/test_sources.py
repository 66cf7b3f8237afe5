"""Delimited-text readers: damaged CSV with over-long rows, and header aliases."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import types as T

from pubrank.sources.csv import (MissingColumnError, OverlongRowError, detect_delimiter, headed_records, read_records,
                                 scan_aliased, scan_csv)


def write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_dirty_csv_sets_aside_overlong_rows(spark):
    # A made-up export: a byte-order mark, an escaped quote, a blank after a comma and
    # one row with an extra cell.
    text = '﻿app_id,category\n1, Solo\n2,"Co\\"op"\n3,Stats,extra\n'
    path = write(text, "categories.csv")
    good, bad, header = headed_records(spark, path, ["app_id", "category"])
    assert sorted(r.cells for r in good.collect()) == [["1", "Solo"], ["2", 'Co"op']] and header == ["app_id", "category"]
    assert [r.cells for r in bad.collect()] == [["3", "Stats", "extra"]]
    with pytest.raises(OverlongRowError):
        headed_records(spark, path, ["app_id", "category"], on_overlong="fail")


def test_damaged_csv_files(spark, tmp_path):
    folder = tmp_path / "tags.csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes('\ufeffapp_id, tag\r\n1, "two\r\nlines, \\"quoted\\" \\\\"\r\n\r\n2, ""\r\n3, \\N\r\n3,\r\n'.encode())
    (folder / "b.csv").write_text('\ufeffapp_id, tag\n4, "say ""hi"""\n5, "\\\\N", "beyond"\n6, "' + "x\n" * 50_000 + '"\n')
    rows, overlong, _ = headed_records(spark, str(folder), ("app_id", "tag"))
    assert sorted((tuple(r.cells) for r in rows.collect()), key=repr) == sorted([
        ("1", 'two\r\nlines, "quoted" \\'), ("2", ""), ("3", None), ("3", None), ("4", 'say "hi"'), ("6", "x\n" * 50_000)], key=repr)
    assert [r.cells for r in overlong.collect()] == [["5", "\\N", "beyond"]]
    with pytest.raises(OverlongRowError):
        headed_records(spark, str(folder), ("app_id", "tag"), on_overlong="fail")
    with pytest.raises(MissingColumnError):
        headed_records(spark, str(folder), ("app_id", "label"))


@pytest.mark.parametrize("block", [70, 999, 20_000])
def test_one_large_file_is_read_in_blocks(spark, block):
    # Made-up records with line breaks, quotes and commas inside fields; some are longer than several blocks.
    cells = [[str(i), ["", "plain, with comma", 'say "hi"\n\nand "bye"', "x,\n" * (i % 7) * 30, "\n"][i % 5], None if i % 3 else "é"] for i in range(400)]
    text = "".join(",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in r) + "\n" for r in cells)
    path = write("\ufeffid,text,more\n" + text, "large.csv")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    try:
        for n in names:
            spark.conf.set(n, block)
        assert spark.read.text(path).rdd.getNumPartitions() > os.path.getsize(path) // block / 2
        for escapes in (True, False):
            records = read_records(spark, path, escapes).collect()
            assert sorted((r.cells for r in records if not r.is_first), key=lambda c: int(c[0])) == cells
            assert [r.cells for r in records if r.is_first] == [["id", "text", "more"]]
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)


def test_typed_columns_of_a_spreadsheet_file(spark):
    text = 'note,price,id,owners\n" a ""b"", c\\"," 1,234,567.5 "," 1,000 ",12\n, n/a ,7,"1,23"\n"\\N",-3e2,"1,000.0",2.5\n'
    path = write(text, "sheet.csv")
    schema = T.StructType().add("id", "long").add("price", "double").add("owners", "integer").add("note", "string")
    got = sorted((tuple(r) for r in scan_csv(spark, path, schema).collect()), key=repr)
    assert got == sorted([(1000, 1234567.5, 12, ' a "b", c\\'), (7, None, None, None), (1000, -300.0, None, "\\N")], key=repr)
    with pytest.raises(MissingColumnError):
        scan_csv(spark, path, schema.add("absent", "string"))


def test_aliased_header_and_delimiter(spark):
    path = write("AppID;Genres\n5;Action\n6;RPG\n", "genres.csv")
    df = scan_aliased(spark, path, {"app_ref": ("app_id", "appid", "id"), "genre": ("genre", "genres")})
    assert sorted(tuple(r) for r in df.collect()) == [("5", "Action"), ("6", "RPG")]
    with pytest.raises(MissingColumnError):
        scan_aliased(spark, path, {"app_ref": ("app_id",), "genre": ("label",)})


def test_detect_delimiter():
    assert detect_delimiter("a;b;c") == ";"
    assert detect_delimiter("a\tb") == "\t"
    assert detect_delimiter("single") == ","


def test_only_cut_records_are_moved(spark, tmp_path):
    lines = [f'{i}, "a\nb", "{i % 7}"' for i in range(5000)]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        records = read_records(spark, str(tmp_path / "one.csv"))
        got = sorted((int(r["cells"][0]), *r["cells"][1:]) for r in records.collect())
        plan = records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, "a\nb", str(i % 7)) for i in range(5000)]
    assert "record#" not in plan  # a running number of every line's record would need all lines sorted
