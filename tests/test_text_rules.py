"""Text rules with expected values worked out by hand, and a work folder that a cluster must name."""

from __future__ import annotations

import types

import pytest
from pubrank.functions.text import split_csv_record
from pubrank.operators.segments import rank_publishers
from pubrank.sources import tables

LANGUAGES = {
    "English, Anglais; Deutsch/French": ["English", "German", "French"],
    "Hebrew br English": ["Hebrew", "English"],
    "English<br>Spanish": ["English", "Spanish"],
    "&lt;strong&gt;English&lt;/strong&gt;, [b]German[/b]": ["English", "German"],
    "English | interface: everything, German": ["English", "German"],
    "English\tlanguages with full audio support": ["English"],
    "Klingon\r\nklingon \\ , ,": ["Klingon", "klingon"],
    "br, /, ...": None,
    "": None,
}


def test_quoted_field_of_a_million_characters(spark):
    field = 'a ""b"", ' * 111_112
    got = spark.createDataFrame([(f'1,"{field}",,x',)], "raw string").select(split_csv_record("raw")).first()[0]
    assert got == ["1", field.replace('""', '"'), "", "x"]


def test_full_ranking_is_numbered_in_order(spark):
    rows = [(f"p{i:04d}", i % 5, float(i % 7)) for i in range(2000)]
    got = rank_publishers(spark.createDataFrame(rows, "publisher string, votes int, weighted_votes double"), None).collect()
    want = sorted(rows, key=lambda r: (-r[2], -r[1], r[0]))
    assert [r.publisher for r in sorted(got, key=lambda r: r.publisher_id)] == [r[0] for r in want]
    assert sorted(r.publisher_id for r in got) == list(range(1, 2001))


def test_cluster_without_a_shared_folder_fails():
    context = types.SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda *a: None), sparkContext=context)
    with pytest.raises(tables.MissingWorkFolderError):
        tables.work_dir(session)
