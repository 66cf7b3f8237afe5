"""The manifest against a plain tree of digests, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pubrank.llm.manifest import proof_digest, row_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, lo long, path int, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def way_up(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    way = []
    for nodes in tree[:-1]:
        run = at // 8 * 8
        way.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
        at //= 8
    return way


def expected(rows, changed) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs}
    nodes = {x: levels([leaf(r) for r in trees[x]]) for x in langs}
    top = levels([nodes[x][-1][0] for x in langs])
    out = []
    for i, x in enumerate(langs):
        for j, r in enumerate(trees[x]):
            way = way_up(nodes[x], j) + way_up(top, i)
            folded = leaf(changed(r))
            for before, after in way:
                folded = sha(before + folded + after)
            out.append((r[0], leaf(r), nodes[x][-1][0], top[-1][0], sha("".join(a + b for a, b in way)), folded, folded == top[-1][0]))
    return out


def rows_of(*sizes: int) -> list[tuple]:
    langs = ["é", None, "", "en", "a", "b", "c", "d", "e", "zz"]
    return [(100 * k + i, None if i % 5 == 0 else "ü:1-", langs[k], i if i % 3 else None,
             [None, "", "Großer TEXT", "x" * 70_000, "\n-"][i % 5], "t", 3, 4, "d") for k, n in enumerate(sizes) for i in range(n)]


@pytest.mark.parametrize("sizes", [(1,), (8,), (9, 1), (65, 0, 64, 7), (1, 2, 1, 1, 1, 1, 1, 1, 1, 3)])
def test_proofs_match_plain_tree(spark, sizes):
    rows = rows_of(*sizes)
    rows += [r for r in rows if r[0] == 1] + [(None, "s", "é", 1, "no id", "t", 0, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    copy = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    got = [tuple(r) for r in proof_digest(row_proofs(docs, received={"text": copy})).collect()]
    change = lambda r: (*r[:4], r[4].upper().replace("ß", "SS") if r[4] and r[0] is not None and r[0] % 2 == 0 else r[4])
    key = lambda r: (r[0] is not None, r[0] or 0, r[4])
    assert sorted(got, key=key) == sorted(expected(rows, change), key=key)
    assert any(r[-1] for r in got)


def test_no_rows(spark):
    assert proof_digest(row_proofs(spark.createDataFrame([], SCHEMA))).collect() == []
