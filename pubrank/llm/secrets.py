"""Secrets in documents: known formats, and strings that are too random to be text.

Strings of 20 or more characters go through a battery of randomness tests over the
alphabet of the encoding they seem to be in: chi-squared uniformity, runs above and below the
middle, and serial correlation. A random string passes all of them, but so do many short words,
so it must also be unlike text: a text prefers some letters, and seldom changes between small
letters, capitals and digits. Every character adds to this evidence, so a short key stands out
among any number of long words and paths. The resulting p-values are held to one false-discovery
rate within each class of encoding and length, over all documents together.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import saved

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_MARK = re.compile(r"[:=]")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "upper_hex": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/_-",
}
# Share of each letter in percent, averaged over English, French, German and Spanish texts.
LETTER_SHARES = {
    "a": 8.5, "b": 1.6, "c": 3.2, "d": 4.5, "e": 14.0, "f": 1.4, "g": 1.9, "h": 3.0, "i": 6.8, "j": 0.38, "k": 0.57, "l": 4.5, "m": 2.8,
    "n": 7.6, "o": 6.1, "p": 1.9, "q": 0.59, "r": 6.6, "s": 7.4, "t": 6.8, "u": 4.0, "v": 1.2, "w": 1.1, "x": 0.21, "y": 0.79, "z": 0.5,
}
# Which kind of character follows which in long words, names and paths, in percent: small letter, capital, digit, sign.
CHARACTER_KINDS = (LOWER, UPPER, DIGITS, "+/_-")
FIRST = (60, 20, 10, 10)
FOLLOWING = ((90, 3, 2, 5), (40, 45, 5, 10), (7, 3, 75, 15), (55, 20, 20, 5))


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _text_evidence(alphabet: str) -> list[dict[str, float]]:
    """Per kind of the character before (last: none) and character: log of how much likelier it is in a text
    within this alphabet than in a random string."""
    kinds = ["".join(c for c in kind if c in alphabet) for kind in CHARACTER_KINDS]
    tables = []
    for chances in (*FOLLOWING, FIRST):
        total, table = sum(p for p, kind in zip(chances, kinds) if kind), {}
        for p, kind in zip(chances, kinds):
            shares = {c: LETTER_SHARES.get(c.lower(), 1.0) for c in kind}
            table |= {c: math.log(p / total * s / sum(shares.values()) * len(alphabet)) for c, s in shares.items()}
        tables.append(table)
    return tables


EVIDENCE = {name: _text_evidence(alphabet) for name, alphabet in ENCODINGS.items()}
KIND_OF = {c: i for i, kind in enumerate(CHARACTER_KINDS) for c in kind}


def infer_encoding(string: str) -> str | None:
    """The smallest alphabet that holds the string; None for digits alone, which are numbers."""
    letters = set(string)
    if letters <= set(DIGITS):
        return None
    return next((name for name, alphabet in ENCODINGS.items() if letters <= set(alphabet)), None)


def battery(string: str, encoding: str) -> tuple[float, float]:
    """(p_random, p_text): how well the string agrees with random characters, and with text.

    p_random is the smallest p-value of the three tests times three. p_text is how much likelier the
    string is as text than as random characters, 1 at most; of all texts, no more than that share
    scores as low."""
    alphabet, n = ENCODINGS[encoding], len(string)
    k, counts = len(alphabet), Counter(string)
    square = sum(c * c for c in counts.values())
    # Chi-squared with k - 1 degrees of freedom, by the cube-root approximation.
    chi, df = square * k / n - n, k - 1
    uniform = _upper_tail(((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))) if chi > 0 else 1.0
    place = [alphabet.index(c) for c in string]
    high = [p >= k / 2 for p in place]
    up = sum(high)
    down = n - up
    if up and down:
        runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
        mean = 1 + 2 * up * down / n
        spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
        runs_p = 2 * _upper_tail(abs(runs - mean) / spread)
    else:
        runs_p = 2.0 ** (1 - n)
    middle = sum(place) / n
    var = sum((p - middle) ** 2 for p in place)
    serial = sum((a - middle) * (b - middle) for a, b in zip(place, place[1:])) / var if var else 1.0
    serial_p = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))
    tables = EVIDENCE[encoding]
    text = tables[-1][string[0]] + sum(tables[KIND_OF[a]][b] for a, b in zip(string, string[1:]))
    return min(1.0, 3 * min(uniform, runs_p, serial_p)), math.exp(min(0.0, text))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of assignments, access keys and long hexadecimal strings."""
    found = []
    if ASSIGNED_MARK.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
TESTED = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("class", pa.string()), ("p_text", pa.float64()), ("p_random", pa.float64())])


def _scan(batches):
    for batch in batches:
        known, tested = [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            spans = known_spans(text)
            rest = []
            for m in CANDIDATE.finditer(text):
                if any(s < m.end() and m.start() < e for s, _, e in spans):
                    continue
                if encoding := infer_encoding(m[0]):
                    p_random, p_text = battery(m[0], encoding)
                    rest.append({"start": m.start(), "end": m.end(), "class": f"{encoding}-{len(m[0]).bit_length()}",
                                 "p_text": p_text, "p_random": p_random})
            known.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            tested.append(rest)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(known, pa.list_(SPAN)), pa.array(tested, pa.list_(TESTED))],
                                         ["doc_id", "known", "tested"])


def find_secrets(docs: DataFrame, false_discoveries: float = 0.01, least_random: float = 0.01) -> DataFrame:
    """Spans of secrets in every text, one row per row of ``docs``: doc_id and spans, an array of
    (start, kind, end) by start, then kind; code points, end exclusive.

    Kinds 0 to 2 are known formats, see KINDS. Kind 3 are strings outside them that look random
    (p_random of at least ``least_random``) and are no text at a rate of ``false_discoveries``. The rate
    is kept by the Benjamini-Hochberg rule within each encoding and doubling of length; p-values
    are binned to hundredths of their logarithm, upwards, so all documents count without being
    sorted. NULL and empty texts have no spans; repeated rows keep a row each.
    """
    scanned = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan, "doc_id long, known array<struct<start: int, kind: int, end: int>>, "
               "tested array<struct<start: int, end: int, class: string, p_text: double, p_random: double>>"), "secrets")
    step = F.floor(-100 * F.log10(F.greatest("t.p_text", F.lit(1e-30)))).cast("int")
    bins = (scanned.select(F.explode("tested").alias("t")).groupBy(F.col("t.class").alias("class"), step.alias("bin"))
            .agg(F.count("*").alias("n")))
    order = Window.partitionBy("class").orderBy(F.desc("bin"))
    passed = F.pow(F.lit(10.0), -F.col("bin") / 100) * F.sum("n").over(Window.partitionBy("class")) <= (
        false_discoveries * F.sum("n").over(order))
    # One row per class of encoding and length: a few dozen at most.
    limits = bins.select("class", "bin", passed.alias("passed")).where("passed").groupBy("class").agg(F.min("bin").alias("least"))
    pairs = ", ".join(f"'{r['class']}', {r['least']}" for r in limits.collect()) or "'', 0"
    found = F.expr(f"""transform(
        filter(tested, t -> t.p_random >= {float(least_random)} and floor(-100 * log10(greatest(t.p_text, 1e-30))) >= map({pairs})[t.class]),
        t -> named_struct('start', t.start, 'kind', 3, 'end', t.end))""")
    return scanned.select("doc_id", F.array_sort(F.concat("known", found)).alias("spans"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts of the known kinds, the digest of their spans and all spans as text."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    def joined(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as bigint)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts[:3], F.sha2(F.expr(joined("filter(spans, s -> s.kind < 3)")), 256).alias("base_sha256"),
                        F.expr(joined("spans")).alias("spans"), counts[3])
