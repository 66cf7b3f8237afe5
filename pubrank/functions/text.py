"""Column expressions for raw text: trimming, id parsing, markers, CSV re-splitting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Unicode spaces plus the 0x1c-0x1f separators).
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_RUN_WS = r"(?U)[\s\x1c-\x1f]+"

# One field of a comma-separated record: a quoted field (doubled quotes inside) or
# anything up to the next comma. Look-arounds keep empty fields at both ends.
# Possessive runs keep the match iterative, so a quoted field may be of any length.
_CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)(?=,|$)'

# Cased letters (upper, lower, title case): the runs that title-casing capitalises.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space, Unicode-aware (unlike ``trim``)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def collapse_ws(c: str | Column) -> Column:
    """Trim, then collapse inner runs of white space to one blank."""
    return F.regexp_replace(strip_ws(c), _RUN_WS, " ")


def parse_app_id(c: str | Column) -> Column:
    """Raw id text to bigint: trimmed, all ASCII digits, optionally '.' and zeros; else NULL."""
    t = strip_ws(c)
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(r"^[0-9]+(\.0+)?$"), digits.try_cast("bigint")).cast("bigint")


def is_digits(c: str | Column) -> Column:
    return col_of(c).rlike(r"^[0-9]+$")


def nullify(c: str | Column, markers: Iterable[str], prepare=None, ignore_case: bool = False) -> Column:
    """NULL when the (prepared) value is one of the markers, else the prepared value."""
    v = col_of(c) if prepare is None else prepare(col_of(c))
    probe = F.lower(v) if ignore_case else v
    values = [m.lower() for m in markers] if ignore_case else list(markers)
    return F.when(~probe.isin(values), v)


def split_csv_record(c: str | Column) -> Column:
    """Parse one comma-separated record held in a single string into its fields.

    A field starting with a double quote runs to its closing quote; a doubled quote
    inside stands for one quote; the surrounding quotes are removed.
    """
    fields = F.regexp_extract_all(col_of(c), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, 2, F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(fields, unquote)


def title_case(c: str | Column) -> Column:
    """Capitalise each run of cased letters and lower-case the rest of the run
    (``free-to-play`` -> ``Free-To-Play``), leaving other characters alone."""
    pieces = F.regexp_extract_all(col_of(c), F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    cap = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(f"^[{_CASED}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(cap, "")


def split_list(c: str | Column) -> Column:
    """Comma list to an array of trimmed, non-empty items; NULL gives an empty array."""
    items = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), ",", -1), lambda t: strip_ws(t))
    return F.filter(items, lambda t: t != "")


def join_list(arr: Column) -> Column:
    """Array to ', '-joined text; NULL when empty."""
    return F.when(F.size(arr) > 0, F.array_join(arr, ", "))
