"""SQL statements of what some jobs return, over the raw tables as views under their
names. They restate a job's result independently of its Spark plan and serve as
its test (DuckDB dialect)."""

from __future__ import annotations

from .. import presets

# First field of a listing record after re-splitting a record that arrived as one
# cell: a quoted field runs to its closing quote (doubled quotes stand for one).
_FIRST_CELL = """
CASE WHEN len(cells) = 1 AND contains(cells[1], ',') THEN
  CASE WHEN starts_with(cells[1], '"')
       THEN replace(regexp_extract(cells[1], '^"((?:[^"]|"")*)"', 1), '""', '"')
       ELSE regexp_extract(cells[1], '^([^,]*)', 1) END
ELSE cells[1] END
"""

# A raw id text to its numeric id: trimmed, ASCII digits, optionally '.' and zeros.
_PARSE_ID = """
CASE WHEN regexp_matches(trim({x}, ' \t\n\r'), '^[0-9]+(\\.0+)?$')
     THEN TRY_CAST(regexp_extract(trim({x}, ' \t\n\r'), '^([0-9]+)', 1) AS BIGINT) END
"""


def parse_id(x: str) -> str:
    return _PARSE_ID.format(x=x)


CLEAN_TAG_ROWS = """
SELECT app_id, count(CASE WHEN tag IS NOT NULL AND tag <> '' THEN 1 END)::BIGINT AS tag_count
FROM tag_rows WHERE app_id IS NOT NULL GROUP BY app_id
"""

CLEAN_PROMO_ROWS = """
SELECT app_id,
""" + ",\n".join(
    f"  (CASE WHEN {c} IS NULL OR {c} = '' OR trim({c}) IN ('N', '\\N') THEN 0 "
    f"ELSE len(string_split({c}, ',')) END)::INT AS {c}"
    for c in ("header_image", "background", "screenshots", "movies")) + """
FROM promo_rows
"""

TOP_TAGS = """
SELECT (row_number() OVER (ORDER BY rows DESC, tag))::INT AS rank, tag, rows FROM (
  SELECT tag, count(*)::BIGINT AS rows FROM tag_rows WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
) ORDER BY rows DESC, tag LIMIT 10
"""

TAG_PAIR_COOCCURRENCE_TOP = """
WITH t AS (
  SELECT DISTINCT app_id, tag FROM (
    SELECT app_id, trim(regexp_replace(replace(tag, '\\', ''), '\\s+', ' ', 'g')) AS tag
    FROM tag_rows WHERE app_id IS NOT NULL AND tag IS NOT NULL)
  WHERE tag <> ''
), p AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS apps
  FROM t a JOIN t b ON a.app_id = b.app_id AND a.tag < b.tag GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY apps DESC, tag_a, tag_b))::INT AS rank, tag_a, tag_b, apps
FROM p ORDER BY apps DESC, tag_a, tag_b LIMIT 50
"""

SPLIT_OWNER_RANGES = """
SELECT app_id, owners_range,
  CASE WHEN ok THEN TRY_CAST(regexp_replace(regexp_extract(t, '^([0-9]+(?:[,._ ][0-9]+)*)', 1), '[,._ ]', '', 'g') AS BIGINT) END AS owners_min,
  CASE WHEN ok THEN TRY_CAST(regexp_replace(regexp_extract(t, '([0-9]+(?:[,._ ][0-9]+)*)$', 1), '[,._ ]', '', 'g') AS BIGINT) END AS owners_max
FROM (
  SELECT *, trim(owners_range) AS t,
    coalesce(regexp_matches(trim(owners_range), '^[0-9]+(?:[,._ ][0-9]+)*\\s*\\.\\.\\s*[0-9]+(?:[,._ ][0-9]+)*$')
             AND owners_range NOT IN ('\\N', '0', '(none)', 'none', 'None', '-', ''), false) AS ok
  FROM insight_rows)
"""

DEVELOPER_PUBLISHER_MODE = """
WITH k AS (
  SELECT app_id,
    CASE WHEN developer IN ('', '\\N', '0', '(none)', 'none', 'None', '-') THEN NULL ELSE developer END AS developer,
    CASE WHEN publisher IN ('', '\\N', '0', '(none)', 'none', 'None', '-') THEN NULL ELSE publisher END AS publisher
  FROM insight_rows WHERE app_id IS NOT NULL
), kept AS (SELECT * FROM k WHERE developer IS NOT NULL OR publisher IS NOT NULL),
pairs AS (
  SELECT developer, publisher, count(*)::BIGINT AS rows FROM kept
  WHERE developer IS NOT NULL AND publisher IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT developer, publisher, rows,
    row_number() OVER (PARTITION BY developer ORDER BY rows DESC, publisher) AS r FROM pairs
), missing AS (
  SELECT developer, count(*)::BIGINT AS filled FROM kept
  WHERE developer IS NOT NULL AND publisher IS NULL GROUP BY 1
)
SELECT b.developer, b.publisher, b.rows, coalesce(m.filled, 0)::BIGINT AS filled
FROM best b LEFT JOIN missing m USING (developer) WHERE r = 1
"""

QUARANTINE_OVERLONG_ROWS = """
SELECT 'category_rows' AS source, CAST(app_id AS VARCHAR) AS app_key, overflow
FROM category_rows WHERE overflow IS NOT NULL
UNION ALL
SELECT 'description_rows' AS source, app_ref AS app_key, overflow
FROM description_rows WHERE overflow IS NOT NULL
"""

UPSERT_LATEST_INSIGHTS = """
SELECT app_id, batch_no, exported_at FROM (
  SELECT app_id, batch_no, exported_at,
    row_number() OVER (PARTITION BY app_id ORDER BY exported_at DESC, batch_no DESC) AS r
  FROM insight_rows WHERE app_id IS NOT NULL) WHERE r = 1
"""

STREAM_PUBLISHER_APP_COUNTS = """
SELECT publisher_key, count(DISTINCT app_id)::BIGINT AS apps FROM (
  SELECT lower(regexp_replace(trim(publisher), '\\s+', ' ', 'g')) AS publisher_key, app_id
  FROM insight_rows
  WHERE app_id IS NOT NULL AND publisher IS NOT NULL
    AND publisher NOT IN ('', '\\N', '0', '(none)', 'none', 'None', '-') AND trim(publisher) <> '')
GROUP BY 1
"""

UPSERT_LATEST_APP_RECORDS = f"""
SELECT app_id, record_no, batch_no, exported_at, cells FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY exported_at DESC, batch_no DESC, record_no DESC) AS r
  FROM (SELECT {parse_id(_FIRST_CELL)} AS app_id, record_no, batch_no, exported_at, cells FROM app_records)
  WHERE app_id IS NOT NULL) WHERE r = 1
"""

STREAM_DAILY_LISTING_COUNTS = f"""
SELECT CAST(exported_at AS DATE) AS day, count(*)::BIGINT AS records, count(DISTINCT app_id)::BIGINT AS apps
FROM (SELECT exported_at, {parse_id(_FIRST_CELL)} AS app_id FROM app_records) GROUP BY 1
"""

NORMALIZE_CANDIDATE_WEIGHTS = """
WITH f AS (
  SELECT * FROM (VALUES
    (1, 'model1', 1, 'revenue_proxy'), (1, 'model1', 2, 'owners_avg'), (1, 'model1', 3, 'price_in_eur'),
    (2, 'model2', 1, 'positive_score'), (2, 'model2', 2, 'total'), (2, 'model2', 3, 'positive'),
    (3, 'model3', 1, 'active_engagement_score'), (3, 'model3', 2, 'concurrent_users_yesterday'),
    (3, 'model3', 3, 'owners_avg'),
    (4, 'model4', 1, 'growth_potential'), (4, 'model4', 2, 'concurrent_users_yesterday'), (4, 'model4', 3, 'owners_avg'),
    (5, 'model5', 1, 'num_developers'), (5, 'model5', 2, 'num_languages'), (5, 'model5', 3, 'num_games')
  ) AS t(m, model, f, feature)
), r AS (
  SELECT model, c AS candidate, feature,
    (((c * 48271 + f * 16807 + m * 69621) % 1000) + 1) * (CASE WHEN (c * 3 + f + m) % 4 = 0 THEN -1 ELSE 1 END) AS raw
  FROM f, range(1, 5001) AS g(c)
)
SELECT model, candidate::INT AS candidate, feature,
  raw / sum(abs(raw)) OVER (PARTITION BY model, candidate) AS weight
FROM r
"""

def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


# Store-feature spellings and their English labels, from the same vocabulary the jobs use.
_SYNONYMS = ", ".join(f"({_sql_text(sp)}, {_sql_text(en)})"
                      for en, spellings in presets.CATEGORY_SYNONYMS for sp in spellings)

TRANSLATE_CATEGORIES = f"""
WITH syn(spelling, english) AS (VALUES {_SYNONYMS})
SELECT c.app_id, coalesce(s.english, c.category) AS category
FROM category_rows c LEFT JOIN syn s ON c.category = s.spelling
WHERE c.overflow IS NULL AND c.app_id IS NOT NULL AND c.category IS NOT NULL
"""

CATEGORY_FEATURE_SHARE = f"""
WITH t AS ({TRANSLATE_CATEGORIES}), p AS (SELECT DISTINCT app_id, category FROM t)
SELECT category, count(*)::BIGINT AS apps, count(*) / (SELECT count(DISTINCT app_id) FROM p) AS share
FROM p GROUP BY category
"""

_WS_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _present(x: str) -> str:
    t = _WS_TRIM.format(x=x)
    return f"(CASE WHEN {x} IS NULL OR lower({t}) IN ('', 'n', '\\n') THEN 0 ELSE 1 END)::INT"


CLEAN_DESCRIPTION_ROWS = f"""
SELECT DISTINCT * FROM (
  SELECT {parse_id("app_ref")} AS app_id, {_present("summary")} AS summary,
         {_present("extensive")} AS extensive, {_present("about")} AS about
  FROM description_rows WHERE overflow IS NULL)
WHERE app_id IS NOT NULL
"""

PARSE_APP_IDS = f"""
SELECT raw_id, {parse_id("raw_id")} AS app_id FROM (
  SELECT DISTINCT raw_id FROM (
    SELECT {_FIRST_CELL} AS raw_id FROM app_records
    UNION ALL SELECT {_FIRST_CELL} AS raw_id FROM review_rows
    UNION ALL SELECT app_ref FROM genre_rows
    UNION ALL SELECT app_ref FROM description_rows)
  WHERE raw_id IS NOT NULL)
"""

LATE_ARRIVAL_AUDIT = f"""
WITH rows AS (
  SELECT 'app_records' AS source, batch_no, exported_at, {parse_id(_FIRST_CELL)} AS app FROM app_records
  UNION ALL SELECT 'insight_rows', batch_no, exported_at, app_id FROM insight_rows
), per_batch AS (
  SELECT source, batch_no, max(exported_at) AS mx FROM rows GROUP BY 1, 2
), prior AS (
  SELECT source, batch_no, max(mx) OVER (PARTITION BY source ORDER BY batch_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM per_batch
), first_batch AS (
  SELECT source, app, min(batch_no) AS first_no FROM rows WHERE app IS NOT NULL GROUP BY 1, 2
)
SELECT r.source, r.batch_no, count(*)::BIGINT AS rows,
  count(CASE WHEN r.exported_at < p.prior_max THEN 1 END)::BIGINT AS late_rows,
  count(CASE WHEN f.first_no < r.batch_no THEN 1 END)::BIGINT AS resent_rows
FROM rows r JOIN prior p ON r.source = p.source AND r.batch_no = p.batch_no
LEFT JOIN first_batch f ON r.source = f.source AND r.app = f.app
GROUP BY r.source, r.batch_no
"""

_MARKERS = ", ".join(_sql_text(m) for m in presets.INSIGHT_MARKERS)
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BAND = r"^([0-9]+(?:[,._ ][0-9]+)*)\s*\.\.\s*([0-9]+(?:[,._ ][0-9]+)*)$"


def _unmarked(c: str) -> str:
    return f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}"


def _hundredths(c: str) -> str:
    t = _WS_TRIM.format(x=c)
    return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) / 100.0 END AS {c}"


def _count(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]+$') THEN TRY_CAST({c} AS BIGINT) END AS {c}"


def _band(i: int) -> str:
    t = _WS_TRIM.format(x="owners_range")
    return (f"CASE WHEN regexp_matches({t}, '{_BAND}') THEN TRY_CAST(regexp_replace(regexp_extract({t}, '{_BAND}', {i}),"
            f" '[,._ ]', '', 'g') AS BIGINT) END")


CLEAN_INSIGHT_ROWS = f"""
WITH m AS (
  SELECT app_id, {", ".join(_unmarked(c) for c in presets.INSIGHT_TEXT_COLUMNS)},
    price, initial_price, discount, concurrent_users_yesterday, average_forever, average_2weeks,
    median_forever, median_2weeks, batch_no, exported_at
  FROM insight_rows
), k AS (
  SELECT * FROM m WHERE app_id IS NOT NULL AND (developer IS NOT NULL OR publisher IS NOT NULL)
), pairs AS (
  SELECT developer, publisher, count(*) AS n FROM k
  WHERE developer IS NOT NULL AND publisher IS NOT NULL GROUP BY 1, 2
), mode AS (
  SELECT developer, publisher AS fill FROM (
    SELECT *, row_number() OVER (PARTITION BY developer ORDER BY n DESC, publisher) AS r FROM pairs) WHERE r = 1
), f AS (
  SELECT k.* REPLACE (coalesce(k.publisher, mode.fill) AS publisher) FROM k LEFT JOIN mode USING (developer)
)
SELECT app_id, developer, publisher, {_band(1)} AS owners_min, {_band(2)} AS owners_max,
  {_hundredths("price")}, {_hundredths("initial_price")}, {_hundredths("discount")},
  {_count("concurrent_users_yesterday")}, languages, genres,
  {", ".join(_count(c) for c in ("average_forever", "average_2weeks", "median_forever", "median_2weeks"))},
  batch_no, exported_at
FROM f WHERE publisher IS NOT NULL
"""

# The text columns of the raw exports, as they are landed.
_TEXT_COLUMNS = {
    "genre_rows": ("app_ref", "genre"),
    "category_rows": ("category", "overflow"),
    "tag_rows": ("tag",),
    "description_rows": ("app_ref", "summary", "extensive", "about", "overflow"),
    "promo_rows": ("header_image", "background", "screenshots", "movies"),
    "insight_rows": ("developer", "publisher", "owners_range", "price", "initial_price", "discount",
                     "concurrent_users_yesterday", "languages", "genres", "average_forever", "average_2weeks",
                     "median_forever", "median_2weeks"),
}
_PLACEHOLDERS = ", ".join(_sql_text(m) for m in presets.RAW_PLACEHOLDERS)

RAW_MARKER_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"(count(*) - count({c}))::BIGINT AS nulls, "
    f"count(CASE WHEN {_WS_TRIM.format(x=c)} = '' THEN 1 END)::BIGINT AS blanks, "
    f"count(CASE WHEN {c} IN ({_PLACEHOLDERS}) THEN 1 END)::BIGINT AS markers FROM {t}"
    for t, cols in _TEXT_COLUMNS.items() for c in cols)

ORACLE_SQL: dict[str, str] = {
    "clean_tag_rows": CLEAN_TAG_ROWS,
    "clean_promo_rows": CLEAN_PROMO_ROWS,
    "top_tags": TOP_TAGS,
    "tag_pair_cooccurrence_top": TAG_PAIR_COOCCURRENCE_TOP,
    "split_owner_ranges": SPLIT_OWNER_RANGES,
    "developer_publisher_mode": DEVELOPER_PUBLISHER_MODE,
    "quarantine_overlong_rows": QUARANTINE_OVERLONG_ROWS,
    "normalize_candidate_weights": NORMALIZE_CANDIDATE_WEIGHTS,
    "translate_categories": TRANSLATE_CATEGORIES,
    "category_feature_share": CATEGORY_FEATURE_SHARE,
    "clean_description_rows": CLEAN_DESCRIPTION_ROWS,
    "parse_app_ids": PARSE_APP_IDS,
    "late_arrival_audit": LATE_ARRIVAL_AUDIT,
    "clean_insight_rows": CLEAN_INSIGHT_ROWS,
    "raw_marker_profile": RAW_MARKER_PROFILE,
}

# Only the key and the ordering columns of the newest insights row are fixed (rows that
# tie on both may be kept either way), so this one is compared on those columns.
PARTIAL_ORACLE_SQL: dict[str, tuple[str, tuple[str, ...]]] = {
}
