"""Ingestion reports over raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.sources.rawjson import event_times


def epoch_from_string(lines: DataFrame) -> DataFrame:
    """Per record line: start_time from ``ts`` given as a JSON integer or a quoted digit string."""
    return event_times(lines).select("file_name", "line_no", epoch_ms_to_timestamp("ts").alias("start_time"))


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Lines per (day in the file name, UTC day of the event) and the days between them."""
    ev = event_times(lines).where(F.col("ts").isNotNull())
    file_date = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})-events", 1))
    per = ev.groupBy(
        file_date.alias("file_date"), F.to_date(F.timestamp_millis("ts")).alias("event_date")
    ).agg(F.count(F.lit(1)).alias("lines"))
    return per.select(
        "file_date", "event_date", F.datediff("file_date", "event_date").cast("int").alias("days_late"), "lines"
    )


OUTCOMES = ["rejected", "other_page", "no_identity", "repeated", "unmatched", "loaded"]

# DuckDB: lines that are one JSON object, and typed reads of their keys.
_REC = "json_valid(line) AND json_type(line) = 'OBJECT'"


def _duck_ts(doc: str = "line") -> str:
    t = f"json_type({doc}, '$.\"ts\"')"
    s = f"json_extract_string({doc}, '$.\"ts\"')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({doc}, '$.\"ts\"') AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"
    )


EPOCH_FROM_STRING_SQL = f"""
WITH r AS (SELECT file_name, line_no, {_duck_ts()} AS ts FROM log_lines WHERE {_REC})
SELECT file_name, line_no, make_timestamp((ts - ts % 1000) * 1000) AS start_time FROM r
"""

LATE_LOG_LINES_SQL = f"""
WITH r AS (SELECT file_name, {_duck_ts()} AS ts FROM log_lines WHERE {_REC}),
d AS (SELECT CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) AS file_date,
        CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM r WHERE ts IS NOT NULL)
SELECT file_date, event_date, CAST(datediff('day', event_date, file_date) AS INTEGER) AS days_late,
  count(*) AS lines
FROM d GROUP BY 1, 2
"""

INFER_LOG_SCHEMA_SQL = f"""
WITH r AS (SELECT line FROM log_lines WHERE {_REC}),
kv AS (SELECT k AS field, json_type(line, '$."' || k || '"') AS t FROM r, unnest(json_keys(line)) AS u(k)),
a AS (SELECT field,
  count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS n_int,
  count(*) FILTER (WHERE t = 'DOUBLE') AS n_num,
  count(*) FILTER (WHERE t = 'BOOLEAN') AS n_bool,
  count(*) FILTER (WHERE t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')) AS n_other
  FROM kv GROUP BY field)
SELECT CAST(row_number() OVER (ORDER BY field) AS INTEGER) AS position, field,
  CASE WHEN n_other > 0 THEN 'string' WHEN n_bool > 0 AND n_int + n_num > 0 THEN 'string'
       WHEN n_bool > 0 THEN 'boolean' WHEN n_num > 0 THEN 'double' WHEN n_int > 0 THEN 'bigint'
       ELSE 'string' END AS data_type,
  true AS nullable
FROM a
"""


def _duck_field(name: str, kind: str, doc: str, quoted_numbers: bool = False) -> str:
    path = f"'$.\"{name}\"'"
    t = f"json_type({doc}, {path})"
    s = f"json_extract_string({doc}, {path})"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END AS {name}"
    if kind == "bigint":
        quoted = f" WHEN {t} = 'VARCHAR' THEN TRY_CAST(trim({s}) AS BIGINT)" if quoted_numbers else ""
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT){quoted} END AS {name}"
    quoted = f" WHEN {t} = 'VARCHAR' THEN TRY_CAST({s} AS DOUBLE)" if quoted_numbers else ""
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE){quoted} END AS {name}"


_LOG_KINDS = [
    ("userId", "string"), ("sessionId", "bigint"), ("itemInSession", "bigint"), ("page", "string"),
    ("auth", "string"), ("method", "string"), ("status", "bigint"), ("level", "string"),
    ("firstName", "string"), ("lastName", "string"), ("gender", "string"), ("location", "string"),
    ("userAgent", "string"), ("registration", "bigint"), ("song", "string"), ("artist", "string"),
    ("length", "double"),
]

LOG_INGEST_SQL = (
    "SELECT file_name, line_no, " + _duck_ts() + " AS ts, "
    + ", ".join(_duck_field(n, k, "line") for n, k in _LOG_KINDS)
    + f" FROM log_lines WHERE {_REC}"
)

_CATALOG_KINDS = [
    ("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("artist_name", "string"),
    ("artist_location", "string"), ("artist_latitude", "double"), ("artist_longitude", "double"),
    ("duration", "double"), ("year", "bigint"), ("num_songs", "bigint"),
]

CATALOG_INGEST_SQL = (
    "SELECT path, modified_at, regexp_extract(path, '([^/]+)\\.json$', 1) AS track_id, "
    + ", ".join(_duck_field(n, k, "body", quoted_numbers=True) for n, k in _CATALOG_KINDS)
    + " FROM catalog_files WHERE path LIKE '%.json' AND json_valid(body) AND json_type(body) = 'OBJECT'"
)

# Each line's outcome by its own window over all lines, counted per file.
LOAD_RECONCILIATION_SQL = f"""
WITH r AS (SELECT * FROM ({LOG_INGEST_SQL})),
play AS (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_name, line_no) AS delivery
  FROM r WHERE page = 'NextSong' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
old AS (SELECT DISTINCT sessionId, itemInSession, true AS known FROM listen_log),
cat AS (SELECT title, artist_name, count(DISTINCT song_id) AS songs FROM
  (SELECT title, artist_name, song_id FROM song_catalog UNION ALL SELECT title, artist_name, song_id FROM ({CATALOG_INGEST_SQL}))
  GROUP BY ALL),
o AS (SELECT l.file_name, CASE WHEN r.line_no IS NULL THEN 'rejected' WHEN r.page IS DISTINCT FROM 'NextSong' THEN 'other_page'
    WHEN p.line_no IS NULL THEN 'no_identity' WHEN known OR delivery > 1 THEN 'repeated'
    WHEN coalesce(songs, 0) = 0 THEN 'unmatched' ELSE 'loaded' END AS outcome, songs
  FROM log_lines l LEFT JOIN r USING (file_name, line_no) LEFT JOIN play p USING (file_name, line_no)
  LEFT JOIN old ON old.sessionId = p.sessionId AND old.itemInSession = p.itemInSession
  LEFT JOIN cat ON cat.title = p.song AND cat.artist_name = p.artist)
SELECT file_name, count(*) AS lines, {", ".join(f"count(*) FILTER (WHERE outcome = '{o}') AS {o}" for o in OUTCOMES)},
  CAST(coalesce(sum(songs) FILTER (WHERE outcome = 'loaded'), 0) AS BIGINT) AS fact_rows
FROM o GROUP BY file_name
"""
