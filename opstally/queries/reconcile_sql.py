"""DuckDB reference SQL for the audit queries with their default arguments."""

_FILTERS = {
    "stat_calls": "event_type = 'call'",
    "stat_reviews": "event_type = 'review'",
    "stat_corp": "object_type = 'corp'",
    "stat_prof": "object_type = 'prof' OR event_type = 'booking'",
}

_IN_LOOKBACK = "event_date BETWEEN DATE '2024-09-23' AND DATE '2024-10-22'"

VIEW_NAMES = f"SELECT unnest({list(_FILTERS)}) AS view_name"

STORED_ROWS = f"SELECT * FROM view_rows WHERE view_name IN ({VIEW_NAMES})"

DERIVE_TABLES = " UNION ALL ".join(f"""
    SELECT '{name}' AS view_name, event_id, event_date, event_time, object_id,
           if(object_type = 'prof', object_id, ev_source_id) AS prof_id
    FROM source_events WHERE {condition}""" for name, condition in _FILTERS.items())


def _row_counts_sql(*keys: str) -> str:
    """Build SQL for source and stored row counts by view and keys, using a null-safe full join."""
    keys = ("view_name", *keys)

    def build_count_subquery(rows_sql: str) -> str:
        return f"""(SELECT {", ".join(keys)}, count(*) AS n
                    FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM ({rows_sql}))
                    GROUP BY ALL)"""

    return f"""
    SELECT {", ".join(f"coalesce(a.{key}, b.{key}) AS {key}" for key in keys)},
           coalesce(a.n, 0) AS source_rows, coalesce(b.n, 0) AS stored_rows
    FROM {build_count_subquery(DERIVE_TABLES)} a FULL JOIN {build_count_subquery(STORED_ROWS)} b
    ON {" AND ".join(f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in keys)}"""


ALL_MISMATCHED_HOURS = f"""
SELECT * FROM ({_row_counts_sql("event_date", "hour_start")})
WHERE source_rows > 0 AND source_rows <> stored_rows
"""

AUDIT_HOURLY_COUNTS = f"SELECT * FROM ({ALL_MISMATCHED_HOURS}) WHERE {_IN_LOOKBACK}"

AUDIT_HOURLY_COUNTS_TWO_WAY = f"""
SELECT *, CASE WHEN stored_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'orphan'
               WHEN stored_rows < source_rows THEN 'short' ELSE 'surplus' END AS mismatch
FROM ({_row_counts_sql("event_date", "hour_start")})
WHERE {_IN_LOOKBACK} AND source_rows <> stored_rows
"""

PROBLEM_DAYS = f"""
SELECT view_name, count(event_date) AS day_count,
       coalesce(string_agg(event_date::VARCHAR, ',' ORDER BY event_date), '') AS day_list
FROM ({VIEW_NAMES})
LEFT JOIN (SELECT DISTINCT view_name, event_date FROM ({AUDIT_HOURLY_COUNTS})) USING (view_name)
GROUP BY view_name
"""

AUDIT_SUMMARY = f"""
WITH damaged AS (
    SELECT view_name, day_count || if(day_count = 1, ' day', ' days') AS extent
    FROM ({PROBLEM_DAYS}) WHERE day_count > 0
),
notices(kind, audience, detail, opening) AS (
    SELECT 'digest', 'analytics',
           string_agg(view_name || ' (for ' || extent || ')', chr(10) ORDER BY view_name),
           'Reloaded from the event log:'
    FROM damaged WHERE view_name <> 'stat_corp' HAVING count(*) > 0
    UNION ALL
    SELECT 'alert', 'analytics', view_name || ' for ' || extent,
           'At odds with the event log and not reloaded:'
    FROM damaged WHERE view_name = 'stat_corp'
    UNION ALL
    SELECT 'all_clear', 'maintainer', NULL, 'All views agree with the event log.'
    WHERE NOT EXISTS (FROM damaged)
)
SELECT DATE '2024-10-23' AS run_date, kind, audience, detail,
       concat_ws(chr(10), opening, detail) AS message
FROM notices
"""

AUDIT_CALENDAR = f"""
SELECT view_name, event_date, coalesce(c.source_rows, 0) AS source_rows,
       coalesce(c.stored_rows, 0) AS stored_rows,
       c.stored_rows / nullif(c.source_rows, 0) * 100 AS percent_present
FROM (SELECT view_name, DATE '2024-10-23' - unnest(range(1, 31))::INT AS event_date
      FROM ({VIEW_NAMES}))
LEFT JOIN ({_row_counts_sql("event_date")}) c USING (view_name, event_date)
"""

AUDIT_ROW_VALUES = f"""
SELECT * RENAME (source_rows AS source_copies, stored_rows AS stored_copies)
FROM ({_row_counts_sql("event_id", "event_date", "event_time", "object_id", "prof_id")})
WHERE {_IN_LOOKBACK} AND source_rows <> stored_rows
"""

VIEW_ERROR_BY_OBJECT = f"""
SELECT view_name, object_id, sum(c.source_rows)::BIGINT AS source_rows,
       sum(c.stored_rows)::BIGINT AS stored_rows,
       count(*) FILTER (c.source_rows <> c.stored_rows) AS days_off,
       sum(c.stored_rows - c.source_rows) / nullif(sum(c.source_rows), 0) * 100 AS error_percent
FROM ({_row_counts_sql("object_id", "event_date")}) c
WHERE {_IN_LOOKBACK} AND object_id IS NOT NULL
GROUP BY view_name, object_id HAVING days_off > 0
"""
