"""DuckDB reference queries for the delta load jobs and change feed reports."""

KEY = "source_system, client, doc_id"
QUALIFY_LATEST_CHANGE = f"QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY change_ts DESC NULLS LAST, change_seq DESC) = 1"
DELTA_SYSTEMS_FILTER = (
    "source_system IN (SELECT source_system FROM source_systems WHERE has_delta = 1)"
)

_LANDED_HEADERS = "SELECT *, TIMESTAMP '2025-04-01' AS load_ts FROM doc_headers"


def build_merge_sql(target_sql: str, load_ts: str, feed_filter: str = "true") -> str:
    """Build the SQL for one delta load into ``target_sql``. Target rows have no ``change_seq``, so they lose ties."""
    return f"""
    WITH target AS ({target_sql}), marks AS (SELECT source_system, max(change_ts) AS mark FROM target GROUP BY ALL)
    SELECT * EXCLUDE (change_seq, arrived_ts) FROM (
        SELECT * FROM target
        UNION ALL BY NAME
        SELECT h.*, TIMESTAMP '{load_ts}' AS load_ts FROM doc_history h LEFT JOIN marks USING (source_system)
        WHERE (mark IS NULL OR change_ts >= mark - INTERVAL 10 MINUTE) AND {feed_filter})
    {QUALIFY_LATEST_CHANGE}"""


def _build_catch_up_sql(*load_dates: str) -> str:
    target_sql = _LANDED_HEADERS
    for load_date in load_dates:
        target_sql = build_merge_sql(
            target_sql, load_date, f"arrived_ts < TIMESTAMP '{load_date}'"
        )
    return target_sql


DELTA_LOAD = f"SELECT * EXCLUDE (terminal) FROM ({build_merge_sql(_LANDED_HEADERS, '2025-07-01', DELTA_SYSTEMS_FILTER)})"

DELTA_CATCH_UP = f"""
SELECT {KEY}, status, amount, change_ts, dml_flag, load_ts FROM ({_build_catch_up_sql("2025-05-01", "2025-06-01", "2025-07-01")})
"""

LOAD_MERGE_PURGE = f"""
SELECT {KEY}, doc_type, doc_date, status, amount, change_ts, dml_flag
FROM ({build_merge_sql(_LANDED_HEADERS + " WHERE doc_date >= DATE '2023-05-01' AND doc_type <> 'TEST'", "2025-07-01")})
WHERE (doc_date < DATE '2023-05-01' OR doc_type = 'TEST') IS NOT TRUE
"""

_WATERMARKS_CTE = """marks AS (
    SELECT source_system, max(change_ts) AS mark, max(change_ts) - INTERVAL 10 MINUTE AS read_from
    FROM doc_headers GROUP BY ALL)"""

CHANGES_SINCE_MARK = f"""
WITH {_WATERMARKS_CTE}
SELECT change_seq, {KEY}, status, amount, change_ts, dml_flag
FROM doc_history LEFT JOIN marks USING (source_system)
WHERE mark IS NULL OR change_ts >= read_from
"""

TRIAL_DELTA_LOAD = f"""
WITH candidates AS (SELECT DISTINCT * FROM ({CHANGES_SINCE_MARK}) WHERE change_ts IS NOT NULL),
capped AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY source_system ORDER BY change_ts, change_seq) <= 500)
SELECT {KEY}, change_seq, c.status, c.amount, c.change_ts, dml_flag, h.doc_id IS NULL AS is_insert
FROM (SELECT * FROM capped {QUALIFY_LATEST_CHANGE}) c LEFT JOIN doc_headers h USING ({KEY})
WHERE (h.change_ts > c.change_ts) IS NOT TRUE
"""

DELTA_BACKLOG = f"""
WITH {_WATERMARKS_CTE}
SELECT source_system, mark, read_from,
       count(change_seq) FILTER (change_ts IS NULL) AS untimed,
       count(*) FILTER (change_ts < read_from) AS skipped,
       count(*) FILTER (change_ts BETWEEN read_from AND mark) AS reread,
       count(change_ts) FILTER (mark IS NULL OR change_ts > mark) AS fresh,
       count(DISTINCT (client, doc_id)) FILTER (change_ts >= coalesce(read_from, change_ts)) AS touched_docs,
       greatest(mark, max(change_ts)) AS next_mark
FROM (SELECT DISTINCT * FROM doc_history) FULL JOIN marks USING (source_system)
GROUP BY source_system, mark, read_from
"""

LATEST_CHANGE_PER_KEY = f"""
SELECT * EXCLUDE (terminal, arrived_ts), count(*) OVER (PARTITION BY {KEY}) AS change_count
FROM (SELECT DISTINCT * FROM doc_history) {QUALIFY_LATEST_CHANGE}
"""

UPSERT_ACTIONS = f"""
WITH compared AS (
    SELECT {KEY}, t, c,
           CASE WHEN t.doc_id IS NULL THEN 'inserted'
                WHEN c.doc_id IS NULL THEN 'untouched'
                WHEN t.change_ts > coalesce(c.change_ts, '-infinity') THEN 'kept_newer'
                ELSE 'replaced' END AS outcome,
           outcome IN ('inserted', 'replaced') AS applied
    FROM doc_headers t FULL JOIN (SELECT * FROM doc_history {QUALIFY_LATEST_CHANGE}) c USING ({KEY}))
SELECT {KEY}, outcome, if(applied, c.status, t.status) AS status, if(applied, c.amount, t.amount) AS amount,
       if(applied, c.change_ts, t.change_ts) AS change_ts, if(applied, c.dml_flag, NULL) AS dml_flag
FROM compared
"""

_WITH_NIGHTLY_MARKS = f"""
SELECT change_seq, {KEY}, change_ts, arrived_ts,
       max(change_ts) OVER (PARTITION BY source_system ORDER BY arrived_ts::DATE
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark,
       row_number() OVER (PARTITION BY {KEY} ORDER BY change_ts DESC NULLS LAST, change_seq DESC) = 1 AS is_newest
FROM (SELECT DISTINCT * FROM doc_history)
"""

MISSED_LATE_CHANGES = (
    f"SELECT * FROM ({_WITH_NIGHTLY_MARKS}) WHERE change_ts < mark - INTERVAL 10 MINUTE"
)

LOOKBACK_TRADEOFF = f"""
SELECT source_system, lookback_minutes,
       count(*) FILTER (change_ts < mark - to_minutes(lookback_minutes)) AS missed_changes,
       count(*) FILTER (change_ts < mark - to_minutes(lookback_minutes) AND is_newest) AS stale_keys
FROM ({_WITH_NIGHTLY_MARKS}), unnest([0, 10, 60, 1440, 10080, 43200]) AS lengths(lookback_minutes)
WHERE change_ts < mark
GROUP BY ALL
"""

SNAPSHOT_DRIFT = f"""
SELECT {KEY},
       CASE WHEN s.doc_id IS NULL THEN 'missing_in_snapshot'
            WHEN s.change_ts > coalesce(f.change_ts, '-infinity') THEN 'snapshot_newer'
            WHEN f.change_ts > coalesce(s.change_ts, '-infinity') THEN 'snapshot_older'
            WHEN s.status IS DISTINCT FROM f.status OR s.amount IS DISTINCT FROM f.amount
              OR s.vendor_no IS DISTINCT FROM f.vendor_no OR s.changed_by IS DISTINCT FROM f.changed_by
            THEN 'values_differ' END AS verdict,
       s.change_ts AS snapshot_ts, f.change_ts AS feed_ts
FROM (SELECT * FROM doc_history WHERE arrived_ts < TIMESTAMP '2025-04-01' {QUALIFY_LATEST_CHANGE}) f
LEFT JOIN doc_headers s USING ({KEY})
WHERE verdict IS NOT NULL
"""

VERSION_HISTORY = f"""
SELECT change_seq, {KEY}, row_number() OVER w AS version_no, change_ts AS valid_from,
       lead(change_ts) OVER w AS valid_to, valid_to IS NULL AND dml_flag IS DISTINCT FROM 'D' AS is_current,
       status, amount, dml_flag
FROM (SELECT DISTINCT * FROM doc_history WHERE change_ts IS NOT NULL)
WINDOW w AS (PARTITION BY {KEY} ORDER BY change_ts, change_seq)
"""

STATE_AT_MONTH_ENDS = f"""
WITH states AS (
    SELECT * FROM doc_history
    JOIN generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) AS months(cutoff)
      ON change_ts < cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, {KEY} ORDER BY change_ts DESC, change_seq DESC) = 1)
SELECT cutoff, source_system, status, count(*) AS doc_count, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM states WHERE dml_flag IS DISTINCT FROM 'D' GROUP BY ALL
"""
