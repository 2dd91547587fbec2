"""DuckDB reference queries for the reports with exact results."""

from veilhouse.jobs.catalog_sql import READ_COLUMN_POLICIES
from veilhouse.jobs.deltas_sql import KEY
from veilhouse.jobs.masking_sql import (
    USER_DIRECTORY,
    ZONE_JOINS,
    ZONE_CTES,
    hours,
    is_bot,
    user_context,
)

_AUTHOR_CONTEXT = user_context("changed_by")
_TIMED_CHANGES = "(SELECT DISTINCT * FROM doc_history WHERE change_ts IS NOT NULL)"

SOURCE_INTEGRITY = f"""
WITH lines AS (SELECT *, client_no AS client FROM doc_lines), found AS (
    SELECT source_system, 'repeated_lines' AS check_name FROM (FROM lines EXCEPT ALL SELECT DISTINCT * FROM lines)
    UNION ALL SELECT source_system, 'repeated_changes'
    FROM (FROM doc_history EXCEPT ALL SELECT DISTINCT * FROM doc_history)
    UNION ALL SELECT source_system, 'orphan_lines'
    FROM (SELECT DISTINCT * FROM lines) ANTI JOIN doc_headers USING ({KEY})
    UNION ALL SELECT source_system, 'headers_without_lines' FROM doc_headers ANTI JOIN lines USING ({KEY})
    UNION ALL SELECT source_system, 'dangling_refs'
    FROM (SELECT source_system, client, ref_doc_id AS doc_id FROM doc_headers WHERE ref_doc_id IS NOT NULL)
    ANTI JOIN doc_headers USING ({KEY})
    UNION ALL SELECT source_system, 'changes_without_origin' FROM (
        SELECT {KEY} FROM doc_history EXCEPT SELECT {KEY} FROM doc_headers
        EXCEPT SELECT {KEY} FROM doc_history WHERE dml_flag = 'I')),
checks AS (
    SELECT source_system, unnest(['repeated_lines', 'repeated_changes', 'orphan_lines', 'headers_without_lines',
                                  'dangling_refs', 'changes_without_origin']) AS check_name
    FROM (SELECT source_system FROM doc_headers UNION SELECT source_system FROM lines
          UNION SELECT source_system FROM doc_history))
SELECT source_system, check_name, count(found.check_name) AS violations
FROM checks LEFT JOIN found USING (source_system, check_name) GROUP BY 1, 2
"""

ZONE_COVERAGE = """
SELECT source_system, client, coalesce(tzone, default_tzone) AS timezone, tzone IS NULL AS is_default,
       count(*) AS accounts,
       list_contains(list_transform(zones, lambda z: z.tzone), trim(coalesce(tzone, default_tzone), ' ')) IS TRUE
       AS is_known
FROM (SELECT DISTINCT * FROM user_accounts) LEFT JOIN client_zones USING (source_system, client)
GROUP BY 1, 2, 3, 4, 6
"""

MASKING_COVERAGE = f"""
WITH cells AS (
    SELECT source_system, client, unnest(['created_by', 'changed_by', 'approved_by']) AS column_name,
           unnest([created_by, changed_by, approved_by]) AS user_id
    FROM doc_headers),
classified AS (
    SELECT r.*, CASE WHEN coalesce(trim(r.user_id, ' '), '') = '' THEN 'empty' WHEN {is_bot("user_id")} THEN 'bot'
                     WHEN a.user_id IS NULL THEN 'unknown' WHEN user_type = 'A' THEN 'person'
                     WHEN coalesce(trim(user_type, ' '), '') = '' THEN 'untyped' ELSE 'technical' END AS outcome
    FROM cells r LEFT JOIN (SELECT DISTINCT * FROM user_accounts) a USING (source_system, client, user_id))
SELECT source_system, column_name, outcome, count(*) AS row_count, count(DISTINCT user_id) AS distinct_values
FROM classified GROUP BY ALL
"""

_MASKED_ACCOUNTS = (
    f"(SELECT * FROM ({USER_DIRECTORY}) WHERE has_account AND NOT is_visible)"
)

CLEAR_TEXT_LEAKS = f"""
SELECT {KEY}, count(DISTINCT word) AS leaked_words
FROM (SELECT {KEY}, unnest(string_split(lower(ext_ref), ' ')) AS word FROM doc_headers)
JOIN (SELECT source_system, client, lower(user_id) AS word FROM {_MASKED_ACCOUNTS}) USING (source_system, client, word)
WHERE word <> '' GROUP BY ALL
"""

SMALL_CONTEXT_GROUPS = f"""
SELECT source_system, client, timezone, user_type, cost_center, department,
       count(DISTINCT user_id) AS accounts, count(DISTINCT change_seq) AS changes
FROM {_MASKED_ACCOUNTS} JOIN (SELECT *, changed_by AS user_id FROM doc_history) USING (source_system, client, user_id)
GROUP BY ALL HAVING accounts < 5
"""


def _build_dst_transition_sql(boundary: str) -> str:
    """Build SQL that finds a DST transition timestamp by enumerating the days of the month."""
    month_start = f"make_date(year(standard), try_cast(month_{boundary} AS INT), 1)"
    month_days = (
        f"generate_series({month_start}, last_day({month_start}), INTERVAL 1 DAY)"
    )
    return f"""CASE WHEN regexp_full_match(month_{boundary} || '/' || weekday_{boundary} || '/' || week_{boundary},
                                           '(0[1-9]|1[0-2])/[1-7]/[1-5]')
        THEN list_filter({month_days}, lambda d: (dayofweek(d) + 1)::VARCHAR = weekday_{boundary})
             [if(week_{boundary} = '5', -1, try_cast(week_{boundary} AS INT))]
             + to_seconds(round({hours(f"time_{boundary}")} * 3600)) END"""


LOCAL_CHANGE_TIMES = f"""
WITH {ZONE_CTES},
changes AS (
    SELECT DISTINCT change_seq, source_system, client, change_ts, {_AUTHOR_CONTEXT["timezone"]} AS tzone FROM doc_history r),
resolved AS (
    SELECT change_seq, r.tzone, v.*, to_seconds(round({hours("dst_diff")} * 3600)) AS shift,
           change_ts + to_seconds(round(CASE utc_sign WHEN '+' THEN 3600 WHEN '-' THEN -3600 END * {hours("utc_diff")}))
           AS standard
    FROM changes r {ZONE_JOINS}
    QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY z.place, o.place, d.place) = 1),
periods AS (SELECT *, {_build_dst_transition_sql("from")} AS starts, {_build_dst_transition_sql("to")} - shift AS ends FROM resolved)
SELECT change_seq, tzone AS timezone,
       CASE WHEN standard IS NULL THEN NULL WHEN starts IS NULL OR ends IS NULL THEN false
            WHEN starts > ends THEN standard >= starts OR standard < ends
            ELSE standard >= starts AND standard < ends END AS is_dst,
       if(is_dst, standard + shift, standard) AS local_ts
FROM periods
"""

AUTOMATION_RATE = f"""
SELECT source_system, date_trunc('month', change_ts)::DATE AS month_start, department, count(*) AS changes,
       count(*) FILTER (by_bot) AS bot_changes, count(*) FILTER (is_visible AND NOT by_bot) AS technical_changes,
       count(*) FILTER (NOT is_visible) AS hidden_changes, count(*) FILTER (is_visible) / count(*) AS automation_rate
FROM (
    SELECT *, {is_bot("changed_by")} AS by_bot, {_AUTHOR_CONTEXT["is_visible"]} AS is_visible,
           {_AUTHOR_CONTEXT["department"]} AS department
    FROM {_TIMED_CHANGES} r)
GROUP BY 1, 2, 3
"""

DEPARTMENT_HANDOVERS = f"""
WITH pairs AS (
    SELECT {KEY}, lag(department) OVER w AS from_department, department AS to_department,
           epoch(change_ts - lag(change_ts) OVER w) AS waited
    FROM (SELECT *, {_AUTHOR_CONTEXT["department"]} AS department FROM {_TIMED_CHANGES} r)
    WINDOW w AS (PARTITION BY {KEY} ORDER BY change_ts, change_seq))
SELECT source_system, from_department, to_department, count(*) AS handovers,
       count(DISTINCT (client, doc_id)) AS doc_count, avg(waited) AS mean_wait_seconds
FROM pairs WHERE from_department <> to_department GROUP BY ALL
"""

SPEND_BY_PSEUDONYM = f"""
SELECT sha1(vendor_no) AS vendor_pseudonym, count(DISTINCT ({KEY})) AS doc_count, count(*) AS line_count,
       sum(net_value)::DECIMAL(25, 2) AS total_net_value, count(*) FILTER (shipper_no = vendor_no) AS own_shipments
FROM (SELECT DISTINCT *, client_no AS client FROM doc_lines) JOIN doc_headers USING ({KEY})
GROUP BY vendor_no
"""

PSEUDONYM_EXPOSURE = f"""
WITH cells AS (
    SELECT 'doc_headers' AS table_name, * FROM (
        UNPIVOT (SELECT source_system AS system, COLUMNS(*)::VARCHAR FROM doc_headers) ON * EXCLUDE (system))
    UNION ALL
    SELECT 'doc_lines', * FROM (
        UNPIVOT (SELECT source_system AS system, COLUMNS(*)::VARCHAR FROM doc_lines) ON * EXCLUDE (system))),
shown AS (FROM ({READ_COLUMN_POLICIES}) WHERE table_name IN ('doc_headers', 'doc_lines') AND NOT not_required),
published AS (
    SELECT shown.*, value FROM cells
    JOIN shown ON source_system = system AND shown.table_name = cells.table_name AND column_name = name),
in_clear AS (
    SELECT value FROM published
    WHERE treatment = 'clear' AND column_name IN (SELECT column_name FROM shown WHERE mask_class = 6))
SELECT source_system, table_name, column_name, count(DISTINCT value) AS pseudonyms,
       count(DISTINCT value) FILTER (exposed) AS exposed_pseudonyms, count(*) FILTER (exposed) AS exposed_rows
FROM (SELECT *, value IN (FROM in_clear) AS exposed FROM published WHERE mask_class = 6)
GROUP BY ALL
"""
