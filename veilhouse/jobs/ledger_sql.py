"""DuckDB reference queries for the ledger jobs."""

# Parses a log entry's timestamp. Null unless the string is a valid timestamp in exactly the expected format.
LOGGED_TIME = """CASE WHEN strftime(try_cast(logged_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = logged_at
    THEN try_cast(logged_at AS TIMESTAMP) END"""


def _split_list_sql(column: str) -> str:
    return f"list_filter(string_split(coalesce({column}, ''), ','), lambda item: item <> '')"


_REQUESTS_CTE = f"""requests AS (
    SELECT entry_no, run_id, nullif(use_case, '') AS asked_use_case, {_split_list_sql("step_list")} AS asked_steps,
           {_split_list_sql("system_list")} AS systems, {_split_list_sql("table_list")} AS source_tables,
           CASE concat(if(asked_use_case IS NULL, '', 'u'), if(systems = [], '', 's'), if(source_tables = [], '', 't'))
                WHEN 'u' THEN 'use_case' WHEN 'us' THEN 'use_case_systems'
                WHEN 'st' THEN 'systems_tables' WHEN 's' THEN 'systems' END AS scope_kind,
           list_filter(if(asked_use_case IS NULL, [1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 6, 7, 8]), lambda step:
               if(asked_steps = [], step NOT IN (4, 5), list_contains(asked_steps, step::VARCHAR))) AS steps,
           entry_no = min(entry_no) OVER (PARTITION BY run_id) AS is_first, {LOGGED_TIME} AS start_time
    FROM run_log WHERE entry = 'request')"""

VALIDATE_RUN_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT entry_no, run_id, scope_kind, coalesce(array_to_string(steps, ','), '') AS effective_steps,
       CASE WHEN NOT is_first THEN 'repeated_id' WHEN scope_kind IS NULL THEN 'bad_scope'
            WHEN steps = [] THEN 'no_steps' ELSE 'accepted' END AS verdict
FROM requests
"""

TABLES_IN_SCOPE = f"""
WITH {_REQUESTS_CTE}
SELECT DISTINCT entry_no, source_system, table_name, source_table
FROM requests JOIN table_requests
  ON (asked_use_case IS NULL OR asked_use_case = use_case)
 AND (systems = [] OR list_contains(systems, source_system))
 AND (source_tables = [] OR list_contains(source_tables, source_table))
WHERE scope_kind IS NOT NULL
"""

RUN_SCOPES = f"""
WITH {_REQUESTS_CTE}, lists AS (
    SELECT run_id, unnest(['step', 'system', 'table', 'use_case']) AS item_kind,
           unnest([asked_steps, systems, source_tables, if(asked_use_case IS NULL, [], [asked_use_case])]) AS items
    FROM requests WHERE is_first)
SELECT run_id, item_kind, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM lists
"""

RECORD_RUNS = f"""
WITH {_REQUESTS_CTE}, planned AS (
    SELECT run_id, unnest(steps) AS step_id, start_time,
           if(systems <> [], systems,
              (SELECT list(DISTINCT source_system) FROM table_requests WHERE use_case = asked_use_case)) AS targets
    FROM requests WHERE is_first AND scope_kind IS NOT NULL)
SELECT DISTINCT run_id, step_id, unnest(targets) AS source_system, false AS completed, start_time FROM planned
"""

APPLY_COMPLETIONS = f"""
SELECT p.run_id, p.step_id, p.source_system, count(entry_no) > 0 AS completed, max({LOGGED_TIME}) AS end_time
FROM ({RECORD_RUNS}) p LEFT JOIN run_log d
  ON d.entry = 'done' AND d.run_id = p.run_id AND d.step_id = p.step_id::VARCHAR
 AND if(coalesce(d.source_system, '') = '', p.step_id = 8, d.source_system = p.source_system)
GROUP BY 1, 2, 3
"""

_STEP_LISTS = """
    coalesce(string_agg(step_id::VARCHAR, ',' ORDER BY step_id) FILTER (NOT completed), '') AS open_steps,
    coalesce(string_agg(step_id::VARCHAR, ',' ORDER BY step_id) FILTER (completed), '') AS finished_steps,
    coalesce(min(step_id) FILTER (NOT completed), -1) AS next_step"""

PENDING_STEPS = f"""
SELECT run_id, {_STEP_LISTS}, sum(open_systems)::BIGINT AS open_units
FROM (
    SELECT run_id, step_id, bool_and(l.completed) AS completed, count(*) FILTER (NOT l.completed) AS open_systems
    FROM ({APPLY_COMPLETIONS}) l GROUP BY 1, 2)
GROUP BY run_id
"""

PENDING_STEPS_BY_SYSTEM = f"""
SELECT run_id, source_system, {_STEP_LISTS}, max(end_time) AS last_end_time FROM ({APPLY_COMPLETIONS}) GROUP BY 1, 2
"""

STEP_DURATIONS = f"""
WITH timed AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY run_id ORDER BY moment, entry_no), moment) AS took
    FROM (SELECT *, {LOGGED_TIME} AS moment FROM run_log) WHERE moment IS NOT NULL)
SELECT step_id, source_system, count(*) AS completions, sum(took)::BIGINT AS total_seconds,
       median(took)::DOUBLE AS median_seconds, max(took) AS max_seconds
FROM timed WHERE entry = 'done' AND took IS NOT NULL GROUP BY ALL
"""
