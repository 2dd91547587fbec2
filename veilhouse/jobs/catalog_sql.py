"""DuckDB reference queries for the catalog reports."""

from veilhouse.sources.schemas import RULE_FIELDS

_RESTRICTED_TABLES = "('user_accounts', 'user_org', 'departments', 'bot_list')"
_LANDING_TABLE_NAME = (
    "regexp_replace(source_table, '^V_CUSN_', '') || '_' || source_system"
)
_HAS_CONFLICTING_RULES = f"count(DISTINCT [{', '.join(RULE_FIELDS)}]) > 1"

# Table requests with blank rule fields normalized to null.
CLEAN_REQUESTS = f"""
SELECT * REPLACE ({", ".join(f"if(trim({field}, ' ') = '', NULL, {field}) AS {field}" for field in RULE_FIELDS)})
FROM table_requests
"""

READ_COLUMN_POLICIES = """
SELECT DISTINCT source_system, table_name, column_name, column_pos, p.is_key IS NOT DISTINCT FROM 'X' AS is_key,
       p.not_required IS NOT DISTINCT FROM 'X' AS not_required, coalesce(p.mask_class, 0) AS mask_class,
       CASE WHEN coalesce(p.mask_class, 0) IN (0, 4) THEN 'clear'
            WHEN p.mask_class IN (1, 2, 3, 5, 6) THEN 'masked' ELSE 'rejected' END AS treatment
FROM column_policies p
"""

TABLE_SPECS = f"""
WITH rules AS (
    SELECT source_system, table_name, count(DISTINCT use_case) AS use_case_count, {_HAS_CONFLICTING_RULES} AS has_conflict,
           {", ".join(f"if(has_conflict, NULL, max(r.{field})) AS {field}" for field in RULE_FIELDS)}
    FROM ({CLEAN_REQUESTS}) r GROUP BY source_system, table_name),
lists AS (
    SELECT source_system, table_name,
           string_agg(column_name, ',' ORDER BY column_pos NULLS LAST, column_name) FILTER (is_key) AS key_names,
           string_agg(column_name || ':' || mask_class, ',' ORDER BY column_pos NULLS LAST, column_name) AS all_names
    FROM ({READ_COLUMN_POLICIES}) GROUP BY ALL)
SELECT rules.*, coalesce(key_names, '') AS key_columns, coalesce(all_names, '') AS column_list
FROM rules LEFT JOIN lists USING (source_system, table_name)
"""

EXTRACTION_COLUMNS = f"""
WITH lists AS (
    SELECT source_system, table_name, NOT bool_or(not_required) AS all_columns,
           coalesce(list(column_name ORDER BY column_pos NULLS LAST, column_name) FILTER (
               column_name IS NOT NULL AND (NOT not_required OR is_key OR column_name = 'change_ts')), []) AS needed
    FROM ({READ_COLUMN_POLICIES}) GROUP BY ALL)
SELECT source_system, table_name, 'full' AS load_kind, all_columns,
       if(all_columns, NULL, coalesce(array_to_string(needed, ','), '')) AS column_list
FROM lists
UNION ALL
SELECT source_system, table_name, 'delta', all_columns, if(all_columns, NULL, array_to_string(
       needed || list_filter(['change_ts', 'dml_flag'], lambda extra: NOT list_contains(needed, extra)), ','))
FROM lists
"""

SENSITIVE_TABLES = """
SELECT source_system, table_name, count(DISTINCT column_name) AS masked_columns
FROM column_policies
WHERE mask_class IN (1, 2, 3, 5, 6) AND not_required IS DISTINCT FROM 'X'
  AND left(column_name, 1) NOT IN ('/', '_') AND column_name <> 'change_ts'
GROUP BY ALL
"""

CATALOG_FINDINGS = f"""
WITH requests AS ({CLEAN_REQUESTS})
SELECT source_system, table_name, 'conflict' AS finding FROM requests GROUP BY 1, 2 HAVING {_HAS_CONFLICTING_RULES}
UNION SELECT source_system, table_name, 'parent_without_delete' FROM requests
      WHERE parent_table IS NOT NULL AND delete_parent_filter IS NULL
UNION SELECT source_system, table_name, 'time_without_delete' FROM requests
      WHERE time_filter IS NOT NULL AND delete_time_filter IS NULL
UNION SELECT source_system, table_name, 'other_without_delete' FROM requests
      WHERE other_filter IS NOT NULL AND delete_filter IS NULL
UNION SELECT source_system, table_name, 'parent_not_requested' FROM requests r
      WHERE parent_table NOT IN (SELECT table_name FROM requests p WHERE p.source_system = r.source_system)
UNION SELECT source_system, table_name, 'no_key' FROM requests
      ANTI JOIN (FROM column_policies WHERE is_key = 'X') USING (source_system, table_name)
UNION SELECT source_system, table_name, 'unknown_class' FROM requests
      SEMI JOIN (FROM column_policies WHERE mask_class NOT BETWEEN 0 AND 6) USING (source_system, table_name)
UNION SELECT source_system, table_name, 'anon_view_missing' FROM requests
      SEMI JOIN ({SENSITIVE_TABLES}) USING (source_system, table_name)
      ANTI JOIN (SELECT source_system, unnest(anon_tables) AS table_name FROM source_systems)
      USING (source_system, table_name)
"""

SYSTEMS_BY_USE_CASE = """
SELECT use_case, source_system, count(DISTINCT table_name) AS table_count, count(s.source_system) > 0 AS is_registered,
       bool_or(s.prefixed_names IS NOT DISTINCT FROM 1) AS prefixed_names,
       bool_or(s.has_delta IS NOT DISTINCT FROM 1) AS has_delta,
       bool_or(s.has_timezone IS NOT DISTINCT FROM 1) AS has_timezone,
       bool_or(s.has_filter IS NOT DISTINCT FROM 1) AS has_filter
FROM table_requests LEFT JOIN source_systems s USING (source_system)
GROUP BY 1, 2
"""

LANDED_IN_SCOPE = f"""
SELECT DISTINCT use_case, source_system, source_table, {_LANDING_TABLE_NAME} AS landing_table,
       list_contains(landed_tables, landing_table) IS TRUE AS is_landed
FROM table_requests LEFT JOIN source_systems USING (source_system)
"""

DRY_RUN_PLAN = f"""
WITH t AS (SELECT *, {_LANDING_TABLE_NAME} AS n FROM table_requests JOIN source_systems USING (source_system))
SELECT source_system, 1 AS step_id, if(table_name = 'bot_list', 'BOTLIST_' || source_system, n) AS object_name,
       source_table AS reads_from FROM t
UNION SELECT source_system, 2, n, NULL FROM t WHERE has_delta = 1 AND list_contains(landed_tables, n)
UNION SELECT source_system, 3, n, regexp_replace(source_table, '^V_CUSN_', 'V_HIST_') FROM t
      WHERE has_delta = 1 AND list_contains(landed_tables, n)
UNION SELECT source_system, 4, n, NULL FROM t
      WHERE has_filter = 1 AND trim(concat(parent_table, time_filter, delete_filter), ' ') <> ''
UNION SELECT source_system, 5, 'Z_TIMEZONES_' || source_system, NULL FROM source_systems WHERE has_timezone = 1
UNION SELECT source_system, 6, n || '_PERF', NULL FROM t WHERE table_name NOT IN {_RESTRICTED_TABLES}
UNION SELECT source_system, 7, n || '_ANON', NULL FROM t
      WHERE table_name NOT IN {_RESTRICTED_TABLES} AND list_contains(anon_tables, table_name)
"""

RECONCILE_OBJECTS = f"""
WITH wanted AS (
    SELECT DISTINCT source_system, if(table_name = 'bot_list', 'BOTLIST_' || source_system, {_LANDING_TABLE_NAME}) AS object_name
    FROM table_requests SEMI JOIN source_systems USING (source_system)),
existing AS (SELECT DISTINCT source_system, unnest(landed_tables) AS object_name FROM source_systems)
SELECT run_mode, source_system, object_name,
       CASE WHEN existing.object_name IS NULL THEN 'create'
            WHEN wanted.object_name IS NULL THEN if(run_mode = 'RECREATE', 'drop', 'keep')
            ELSE if(run_mode = 'ADD', 'keep', 'replace') END AS decision
FROM wanted FULL JOIN existing USING (source_system, object_name), unnest(['ADD', 'UPDATE', 'RECREATE']) AS m(run_mode)
WHERE object_name IS NOT NULL
"""

USE_CASE_GRANTS = f"""
WITH t AS (
    SELECT *, table_name || '_' || source_system AS n,
           table_name NOT IN {_RESTRICTED_TABLES} AND list_contains(landed_tables, n) AS shareable
    FROM table_requests JOIN source_systems USING (source_system))
SELECT use_case, source_system, n || '_PERF' AS view_name, 'redacted' AS view_kind, table_name FROM t WHERE shareable
UNION SELECT use_case, source_system, n || '_ANON', 'anonymized', table_name
      FROM t SEMI JOIN ({SENSITIVE_TABLES}) USING (source_system, table_name) WHERE shareable
UNION SELECT use_case, source_system, 'Z_TIMEZONES_' || source_system, 'timezones', NULL FROM t WHERE has_timezone = 1
"""

STALE_VIEWS = f"""
SELECT use_case, object_name, use_case IN (SELECT use_case FROM table_requests) AS use_case_active
FROM (
    SELECT use_case, object_name FROM (SELECT unnest(published_objects, recursive := true) FROM source_systems)
    WHERE object_type = 'VIEW' AND use_case IS NOT NULL AND object_name IS NOT NULL
    EXCEPT SELECT use_case, view_name FROM ({USE_CASE_GRANTS}))
"""

TABLE_DEPENDENCY_ORDER = f"""
WITH RECURSIVE requested AS (SELECT DISTINCT source_system, table_name FROM table_requests),
links AS (
    SELECT DISTINCT r.source_system, r.table_name, parent_table FROM ({CLEAN_REQUESTS}) r
    JOIN requested p ON p.source_system = r.source_system AND p.table_name = parent_table),
walks AS (
    SELECT source_system, table_name, table_name AS ancestor, 0 AS hops FROM requested
    UNION
    SELECT w.source_system, w.table_name, parent_table, hops + 1
    FROM walks w JOIN links l ON l.source_system = w.source_system AND l.table_name = ancestor
    WHERE hops <= (SELECT count(*) FROM links))
SELECT source_system, table_name, if(max(hops) > (SELECT count(*) FROM links), NULL, max(hops)) AS depth,
       count(DISTINCT ancestor) - 1 AS ancestor_count, bool_or(ancestor = table_name AND hops > 0) AS in_cycle
FROM walks GROUP BY 1, 2
"""
