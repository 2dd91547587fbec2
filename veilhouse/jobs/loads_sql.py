"""DuckDB reference queries for the full load jobs."""

FULL_LOAD_HEADERS = """
SELECT * EXCLUDE (terminal), TIMESTAMP '2025-04-01' AS load_ts
FROM doc_headers
WHERE doc_date >= DATE '2023-05-01' AND doc_type <> 'TEST'
"""

FULL_LOAD_LINES_BY_PARENT = """
SELECT * EXCLUDE (bin_code), TIMESTAMP '2025-04-01' AS load_ts
FROM doc_lines l
WHERE deletion_flag IS DISTINCT FROM 'X' AND EXISTS (
    SELECT 1 FROM doc_headers h
    WHERE h.source_system = l.source_system AND h.client = l.client_no AND h.doc_id = l.doc_id
      AND h.doc_date >= DATE '2023-05-01')
"""

RELOAD_AND_SWAP = """
SELECT 'live' AS table_role, source_system, client, doc_id, doc_date, status, amount, 3 AS load_no
FROM doc_headers WHERE doc_date >= DATE '2024-05-01'
UNION ALL
SELECT 'previous', source_system, client, doc_id, doc_date, status, amount, 2
FROM doc_headers WHERE doc_date >= DATE '2023-05-01'
"""

EXTEND_LANDING_TABLES = """
SELECT source_system, has_delta IS NOT DISTINCT FROM 1 AS has_dml_flag,
       CASE WHEN has_delta = 1 THEN 1 ELSE 0 END AS added_columns, count(*) AS row_count,
       CASE WHEN has_delta = 1 THEN 0::BIGINT END AS flagged_rows
FROM doc_headers LEFT JOIN source_systems USING (source_system)
GROUP BY source_system, has_delta
"""

TRIAL_FULL_LOAD = """
WITH qualifying AS (
    SELECT source_system, client, doc_id, doc_date, status, amount
    FROM doc_headers WHERE doc_date >= DATE '2024-05-01')
SELECT 0 AS row_cap, * FROM qualifying
UNION ALL
SELECT 100, * FROM qualifying QUALIFY row_number() OVER (PARTITION BY source_system ORDER BY client, doc_id) <= 100
"""

LOAD_WITH_PREDECESSORS = """
WITH RECURSIVE walk AS (
    SELECT source_system, client, doc_id, doc_date, ref_doc_id, [doc_id] AS seen
    FROM doc_headers WHERE doc_date >= DATE '2024-05-01'
    UNION ALL
    SELECT h.source_system, h.client, h.doc_id, h.doc_date, h.ref_doc_id, list_append(seen, h.doc_id)
    FROM walk w JOIN doc_headers h
      ON h.source_system = w.source_system AND h.client = w.client AND h.doc_id = w.ref_doc_id
    WHERE NOT list_contains(seen, h.doc_id))
SELECT source_system, client, doc_id, doc_date, ref_doc_id, (min(len(seen)) - 1)::INT AS distance
FROM walk GROUP BY ALL
"""

HORIZON_FILTER = """
SELECT source_system, horizon_months, start_date, start_year, year_list, count(*) AS total_rows,
       count(*) FILTER (doc_date >= start_date) AS rows_by_date,
       count(*) FILTER (fiscal_year >= start_year) AS rows_by_start_year,
       count(*) FILTER (list_contains(string_split(year_list, ','), fiscal_year)) AS rows_by_year_list
FROM doc_headers, (VALUES
    (13, DATE '2024-05-01', '2024', '2024,2025'),
    (25, DATE '2023-05-01', '2023', '2023,2024,2025'),
    (31, DATE '2022-11-01', '2022', '2022,2023,2024,2025')) AS h(horizon_months, start_date, start_year, year_list)
GROUP BY ALL
"""
