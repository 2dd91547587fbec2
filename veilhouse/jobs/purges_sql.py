"""DuckDB reference queries for the purge jobs with fixed rules."""

_HEADER_JOIN_CONDITION = "h.source_system = l.source_system AND h.client = l.client_no AND h.doc_id = l.doc_id"

PURGE_BY_PARENT = f"""
SELECT * FROM doc_lines l WHERE NOT EXISTS (
    SELECT 1 FROM doc_headers h WHERE {_HEADER_JOIN_CONDITION} AND (doc_date < DATE '2023-05-01' OR status = 'CANCELLED'))
"""

PURGE_IN_SEQUENCE = f"""
WITH lines AS (
    SELECT l.*, CASE WHEN deletion_flag = 'X' THEN 1 WHEN status = 'CANCELLED' THEN 2 WHEN quantity <= 0 THEN 4 END
           AS rule_no
    FROM doc_lines l LEFT JOIN doc_headers h ON {_HEADER_JOIN_CONDITION})
SELECT rule_no, 'doc_lines' AS table_name, source_system, client_no AS client, doc_id, line_no
FROM lines WHERE rule_no IS NOT NULL
UNION ALL
SELECT 3, 'doc_headers', source_system, client, doc_id, NULL FROM doc_headers h
WHERE status IN ('CLOSED', 'CANCELLED')
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE {_HEADER_JOIN_CONDITION} AND coalesce(l.rule_no, 4) > 3)
"""

CASCADE_PURGE = """
WITH RECURSIVE documents AS (
    SELECT *, (doc_date < DATE '2022-11-01' OR doc_type = 'TEST') IS TRUE AS is_root FROM doc_headers),
purged AS (
    SELECT source_system, client, doc_id, 0 AS distance, doc_id AS root_doc_id FROM documents WHERE is_root
    UNION ALL
    SELECT d.source_system, d.client, d.doc_id, distance + 1, root_doc_id
    FROM purged p JOIN documents d
      ON d.source_system = p.source_system AND d.client = p.client AND d.ref_doc_id = p.doc_id
    WHERE NOT is_root)
SELECT * FROM purged
"""


def _linked(
    rule_name: str,
    child: str,
    parent: str,
    join_condition: str,
    load_filter: str,
    delete_filter: str,
) -> str:
    key_columns = (
        "client_no AS client, doc_id, line_no"
        if child == "doc_lines"
        else "client, doc_id, NULL"
    )
    return f"""
    SELECT '{rule_name}' AS rule_name, source_system, {key_columns}, EXISTS (FROM {parent} h WHERE {join_condition} AND {delete_filter}) AS purged
    FROM {child} l WHERE EXISTS (FROM {parent} h WHERE {join_condition} AND {load_filter})"""


def _build_range_link_sql(rule_name: str, bounds: str) -> str:
    join_condition = f"h.source_system = l.source_system AND l.doc_id BETWEEN {bounds}"
    delete_filter = "doc_type = 'TEST' AND status = 'CANCELLED'"
    return _linked(
        rule_name,
        "doc_lines",
        "doc_headers",
        join_condition,
        "doc_type = 'RET'",
        delete_filter,
    )


def _build_bot_link_sql(rule_name: str, join_condition: str) -> str:
    return _linked(
        rule_name,
        "doc_headers",
        "bot_list",
        join_condition,
        "true",
        "bot_user_id LIKE 'RPA%'",
    )


_BOT_ID_VARIANTS = "[bot_user_id, lower(bot_user_id), bot_user_id || ' ']"

LOAD_AND_PURGE_BY_ANY_LINK = " UNION ALL ".join(
    [
        _build_range_link_sql("block", "h.doc_id AND h.doc_id + 9"),
        _build_range_link_sql("span", "h.ref_doc_id AND h.doc_id"),
        _build_bot_link_sql("text", "contains(ext_ref, bot_user_id)"),
        _build_bot_link_sql(
            "alternatives",
            f"list_has_any([created_by, changed_by, approved_by], {_BOT_ID_VARIANTS})",
        ),
    ]
)

PURGE_BY_ANY_SQL = f"""
WITH after_2 AS (
    SELECT *, NOT EXISTS (
        FROM user_accounts u
        WHERE u.source_system = h.source_system AND (u.client || user_id = h.client || created_by) IS NOT FALSE) AS gone
    FROM doc_headers h),
headers AS (
    SELECT *, CASE WHEN gone THEN 2 WHEN NOT EXISTS (
        FROM after_2 p
        WHERE NOT p.gone AND p.source_system = h.source_system AND (p.doc_id = h.ref_doc_id) IS NOT FALSE) THEN 3
    END AS filter_no
    FROM after_2 h),
lines AS (
    SELECT *, CASE
        WHEN EXISTS (FROM doc_headers h WHERE {_HEADER_JOIN_CONDITION} AND doc_type = 'TEST') THEN 1
        WHEN NOT EXISTS (
            FROM headers h WHERE h.filter_no IS NULL AND {_HEADER_JOIN_CONDITION} AND (vendor_no = shipper_no) IS NOT FALSE) THEN 4
        WHEN EXISTS (
            FROM (FROM user_accounts NATURAL JOIN user_org) u
            WHERE u.source_system = l.source_system AND client = client_no AND user_id = requested_by
              AND user_type = 'B'
        ) THEN 5
    END AS filter_no
    FROM doc_lines l)
SELECT filter_no, 'doc_lines' AS table_name, source_system, client_no AS client, doc_id, line_no
FROM lines WHERE filter_no IS NOT NULL
UNION ALL
SELECT filter_no, 'doc_headers', source_system, client, doc_id, NULL FROM headers WHERE filter_no IS NOT NULL
"""
