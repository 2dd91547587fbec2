"""DuckDB reference queries for the masking jobs, using lookups against the raw identity tables."""

from veilhouse.jobs.deltas_sql import DELTA_LOAD


def is_bot(column: str) -> str:
    """Return a SQL predicate that checks whether ``r.<column>`` is in the bot list."""
    return f"EXISTS (SELECT 1 FROM bot_list WHERE bot_user_id = r.{column})"


def user_context(column: str, client_column: str = "client") -> dict[str, str]:
    """Return a SQL expression for each attribute of the user in ``r.<column>``."""
    client_match = f"x.source_system = r.source_system AND x.client = r.{client_column}"
    user_match = f"{client_match} AND x.user_id = r.{column}"
    account_type = f"(SELECT max(user_type) FROM user_accounts x WHERE {user_match})"
    return {
        "account_type": account_type,
        "is_visible": f"({is_bot(column)} OR ({account_type} <> 'A' AND trim({account_type}, ' ') <> '') IS TRUE)",
        "timezone": f"""coalesce((SELECT max(tzone) FROM user_accounts x WHERE {user_match}),
                                 (SELECT max(default_tzone) FROM client_zones x WHERE {client_match}))""",
        "user_type": f"if({is_bot(column)}, 'R', {account_type})",
        "cost_center": f"(SELECT max(cost_center) FROM user_org x WHERE {user_match})",
        "department": f"""(SELECT max(department)
                           FROM user_org x JOIN departments USING (source_system, client, addr_no, person_no)
                           WHERE {user_match} AND addr_version = ' ')""",
    }


def masked_user(column: str, client_column: str = "client") -> str:
    """Return the SQL expression that masks a user column under mask class 2 or 3."""
    return f"if({user_context(column, client_column)['is_visible']}, r.{column}, NULL) AS {column}"


def context_columns(column: str, with_org: bool, client_column: str = "client") -> str:
    """Return the SQL for the user attribute columns derived by mask class 2, or class 3 if ``with_org`` is set."""
    attributes = [
        "timezone",
        "user_type",
        *(["cost_center", "department"] if with_org else []),
    ]
    return ", ".join(
        f"{user_context(column, client_column)[attr]} AS {attr}_{column}"
        for attr in attributes
    )


_UNMASKED_HEADER_COLUMNS = """doc_id, source_system, client, doc_type, company_code, fiscal_year, doc_date, status, amount,
    ref_doc_id, ext_ref, change_ts"""

_ANONYMIZED_HEADER_COLUMNS = f"""{_UNMASKED_HEADER_COLUMNS}, NULL::VARCHAR AS note,
    {masked_user("created_by")}, {masked_user("changed_by")},
    if({is_bot("approved_by")}, r.approved_by, NULL) AS approved_by, sha1(r.vendor_no) AS vendor_no,
    {context_columns("created_by", False)}, {context_columns("changed_by", True)},
    if({is_bot("approved_by")}, 'R', 'A') AS user_type_approved_by"""

REDACTED_HEADERS = f"""
SELECT {_UNMASKED_HEADER_COLUMNS}, NULL::VARCHAR AS created_by, NULL::VARCHAR AS changed_by, NULL::VARCHAR AS note,
       NULL::VARCHAR AS approved_by, NULL::VARCHAR AS vendor_no, TIMESTAMP '2025-04-01' AS load_ts
FROM doc_headers
"""

ANONYMIZED_HEADERS = f"SELECT {_ANONYMIZED_HEADER_COLUMNS}, TIMESTAMP '2025-04-01' AS load_ts FROM doc_headers r"

REFRESH_ANONYMIZED = (
    f"SELECT {_ANONYMIZED_HEADER_COLUMNS}, load_ts, dml_flag FROM ({DELTA_LOAD}) r"
)

ANONYMIZED_LINES = f"""
SELECT doc_id, source_system, client_no, line_no, material, plant, quantity, net_value, delivery_date, deletion_flag,
       NULL::VARCHAR AS line_text, {masked_user("received_by", "client_no")},
       {masked_user("requested_by", "client_no")}, sha1(r.shipper_no) AS shipper_no,
       {context_columns("received_by", False, "client_no")}, {context_columns("requested_by", True, "client_no")},
       TIMESTAMP '2025-04-01' AS load_ts
FROM doc_lines r
"""

MASK_WIDE_POLICY = f"""
SELECT change_seq, source_system, client, doc_id,
       {masked_user("created_by")}, {masked_user("changed_by")}, {masked_user("approved_by")},
       {context_columns("created_by", True)}, {context_columns("changed_by", True)},
       {context_columns("approved_by", True)}
FROM doc_history r
"""

MASK_WITHOUT_CLIENT = f"""
SELECT change_seq, if({is_bot("changed_by")}, r.changed_by, NULL) AS changed_by, sha1(r.doc_id::VARCHAR) AS doc_id,
       sha1(r.ref_doc_id::VARCHAR) AS ref_doc_id, sha1(r.vendor_no) AS vendor_no, sha1(r.note) AS note,
       if({is_bot("changed_by")}, 'R', 'A') AS user_type_changed_by
FROM doc_history r
"""

_USER_CONTEXT = user_context("user_id")

USER_DIRECTORY = f"""
SELECT source_system, client, user_id, has_account, {_USER_CONTEXT["user_type"]} AS user_type,
       {_USER_CONTEXT["is_visible"]} AS is_visible, {_USER_CONTEXT["timezone"]} AS timezone,
       {_USER_CONTEXT["cost_center"]} AS cost_center, {_USER_CONTEXT["department"]} AS department
FROM (
    SELECT source_system, client, user_id, bool_or(is_account) AS has_account
    FROM (SELECT *, true AS is_account FROM user_accounts UNION ALL BY NAME SELECT *, false AS is_account FROM user_org)
    GROUP BY ALL) r
"""

# Flattens the four time zone arrays, keeping element positions, and selects the latest version of each DST rule.
ZONE_CTES = ", ".join(
    [
        f"""flat_{name} AS (
            SELECT source_system, client, unnest({name}, recursive := true), generate_subscripts({name}, 1) AS place
            FROM client_zones)"""
        for name in ("zones", "zone_offsets", "dst_rules", "dst_versions")
    ]
    + [
        """newest_versions AS (
            SELECT * FROM flat_dst_versions QUALIFY row_number() OVER (
                PARTITION BY source_system, client, dst_rule ORDER BY year_from DESC NULLS LAST, place) = 1)"""
    ]
)

# Joins the time zone `r.tzone` to its UTC offset and DST rules.
ZONE_JOINS = """
LEFT JOIN flat_zones z ON z.source_system = r.source_system AND z.client = r.client AND z.tzone = trim(r.tzone, ' ')
LEFT JOIN flat_zone_offsets o ON o.source_system = r.source_system AND o.client = r.client AND o.zone_rule = z.zone_rule
LEFT JOIN flat_dst_rules d ON d.source_system = r.source_system AND d.client = r.client AND d.dst_rule = z.dst_rule
LEFT JOIN newest_versions v ON v.source_system = r.source_system AND v.client = r.client AND v.dst_rule = d.dst_rule
"""


def hours(column: str) -> str:
    """Return a SQL expression that converts an HHMMSS column to hours."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{6}}')
        THEN {column}[1:2]::INT + {column}[3:4]::INT / 60 + {column}[5:6]::INT / 3600 END"""


TIMEZONE_DIMENSION = f"""
WITH {ZONE_CTES}
SELECT DISTINCT r.tzone, r.source_system, r.client,
       CASE utc_sign WHEN '+' THEN 1 WHEN '-' THEN -1 END * {hours("utc_diff")} AS utc_hours,
       d.dst_rule, {hours("dst_diff")} AS dst_hours, v.dst_rule AS version_dst_rule, year_from,
       month_from, if(v.weekday_from = '1', '7', v.weekday_from) AS weekday_from, week_from, time_from,
       month_to, if(v.weekday_to = '1', '7', v.weekday_to) AS weekday_to, week_to, time_to, user_indicator
FROM (
    SELECT source_system, client, tzone, '999' AS user_indicator FROM user_accounts
    UNION SELECT source_system, client, default_tzone, NULL FROM client_zones) r
{ZONE_JOINS}
WHERE r.tzone IS NOT NULL AND r.source_system IN (SELECT source_system FROM source_systems WHERE has_timezone = 1)
"""
