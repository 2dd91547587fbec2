"""DuckDB SQL equivalent of ``nightly_upkeep``. It merges and purges whole tables rather than partitions."""

_KEY = "source_system, client_no, doc_id, line_no"
_LINE_COLUMNS = f"{_KEY}, quantity, net_value, delivery_date, deletion_flag"


def _build_nightly_ctes(day: int) -> str:
    run_ts = f"TIMESTAMP '2025-04-0{day}'"
    previous_cte = f"lines_{day - 1}"
    return f"""
newest_{day} AS (
    SELECT {_LINE_COLUMNS}, change_ts, dml_flag, {run_ts} AS load_ts FROM line_history
    LEFT JOIN (SELECT source_system, max(change_ts) AS mark FROM {previous_cte} GROUP BY ALL) USING (source_system)
    WHERE arrived_ts < {run_ts} AND (mark IS NULL OR change_ts >= mark - INTERVAL 10 MINUTE)
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY change_ts DESC NULLS LAST, change_seq DESC) = 1),
applied_{day} AS MATERIALIZED (
    SELECT n.* FROM newest_{day} n
    LEFT JOIN (SELECT {_KEY}, max(change_ts) AS stored_ts FROM {previous_cte} GROUP BY ALL) USING ({_KEY})
    WHERE stored_ts IS NULL OR change_ts >= stored_ts),
merged_{day} AS MATERIALIZED (
    SELECT *, (delivery_date < {run_ts} - INTERVAL 25 MONTH) IS TRUE AS is_aged
    FROM (FROM {previous_cte} ANTI JOIN applied_{day} USING ({_KEY}) UNION ALL FROM applied_{day})),
lines_{day} AS MATERIALIZED (SELECT * EXCLUDE (is_aged) FROM merged_{day} WHERE NOT is_aged),
moved_{day} AS (
    SELECT source_system, delivery_date, {run_ts}::DATE AS night FROM (
        FROM applied_{day}
        UNION ALL FROM {previous_cte} SEMI JOIN applied_{day} USING ({_KEY})
        UNION ALL SELECT * EXCLUDE (is_aged) FROM merged_{day} WHERE is_aged))"""


_NIGHTS = range(2, 6)

NIGHTLY_UPKEEP = f"""
WITH lines_1 AS (
    SELECT {_LINE_COLUMNS}, NULL::TIMESTAMP AS change_ts, NULL::VARCHAR AS dml_flag, TIMESTAMP '2025-04-01' AS load_ts
    FROM doc_lines),
{",".join(map(_build_nightly_ctes, _NIGHTS))},
changed AS (
    SELECT source_system, date_trunc('month', delivery_date) AS month, max(night) AS period_changed
    FROM ({" UNION ALL ".join(f"FROM moved_{day}" for day in _NIGHTS)}) GROUP BY ALL)
SELECT l.*, period_changed FROM lines_{_NIGHTS[-1]} l LEFT JOIN changed c
  ON c.source_system = l.source_system AND month IS NOT DISTINCT FROM date_trunc('month', delivery_date)
"""
