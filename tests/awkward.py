"""Generate small tables covering the edge cases the schemas allow. All users, documents and rules are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Two system names differ only by case, one is not a valid identifier, and S05 has change records but no snapshot.
SNAPSHOT_SYSTEMS = ["S01", "S02", "S03", "S04", "s01", "S 9'{x}"]
CLIENTS = ["100", "20", ""]
USERS = [*(f"U{number}" for number in range(24)), "u1", "U1 ", "ÖZ1", "", " "]
ZONES = [
    "NORTH",
    "SOUTH",
    "NORTH ",
    "north",
    "TWICE",
    "BROKEN",
    "LOOSE",
    "",
    " ",
    "NOWHERE",
    None,
]
HOT_DOCUMENT_KEY = {"source_system": "S01", "client": "100", "doc_id": 1}

_DATES = [
    date(1950, 1, 1),
    date(2199, 1, 1),
    None,
    date(2025, 1, 5),
    date(2025, 2, 5),
] + [
    start - timedelta(days)
    for start in (date(2022, 11, 1), date(2023, 5, 1), date(2024, 5, 1))
    for days in (0, 1)
]
_HEADER_JOIN_CONDITION = (
    "doc_lines.client_no = doc_headers.client AND doc_headers.doc_id = doc_lines.doc_id"
)


def write_edge_case_tables(output_dir: Path, schemas_from: Path, seed: int = 7) -> None:
    """Write all tables to ``output_dir``, using the schemas of the Parquet files in ``schemas_from``."""
    rng = random.Random(seed)
    schemas = {
        path.stem: pq.read_schema(path) for path in schemas_from.glob("*.parquet")
    }
    tables = {
        "doc_headers": _generate_headers(rng),
        "doc_lines": _with_copies(rng, _generate_lines(rng)),
        "doc_history": _with_copies(rng, _history(rng)),
        **{name: _with_copies(rng, rows) for name, rows in _identities(rng).items()},
        "client_zones": _generate_client_zones(rng),
        "source_systems": _systems(),
        "table_requests": _with_copies(rng, _generate_requests()),
        "column_policies": _with_copies(rng, _policies(rng, schemas)),
        "run_log": _generate_run_log(rng),
        "purge_scripts": pq.read_table(
            schemas_from / "purge_scripts.parquet"
        ).to_pylist(),
    }
    tables["line_history"] = _with_copies(
        rng, _generate_line_history(rng, tables["doc_lines"])
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schemas[name]), output_dir / f"{name}.parquet"
        )


def _with_copies(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_timestamp(rng: random.Random, last_month: int) -> datetime | None:
    """Return a nullable timestamp near a month end or DST transition, so ties and boundary values are common."""
    anchors = [
        datetime(2025, 3, 30, 2),
        *(datetime(2025, month, 1) for month in range(2, last_month + 1)),
    ]
    offset = timedelta(
        minutes=rng.choice([0, 5, 10, 15, 20, 60, 65, 120, rng.randrange(3000)])
    )
    timestamp = (
        rng.choice(anchors)
        - offset
        + timedelta(microseconds=rng.choice([0, 0, 0, -1, 250_000]))
    )
    return None if rng.random() < 0.08 else timestamp


def _random_document(rng: random.Random, key: dict, last_month: int) -> dict:
    choice = rng.choice
    return {
        **key,
        "doc_type": choice(["STD", "STD", "STD", "SRV", "TEST", "test", " ", None]),
        "company_code": choice(["1000", None]),
        "fiscal_year": choice(["0000", "2022", "2023", "2024", "2025", "2026", None]),
        "doc_date": choice(_DATES),
        **{
            column: choice([*USERS, "STRANGER", None])
            for column in ("created_by", "changed_by", "approved_by")
        },
        "status": choice(
            ["OPEN", "OPEN", "CLOSED", "CANCELLED", "cancelled ", "", None]
        ),
        "note": choice(["", "Grüße\n😀", None]),
        "vendor_no": choice(["V1", "V2", "", "1", None]),
        "amount": choice([Decimal("9999999999999.99"), Decimal("-1.50"), None]),
        "ref_doc_id": choice(
            [None, 1, key["doc_id"], rng.randrange(-2, 50), rng.randrange(40)]
        ),
        "ext_ref": choice(
            [
                None,
                "",
                f"ask  {choice(USERS).lower()} {choice(USERS)} or {choice(USERS)}.",
            ]
        ),
        "terminal": choice(["T1", None]),
        "change_ts": _random_timestamp(rng, last_month),
    }


def _generate_headers(rng: random.Random) -> list[dict]:
    keys = [
        {"source_system": system, "client": client, "doc_id": doc_id}
        for system in SNAPSHOT_SYSTEMS
        for client in CLIENTS
        for doc_id in range(-2, 40)
    ]
    rows = [
        _random_document(rng, key, 4)
        | ({"change_ts": None} if key["source_system"] == "S04" else {})
        for key in keys
    ]
    # A long reference chain: only its newest document matches the load filter, and only its oldest the purge filter.
    for doc_id in range(100, 140):
        doc_date = {100: date(2020, 1, 1), 139: date(2025, 1, 1)}.get(
            doc_id, date(2023, 6, 1)
        )
        overrides = {"doc_type": "STD", "doc_date": doc_date, "ref_doc_id": doc_id - 1}
        rows.append(
            _random_document(rng, HOT_DOCUMENT_KEY | {"doc_id": doc_id}, 4) | overrides
        )
    return rows


def _random_document_key(rng: random.Random, systems: list[str]) -> dict:
    if rng.random() < 0.4:
        return HOT_DOCUMENT_KEY
    return {
        "source_system": rng.choice(systems),
        "client": rng.choice(CLIENTS),
        "doc_id": rng.randrange(60),
    }


def _generate_lines(rng: random.Random) -> list[dict]:
    choice = rng.choice
    keys = [
        _random_document_key(rng, [*SNAPSHOT_SYSTEMS, "LINES_ONLY"])
        for _ in range(4000)
    ]
    return [
        {
            **key,
            "client_no": key["client"],
            "line_no": line_no,
            "material": choice(["M1", " ", None]),
            "plant": choice(["P1", "P2", ""]),
            "requested_by": "U3" if key is HOT_DOCUMENT_KEY else choice([*USERS, None]),
            "quantity": choice(
                [Decimal("1.5"), Decimal("2"), Decimal("0"), Decimal("-1"), None]
            ),
            "net_value": choice([Decimal("10.01"), Decimal("500"), None]),
            "line_text": "text",
            "delivery_date": choice(_DATES),
            "received_by": choice([choice(USERS), None]),
            "shipper_no": choice(["V1", "", None]),
            "deletion_flag": choice(["X", "x", " ", None]),
            "bin_code": None,
        }
        for line_no, key in enumerate(keys)
    ]


def _history(rng: random.Random) -> list[dict]:
    rows = []
    for change_seq in rng.sample(range(-100, 100_000), 4500):
        key = _random_document_key(rng, [*SNAPSHOT_SYSTEMS[:-1], "S05"])
        row = _random_document(rng, key, 7) | {
            "change_seq": change_seq,
            "dml_flag": rng.choice([*"IUUDd", None]),
        }
        if key is HOT_DOCUMENT_KEY and rng.random() < 0.9:
            row["changed_by"] = "U3"
        lag = timedelta(minutes=rng.choice([-1, 0, 10, 11, 2000, 50_000]))
        rows.append(
            row
            | {"arrived_ts": (row["change_ts"] or datetime(2025, 3, 31, 23, 55)) + lag}
        )
    return rows


def _generate_line_history(rng: random.Random, lines: list[dict]) -> list[dict]:
    rows = []
    candidate_lines = lines[:300] + lines[-300:] + [lines[0] | {"line_no": -1}] * 300
    for change_seq in rng.sample(range(100_000), 2500):
        change_ts = _random_timestamp(rng, 7)
        lag = timedelta(minutes=rng.choice([-1, 0, 10, 11, 50_000]))
        updates = {
            column: rng.choice(lines)[column]
            for column in ("quantity", "deletion_flag", "received_by")
        }
        cdc_fields = {
            "dml_flag": rng.choice([*"IUUDd", None]),
            "arrived_ts": (change_ts or datetime(2025, 4, 2)) + lag,
        }
        rows.append(
            rng.choice(candidate_lines)
            | updates
            | {"change_seq": change_seq, "change_ts": change_ts}
            | cdc_fields
        )
    return rows


def _identities(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    client_keys = [
        {"source_system": system, "client": client}
        for system in SNAPSHOT_SYSTEMS
        for client in CLIENTS
    ]
    return {
        "user_accounts": [
            client_key
            | {
                "user_id": user,
                "user_type": choice([*"AAAABSRa ", "", "A ", None]),
                "tzone": choice(ZONES),
            }
            for client_key in client_keys
            for user in rng.sample(USERS, 24)
        ],
        "user_org": [
            client_key
            | {
                "user_id": user,
                "addr_no": choice(["1", "1", None]),
                "person_no": choice([*"12345", None]),
            }
            | {"cost_center": choice(["C1", " ", None])}
            for client_key in client_keys
            for user in rng.sample(USERS, 24)
        ],
        "departments": [
            client_key
            | {
                "addr_no": "1",
                "person_no": person,
                "addr_version": version,
                "department": choice([*"PQR", None]),
            }
            for client_key in client_keys
            for person in "1234"
            for version in rng.sample([" ", "", "  ", "I"], 3)
        ],
        "bot_list": [
            {"bot_user_id": user}
            for user in ("U1", "U2", "U7", " ", "STRANGER", "RETIRED", None)
        ],
    }


def _generate_client_zones(rng: random.Random) -> list[dict]:
    def build_shuffled_records(fields: str, *rows: tuple) -> list[dict]:
        return rng.sample([dict(zip(fields.split(), row)) for row in rows], len(rows))

    def build_timezone_rules() -> dict:
        return {
            "default_tzone": rng.choice(ZONES),
            "zones": build_shuffled_records(
                "tzone zone_rule dst_rule",
                *[
                    ("NORTH", "P1", "N"),
                    ("NORTH", "P1", "N"),
                    ("SOUTH", "M3", "S"),
                    ("TWICE", "P1", "S"),
                ],
                *[
                    ("TWICE", "TWO", "TWO"),
                    ("BROKEN", "BAD", "BAD"),
                    ("LOOSE", "P1", "HALF"),
                    ("", "M0", None),
                ],
                (None, "P1", "N"),
            ),
            "zone_offsets": build_shuffled_records(
                "zone_rule utc_sign utc_diff",
                *[
                    ("P1", "+", "010000"),
                    ("M3", "-", "033015"),
                    ("TWO", "+", "020000"),
                    ("TWO", "*", "020000"),
                ],
                *[("BAD", "+", "0100\n"), ("M0", "-", "000000"), (None, "+", "050000")],
            ),
            "dst_rules": build_shuffled_records(
                "dst_rule dst_diff",
                *[
                    ("N", "010000"),
                    ("S", "003000"),
                    ("TWO", "010000"),
                    ("TWO", " "),
                    ("HALF", "010000"),
                ],
                (None, "010000"),
            ),
            "dst_versions": build_shuffled_records(
                "dst_rule year_from month_from weekday_from week_from time_from month_to weekday_to week_to time_to",
                ("N", "1980", "04", "1", "1", "020000", "09", "1", "5", "030000"),
                ("N", "2099", "03", "1", "5", "020000", "05", "7", "5", "235959"),
                ("N", None, "01", "2", "1", "020000", "12", "1", "5", "030000"),
                ("S", "2000", "05", "7", "5", "200000", "03", "7", "5", "230000"),
                ("S", "2000", "06", "2", "5", "200000", "02", "6", "4", "200000"),
                ("TWO", None, "02", "3", "2", "000000", "06", "4", "3", "000000"),
                ("HALF", "2000", "02", "1", "1", "020000", "13", "x", None, "030000"),
                ("BAD", "2000", "02", "1", "1", "020000", "10", "1", "1", "030000"),
            ),
        }

    keys = [
        {"source_system": system, "client": client}
        for system in SNAPSHOT_SYSTEMS
        for client in CLIENTS[:2]
    ]
    return [key | build_timezone_rules() for key in keys] + [
        {"source_system": "S01", "client": "", "default_tzone": "NORTH"}
    ]


def _systems() -> list[dict]:
    doc_tables = ["doc_headers", "doc_lines"]

    def build_system(name: str, flags: tuple, anon_tables: list | None) -> dict:
        published_objects = [
            *[
                ("UC_PURCHASING", f"doc_headers_{name}_PERF", "VIEW"),
                ("UC_PURCHASING", "leftover", "VIEW"),
            ],
            *[
                ("UC_GONE", "leftover", "VIEW"),
                ("UC_GONE", "notes", "TABLE"),
                (None, "x", "VIEW"),
                ("U", "y", None),
            ],
        ]
        landed_tables = [
            f"{table}_{name}" for table in (*doc_tables, "t1", "t1", "old", "BOTLIST")
        ]
        return {
            "source_system": name,
            "source_schema": "RAW",
            **dict(
                zip(
                    ("prefixed_names", "has_delta", "has_timezone", "has_filter"), flags
                )
            ),
            "anon_tables": anon_tables,
            "landed_tables": anon_tables and [None, *landed_tables],
            "published_objects": anon_tables and [None, *published_objects],
        }

    return [
        build_system("S01", (1, 1, 1, 1), [*doc_tables, "user_accounts", None]),
        build_system("S02", (1, 1, 1, 1), doc_tables),
        build_system("S03", (0, 2, 1, 1), ["doc_lines"]),
        build_system("S04", (1, 1, None, 1), doc_tables),
        build_system("S05", (None, 1, 1, 1), None),
        build_system("s01", (0, 0, 0, 1), doc_tables),
        build_system("S 9'{x}", (0, 1, 1, 0), doc_tables),
    ]


def _generate_requests() -> list[dict]:
    def build_request(
        system: str, table: str, use_case: str = "UC_PURCHASING", **rules: str
    ) -> dict:
        source_table = (
            f"V_CUSN_{table}"
            if system in ("S01", "S02", "S04") and table != "bot_list"
            else table
        )
        return dict(
            rules,
            use_case=use_case,
            source_system=system,
            table_name=table,
            source_table=source_table,
        )

    time_filters = {
        "time_filter": "doc_headers.doc_date >= :start_date_25 OR doc_headers.note = ':start_date_25'",
        "delete_time_filter": "doc_headers.doc_date < :start_date_25 -- isn't :kept",
    }
    header_join = {
        "parent_table": "doc_headers",
        "join_condition": _HEADER_JOIN_CONDITION,
    }
    return [
        build_request(
            "S01",
            "doc_headers",
            **time_filters,
            other_filter="doc_headers.doc_type <> '{x}'",
            delete_filter=" ",
        ),
        build_request(
            "S01",
            "doc_headers",
            "uc other",
            **time_filters,
            other_filter="doc_headers.doc_type <> '{x}'",
        ),
        build_request(
            "S01",
            "doc_lines",
            **header_join,
            parent_filter="array_contains(:years_31, doc_headers.fiscal_year) OR doc_lines.doc_id = 1",
            delete_parent_filter="doc_headers.fiscal_year < :start_year_13",
            other_filter="true",
            delete_filter="_query_ doc_lines.quantity < 0 _query_\n_query_ doc_lines.deletion_flag = 'X'",
        ),
        *(
            build_request("S01", table)
            for table in ("user_accounts", "user_org", "departments", "bot_list")
        ),
        build_request(
            "S02",
            "doc_headers",
            parent_table="bot_list",
            join_condition="doc_headers.created_by = bot_list.bot_user_id",
            delete_parent_filter="bot_list.bot_user_id = 'U1'",
        ),
        # These predicates are valid SQL and only fail at runtime, on the first row evaluated.
        build_request(
            "S02",
            "doc_lines",
            other_filter="CAST(doc_lines.plant AS INT) > 0",
            delete_filter="plant::INT = 0",
        ),
        build_request("S02", "bot_list", "UC_AUDIT"),
        build_request("S03", "doc_headers", **time_filters),
        build_request(
            "S03",
            "doc_lines",
            parent_table="doc_headers",
            join_condition=f"({_HEADER_JOIN_CONDITION}) AND doc_lines.delivery_date >= doc_headers.doc_date",
            delete_parent_filter="doc_headers.status = 'CLOSED'",
            time_filter="true",
            delete_time_filter="doc_lines.delivery_date < :start_date_13",
        ),
        build_request("S03", "user_org", parent_table="user_accounts"),
        build_request("S03", "departments", parent_table="t1", join_condition="true"),
        build_request(
            "S04",
            "doc_headers",
            time_filter="true",
            delete_time_filter="doc_headers.doc_date < :start_date_7",
        ),
        build_request(
            "S04",
            "doc_lines",
            **header_join,
            delete_parent_filter="doc_headers.status = 'CANCELLED'",
        ),
        build_request(
            "S04", "user_accounts", other_filter="user_accounts.user_type = = 'A'"
        ),
        build_request("S05", "doc_headers", **time_filters),
        build_request("s01", "doc_headers", **time_filters),
        build_request("s01", "doc_headers", "UC_AUDIT"),
        build_request(
            "s01",
            "doc_lines",
            "UC_AUDIT",
            **header_join,
            delete_parent_filter="doc_headers.amount < 0",
        ),
        build_request("S 9'{x}", "doc_headers", **time_filters),
        build_request("S99", "doc_lines"),
        *(
            build_request(
                "S01", f"t{number}", "UC_AUDIT", parent_table=f"t{number - 1}"
            )
            for number in range(1, 12)
        ),
        build_request("S01", "t9", parent_table="t1"),
        *(
            build_request("S02", table, "UC_AUDIT", parent_table=parent)
            for table, parent in ("ab", "bc", "ca", "da", "ee")
        ),
        build_request("S02", "V_CUSN_twice", "UC_AUDIT", parent_table=" "),
    ]


def _policies(rng: random.Random, schemas: dict[str, pa.Schema]) -> list[dict]:
    choice = rng.choice
    rows = []
    for system, table in sorted(
        {(row["source_system"], row["table_name"]) for row in _generate_requests()}
    ):
        table_columns = (
            schemas[table].names
            if table in schemas
            else ["id", "change_ts", "dml_flag"][: choice([1, 2, 3])]
        )
        for position, column in enumerate(
            [] if system == "S99" else [*table_columns, "/EXTRA", "_tool", "gone", None]
        ):
            is_key = column in (
                "source_system",
                "client",
                "client_no",
                "doc_id",
                "line_no",
            )
            mask_classes = (
                [2, 3, 3, 5]
                if column and column.endswith("_by")
                else [None, None, 0, 4, 1, 6]
            )
            can_drop = (
                column not in ("doc_date", "status", "fiscal_year")
                and table != "bot_list"
                and system != "S03"
            )
            rows.append(
                {
                    "source_system": system,
                    "table_name": table,
                    "source_table": table,
                    "column_name": column,
                    "column_pos": choice([position, position, position // 3, None]),
                    "is_key": "X" if is_key else choice(["x", " ", None]),
                    "not_required": choice(
                        ["X" if can_drop else None, "x", "", None, None, None]
                    ),
                    "mask_class": (
                        9
                        if (system, column) in {("S05", "status"), ("S01", "gone")}
                        else choice(mask_classes)
                    ),
                }
            )
    return rows


def _generate_run_log(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = []
    for entry_no in range(4000):
        timestamp = datetime(2025, 3, 30, 1) + timedelta(seconds=rng.randrange(7200))
        invalid_timestamps = [
            "",
            None,
            "2025-02-30 10:00:00",
            "2025-03-01",
            "2025-03-01 24:00:00",
            "2025-3-1 1:00:00 ",
        ]
        row = {
            "entry_no": entry_no,
            "run_id": "reused" if rng.random() < 0.5 else f"run-{rng.randrange(150)}",
            "logged_at": (
                choice(invalid_timestamps) if rng.random() < 0.15 else str(timestamp)
            ),
            "entry": choice(["request", "done", "done", "done", "done", "note"]),
            "step_list": choice(
                [None, "", ",", "8", "4,5", "3,1,,3,8", " 1,02,x", "1,2,3,4,5,6,7,8"]
            ),
            "use_case": choice([None, "", "UC_PURCHASING", "UC_AUDIT", " ", "A,B"]),
            "system_list": choice([None, ",", "S01", "S02,S01,S02", "S01, S02"]),
            "table_list": choice(
                [None, None, "", "V_CUSN_doc_headers,doc_lines,V_CUSN_doc_headers"]
            ),
            "step_id": choice([*"11233688", "01", "", None]),
            "source_system": choice(["S01", "S01", "S02", " S02", "", None]),
        }
        rows.append(row)
    return rows
