"""Naive DuckDB reference implementation of the catalog-driven steps, processing one table at a time."""

import re
from collections.abc import Container
from contextlib import suppress
from datetime import date
from itertools import count

import duckdb

from tests.support import connect_duckdb
from veilhouse.jobs import catalog_sql, deltas_sql, masking_sql
from veilhouse.sources.schemas import DATA_TABLES

DOCUMENT_TABLES = ("doc_headers", "doc_lines")
FEEDS = {"doc_headers": "doc_history", "doc_lines": "line_history"}
ROW_KEYS = {
    "doc_headers": "client, doc_id, NULL::BIGINT AS line_no",
    "doc_lines": "client_no, doc_id, line_no",
}
START_DATES = {
    date(2025, 4, 1): {
        13: date(2024, 3, 1),
        25: date(2023, 3, 1),
        31: date(2022, 9, 1),
    },
    date(2025, 6, 30): {
        13: date(2024, 5, 1),
        25: date(2023, 5, 1),
        31: date(2022, 11, 1),
    },
    date(2026, 3, 31): {
        13: date(2025, 2, 1),
        25: date(2024, 2, 1),
        31: date(2023, 8, 1),
    },
}


class ReferenceModel:
    """Expected warehouse state, stored as DuckDB tables in ``landed`` by (system, table) and ``views`` by name."""

    def __init__(self, data_dir: str, as_of: date = date(2025, 6, 30)):
        self.db = connect_duckdb(data_dir)
        self.as_of = as_of
        self.systems = {
            row["source_system"]: row for row in self._dicts("FROM source_systems")
        }
        specs = self._dicts(
            f"FROM ({catalog_sql.TABLE_SPECS}) WHERE table_name IN {tuple(DATA_TABLES)}"
        )
        self.specs = {
            (spec["source_system"], spec["table_name"]): spec for spec in specs
        }
        self.landed: dict[tuple[str, str], str] = {}
        self.views: dict[str, str] = {}
        self._policies = self._dicts(
            f"{catalog_sql.READ_COLUMN_POLICIES} ORDER BY column_pos NULLS LAST, column_name"
        )
        self._numbers = count()

    def has(self, system: str, flag: str) -> bool:
        return self.systems.get(system, {}).get(flag) == 1

    def count(self, table: str) -> int:
        return self.db.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]

    def columns(self, table: str) -> list[str]:
        return self.db.table(table).columns

    def snapshot(self, system: str, table: str) -> str:
        return self._store(
            f"FROM {table}"
            + ("" if table == "bot_list" else f" WHERE {_system_predicate(system)}")
        )

    def land_unfiltered(self, system: str, table: str) -> None:
        self.landed[system, table] = self._store(
            f"SELECT *, TIMESTAMP '2025-04-01' AS load_ts FROM {self.snapshot(system, table)}"
        )

    def land(self, system: str, table: str) -> str:
        spec = self.specs[system, table]
        parent = spec["parent_table"]
        if spec["has_conflict"]:
            return "conflict"
        if parent and not (spec["join_condition"] and parent in DATA_TABLES):
            return "invalid"
        conditions = [spec["time_filter"] or "true", spec["other_filter"] or "true"]
        if parent:
            conditions.append(
                _parent_exists_predicate(
                    spec, self.snapshot(system, parent), spec["parent_filter"] or "true"
                )
            )
        snapshot = self.snapshot(system, table)
        policies = self._policies_of(system, table)
        required = {
            "change_ts",
            *(
                p["column_name"]
                for p in policies
                if p["is_key"] or not p["not_required"]
            ),
        }
        columns = [
            c
            for c in self.columns(snapshot)
            if c in required or not any(p["not_required"] for p in policies)
        ]
        where = " AND ".join(f"({self._bind(condition)}\n)" for condition in conditions)
        select_list = ", ".join([*columns, "TIMESTAMP '2025-04-01' AS load_ts"])
        with suppress(duckdb.Error):
            self.landed[system, table] = self._store(
                f"SELECT {select_list} FROM {snapshot} AS {table} WHERE {where}"
            )
            return "loaded"
        return "invalid"

    def merge(self) -> None:
        for (system, table), target in self.landed.items():
            if table == "doc_headers" and self.has(system, "has_delta"):
                merge_sql = deltas_sql.build_merge_sql(
                    f"FROM {target}", "2025-07-01", _system_predicate(system)
                )
                select_list = ", ".join(self.columns(target))
                self.landed[system, table] = self._store(
                    f"SELECT {select_list}, dml_flag FROM ({merge_sql})"
                )

    def land_documents(self, systems: Container[str] | None = None) -> None:
        for system, table in self.specs:
            if table in DOCUMENT_TABLES and (systems is None or system in systems):
                self.land(system, table)

    def merge_feeds(self, load_date: str | None = None) -> None:
        """Merge each table's change feed, incrementally as of ``load_date`` if given, otherwise in full."""
        for (system, table), target in self.landed.items():
            if not self.has(system, "has_delta"):
                continue
            feed = f"FROM {FEEDS[table]} WHERE {_system_predicate(system)}"
            feed_filter = "true"
            target = self._store(
                f"FROM {target} UNION ALL BY NAME SELECT change_ts, dml_flag {feed} AND false"
            )
            if load_date:
                watermark = f"(SELECT max(change_ts) FROM {target})"
                feed_filter = f"arrived_ts < '{load_date}' AND ({watermark} IS NULL OR change_ts >= {watermark} - INTERVAL 10 MINUTE)"
            changes = f"SELECT DISTINCT *, TIMESTAMP '{load_date or self.as_of}' AS load_ts {feed} AND {feed_filter}"
            self.landed[system, table] = self._store(f"""
                SELECT {", ".join(self.columns(target))} FROM (FROM {target} UNION ALL BY NAME {changes})
                QUALIFY 1 = rank() OVER (
                    PARTITION BY {self.specs[system, table]["key_columns"]}
                    ORDER BY change_ts DESC NULLS LAST, change_seq DESC NULLS LAST)""")

    def escapes(self) -> list[tuple]:
        """Run the purge and return the remaining lines whose source header is due for deletion."""
        pre_purge = dict(self.landed)
        tables_to_check = [
            key
            for key in pre_purge
            if key[1] == "doc_lines" and "parent" in self.hits(*key)[0]
        ]
        self.purge()
        missed_lines = []
        for system, table in tables_to_check:
            spec = self.specs[system, table]
            headers = pre_purge[system, "doc_headers"]
            latest_headers = self._store(
                f"""
                FROM (FROM doc_headers UNION ALL BY NAME FROM doc_history) WHERE {_system_predicate(system)}
                QUALIFY 1 = row_number() OVER (
                    PARTITION BY client, doc_id ORDER BY change_ts DESC NULLS LAST, change_seq DESC NULLS LAST)"""
            )
            was_landed = f"EXISTS (FROM {headers} h WHERE h.client = client_no AND h.doc_id = doc_lines.doc_id)"
            missed_lines += self.db.sql(
                f"""
                SELECT DISTINCT source_system, {ROW_KEYS[table]}, if({was_landed}, 'header_stale', 'header_not_landed')
                FROM {self.landed[system, table]} AS doc_lines
                WHERE {self._bind(_parent_exists_predicate(spec, latest_headers, spec["delete_parent_filter"]))}"""
            ).fetchall()
        return missed_lines

    def hits(self, system: str, table: str) -> tuple[list[str], str | None]:
        """Return a table's deletion rule names and a copy of the table with a ``hit_<rule>`` flag per rule."""
        spec = self.specs.get((system, table))
        if not spec or not self.has(system, "has_filter"):
            return [], None
        rules = {}
        if (
            spec["parent_table"]
            and spec["join_condition"]
            and spec["delete_parent_filter"]
        ):
            parent = self.landed.get((system, spec["parent_table"]), "no_such_table")
            rules["parent"] = _parent_exists_predicate(
                spec, parent, spec["delete_parent_filter"]
            )
        if spec["time_filter"] and spec["delete_time_filter"]:
            rules["time"] = spec["delete_time_filter"]
        if spec["other_filter"] and spec["delete_filter"]:
            rules["other"] = " OR ".join(
                f"({p}\n)" for p in spec["delete_filter"].split("_query_") if p.strip()
            )
        flags = "".join(
            f", ({self._bind(predicate)}\n) IS TRUE AS hit_{name}"
            for name, predicate in rules.items()
        )
        with suppress(duckdb.Error):
            return list(rules), self._store(
                f"SELECT *{flags} FROM {self.landed[system, table]} AS {table}"
            )
        return [], None

    def delete(self, system: str, table: str, conditions: str) -> list[int | None]:
        """Run the deletes in order on a copy of the table and return their row counts, or all None if any fails."""
        predicates = [
            self._bind(predicate)
            for predicate in conditions.split("_query_")
            if predicate.strip()
        ]
        table_copy = self._store(f"FROM {self.landed[system, table]}")
        with suppress(duckdb.Error):
            return [
                self.db.execute(
                    f"DELETE FROM {table_copy} AS {table} WHERE {p}"
                ).fetchone()[0]
                for p in predicates
            ]
        return [None] * len(predicates)

    def purge(self) -> None:
        for key, (rules, flagged) in {
            key: self.hits(*key) for key in self.landed
        }.items():
            if flags := [f"hit_{name}" for name in rules]:
                retained_sql = f"SELECT * EXCLUDE ({', '.join(flags)}) FROM {flagged} WHERE NOT ({' OR '.join(flags)})"
                self.landed[key] = self._store(retained_sql)

    def publish_timezones(self) -> None:
        for system in filter(lambda name: self.has(name, "has_timezone"), self.systems):
            dimension = f"FROM ({masking_sql.TIMEZONE_DIMENSION}) WHERE {_system_predicate(system)}"
            self.views[f"Z_TIMEZONES_{system}"] = self._store(dimension)

    def publish_masked(self) -> None:
        for (system, table), landed_table in self.landed.items():
            policies = self._policies_of(system, table)
            view_policies = [
                p
                for p in policies
                if p["column_name"] in self.columns(landed_table)
                and not p["not_required"]
            ]
            if table not in DOCUMENT_TABLES or any(
                p["treatment"] == "rejected" for p in view_policies
            ):
                continue
            clear_columns = [
                f"r.{p['column_name']}"
                for p in view_policies
                if p["treatment"] == "clear"
            ]
            masked_columns = [
                (p["column_name"], p["mask_class"])
                for p in view_policies
                if p["treatment"] == "masked"
            ]
            metadata_columns = ["load_ts"]
            if self.has(system, "has_delta"):
                metadata_columns.append(
                    "dml_flag"
                    if "dml_flag" in self.columns(landed_table)
                    else "NULL AS dml_flag"
                )
            projections = {"PERF": [f"NULL AS {name}" for name, _ in masked_columns]}
            if table in (self.systems.get(system, {}).get("anon_tables") or ()):
                projections["ANON"] = anonymized(
                    masked_columns, "client_no" if table == "doc_lines" else "client"
                )
            for suffix, projection in projections.items():
                query = f"SELECT {', '.join(clear_columns + projection + metadata_columns)} FROM {landed_table} r"
                self.views[f"{table}_{system}_{suffix}"] = self._store(query)

    def fill_profile(self, view_names: list[str]) -> list[tuple]:
        return self._profile(view_names, "count(*), count({0})")

    def value_profile(self, view_names: list[str]) -> list[tuple]:
        min_string_expr = "min({0}::VARCHAR) FILTER (typeof({0}) = 'VARCHAR')"
        return self._profile(
            view_names, "count({0}), count(DISTINCT {0}), " + min_string_expr
        )

    def _profile(self, view_names: list[str], agg_exprs: str) -> list[tuple]:
        return [
            (
                name,
                ordinal,
                column,
                *self.db.table(self.views[name])
                .aggregate(agg_exprs.format(column))
                .fetchall()[0],
            )
            for name in view_names
            for ordinal, column in enumerate(self.columns(self.views[name]), 1)
        ]

    def _policies_of(self, system: str, table: str) -> list[dict]:
        return [
            p
            for p in self._policies
            if (p["source_system"], p["table_name"]) == (system, table)
        ]

    def _bind(self, sql: str) -> str:
        for months, start in START_DATES[self.as_of].items():
            years = [str(year) for year in range(start.year, self.as_of.year + 1)]
            for name, value in (
                ("start_date", f"DATE '{start}'"),
                ("start_year", repr(years[0])),
                ("years", years),
            ):
                sql = re.sub(rf"(?<!'):{name}_{months}\b", str(value), sql)
        return sql

    def _store(self, query: str) -> str:
        name = f"stored_{next(self._numbers)}"
        self.db.execute(f"CREATE TABLE {name} AS {query}")
        return name

    def _dicts(self, query: str) -> list[dict]:
        result = self.db.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def build_model_with_document_views(data_dir: str) -> ReferenceModel:
    """Build a reference model with all views published over the requested document tables, loaded unfiltered."""
    model = ReferenceModel(data_dir)
    for system, table in model.specs:
        model.land_unfiltered(system, table)
    model.publish_masked()
    model.publish_timezones()
    return model


def _system_predicate(system: str) -> str:
    return f"source_system = $${system}$$"


def _parent_exists_predicate(spec: dict, parent: str, condition: str) -> str:
    return f"EXISTS (FROM {parent} AS {spec['parent_table']} WHERE ({spec['join_condition']}) AND ({condition}))"


def anonymized(masked_columns: list[tuple[str, int]], client_column: str) -> list[str]:
    masked_exprs, derived_exprs = [], []
    for name, mask_class in sorted(masked_columns, key=lambda column: column[1]):
        if mask_class in (2, 3):
            masked_exprs.append(masking_sql.masked_user(name, client_column))
            derived_exprs.append(
                masking_sql.context_columns(name, mask_class == 3, client_column)
            )
        elif mask_class == 5:
            masked_exprs.append(
                f"if({masking_sql.is_bot(name)}, r.{name}, NULL) AS {name}"
            )
            derived_exprs.append(
                f"if({masking_sql.is_bot(name)}, 'R', 'A') AS user_type_{name}"
            )
        else:
            masked_exprs.append(
                f"sha1(r.{name}::VARCHAR) AS {name}"
                if mask_class == 6
                else f"NULL AS {name}"
            )
    return masked_exprs + derived_exprs
