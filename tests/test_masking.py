"""Tests for masking classes, column order and published views. All user data is synthetic."""

import hashlib
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    get_query_plan,
    get_shuffle_write_bytes,
)
from veilhouse import Directory, FolderSource, IdentityTables, MaskClass, TablePolicy
from veilhouse.errors import PolicyError
from veilhouse.jobs.purchasing import header_policy
from veilhouse.operators import masking
from veilhouse.operators.directory import (
    lookup_bot,
    lookup_default_zone,
    lookup_org,
    lookup_user,
)
from veilhouse.plans.publishing import (
    publish_anonymized,
    publish_redacted,
    store_directory,
)
from veilhouse.session import temporary_settings

USER_REFERENCE_SCHEMA = "source_system string, client string, who string"

# Each case is (client, input value, class 2 output, class 2 user type, class 5 output, class 5 user type).
MASKING_CASES = {
    "a bot with a person's account": ("100", "BOT", "BOT", "R", "BOT", "R"),
    "a bot in a client without its account": ("200", "BOT", "BOT", "R", "BOT", "R"),
    "a person": ("100", "PERSON", None, "A", None, "A"),
    "a technical user": ("100", "BATCH", "BATCH", "B", None, "A"),
    "its id in another client": ("200", "BATCH", None, None, None, "A"),
    "its id in lower case": ("100", "batch", None, None, None, "A"),
    "a blank type": ("100", "BLANK", None, " ", None, "A"),
    "an empty type": ("100", "EMPTY", None, "", None, "A"),
    "a null type": ("100", "UNTYPED", None, None, None, "A"),
    "accounts that disagree": ("100", "TORN", None, "A", None, "A"),
    "no account": ("100", "LEAVER", None, None, None, "A"),
    "no value": ("100", None, None, None, None, "A"),
}


@pytest.fixture(scope="module")
def identities(table) -> IdentityTables:
    key_ddl = "source_system string, client string"
    accounts = [
        *[
            ("BOT", "A", None),
            ("PERSON", "A", "EAST"),
            ("PERSON", "A", "EAST"),
            ("BATCH", "B", " "),
        ],
        *[
            ("BLANK", " ", None),
            ("EMPTY", "", None),
            ("UNTYPED", None, None),
            ("TORN", "A", None),
            ("TORN", "B", None),
        ],
    ]
    return IdentityTables(
        table(
            f"{key_ddl}, user_id string, user_type string, tzone string",
            *(("S", "100", *row) for row in accounts),
        ),
        table(
            f"{key_ddl}, user_id string, addr_no string, person_no string, cost_center string",
            *2 * [("S", "100", "PERSON", "1", "1", "C1")],
            ("S", "100", "LEAVER", "1", "2", "C2"),
        ),
        table(
            f"{key_ddl}, addr_no string, person_no string, addr_version string, department string",
            ("S", "100", "1", "1", " ", "Buying"),
            ("S", "100", "1", "1", "I", "Decoy"),
            ("S", "100", "1", "2", "", "Decoy"),
        ),
        table("bot_user_id string", ("BOT",), ("BOT",), (None,)),
        table(f"{key_ddl}, default_tzone string", ("S", "100", "HOME")),
    )


@pytest.fixture(scope="module")
def directory(identities) -> Directory:
    return Directory.build(identities)


@pytest.fixture(scope="module")
def uses(table):
    return table(
        USER_REFERENCE_SCHEMA, *(("S", *case[:2]) for case in MASKING_CASES.values())
    )


def test_class_2_keeps_bots_and_technical_users(uses, directory, either_join):
    masked_df = masking.mask_user(uses, ["who"], directory).select(
        "client", "who", "user_type_who"
    )
    assert_rows_equal(
        masked_df, [(case[0], *case[2:4]) for case in MASKING_CASES.values()]
    )


def test_class_5_keeps_only_bots_and_does_not_require_client_column(uses, identities):
    masked_df = masking.mask_unless_bot(uses.select("who"), ["who"], identities.bots)
    assert_rows_equal(masked_df, [case[4:] for case in MASKING_CASES.values()])


def test_class_3_adds_org_attributes_for_masked_users(table, directory):
    df = table(
        USER_REFERENCE_SCHEMA,
        *(("S", "100", user) for user in ("PERSON", "LEAVER", "BATCH", None)),
        ("S", "200", "PERSON"),
    )
    assert_rows_equal(
        masking.mask_user_org(df, ["who"], directory).drop("source_system", "client"),
        [
            (None, "EAST", "A", "C1", "Buying"),
            (None, "HOME", None, "C2", None),
            ("BATCH", " ", "B", None, None),
            (None, "HOME", None, None, None),
            (None, None, None, None, None),
        ],
    )


def test_user_ids_are_scoped_by_source_system_and_client(
    table, identities, either_join
):
    cases = [
        ("S", "100", "A"),
        ("S", "200", "B"),
        ("S1", "00", "C"),
        ("S", None, "L"),
        (None, "100", "S"),
    ]
    accounts_df = table(
        identities.accounts.schema,
        *((*key, "SAME", user_type, None) for *key, user_type in cases),
    )
    directory = Directory.build(replace(identities, accounts=accounts_df))
    masked_df = masking.mask_user(
        table(USER_REFERENCE_SCHEMA, *((*key, "SAME") for *key, _ in cases)),
        ["who"],
        directory,
    )
    assert_rows_equal(
        masked_df.select("who", "user_type_who"),
        [(None, "A"), ("SAME", "B"), ("SAME", "C"), *2 * [(None, None)]],
    )


@pytest.mark.parametrize("hot_rows", [0, 5000])
def test_multi_column_masking_matches_masking_each_column_separately(
    spark, table, directory, hot_rows
):
    users = ("BOT", "PERSON", "BATCH", "LEAVER", "STRANGER", "", None)
    columns = ["who", "user_id", "known"]
    rows = [*product("S", ("100", "200", None), users, users, users)] * 2
    rows += hot_rows * [("S", "100", "BATCH", "STRANGER", "BOT")]
    df = expected = table(
        f"{USER_REFERENCE_SCHEMA}, user_id string, known string", *rows
    )
    for column in columns:
        expected = masking.mask_user_org(expected, [column], directory)
    expected = expected.toArrow()
    with temporary_settings(spark, NO_BROADCAST):
        assert_rows_equal(masking.mask_user_org(df, columns, directory), expected)


def test_null_repeated_and_skewed_ids_add_minimal_shuffle_overhead(
    spark, directory, warehouse
):
    user_exprs = {
        "a": "string(id)",
        "b": "if(id % 2 = 0, string(id), NULL)",
        "c": "if(id % 3 = 0, 'BOT', 'BATCH')",
    }
    select_exprs = [
        "'S' AS source_system",
        "'100' AS client",
        "sha2(string(id), 512) AS note",
    ]
    select_exprs += [f"{expr} AS {name}" for name, expr in user_exprs.items()]
    df = warehouse.replace("t", spark.range(20_000).selectExpr(*select_exprs))

    def measure_shuffle_bytes(columns: list[str]) -> int:
        masked_df = masking.mask_user_org(df, columns, directory)
        assert len(masked_df.collect()) == 20_000
        return get_shuffle_write_bytes(masked_df)

    with temporary_settings(spark, NO_BROADCAST):
        assert measure_shuffle_bytes(list(user_exprs)) < 1.2 * measure_shuffle_bytes(
            ["a"]
        )


def test_individual_lookups_append_expected_columns(table, identities):
    df = lookup_user(
        table(USER_REFERENCE_SCHEMA, ("S", "100", "PERSON")),
        "who",
        "client",
        identities.accounts,
    )
    df = lookup_org(
        lookup_bot(df, "who", identities.bots),
        "who",
        "client",
        identities.org,
        identities.departments,
    )
    df = lookup_default_zone(df, "client", identities.client_zones)
    assert_rows_equal(
        df, [("S", "100", "PERSON", "A", "EAST", False, "C1", "Buying", "HOME")]
    )


def test_mask_hash_returns_sha1_of_string_value(table):
    df = table("text string, number bigint", ("-7", -7), ("", None), ("Grüße", 0))
    negative_hash, empty_hash, unicode_hash, zero_hash = (
        hashlib.sha1(text.encode()).hexdigest() for text in ("-7", "", "Grüße", "0")
    )
    assert_rows_equal(
        masking.mask_hash(df, df.columns),
        [(negative_hash, negative_hash), (empty_hash, None), (unicode_hash, zero_hash)],
    )


def test_mask_null_preserves_types_and_special_column_names(table):
    df = table("`/odd.name` decimal(5,2), tags array<string>", (None, ["x"]))
    masked_df = masking.mask_null(df, df.columns)
    assert masked_df.dtypes == df.dtypes
    assert_rows_equal(masked_df, [(None, None)])


def test_column_order_and_user_lookup_with_masked_client(table, directory):
    df = table(
        f"hashed string, {USER_REFERENCE_SCHEMA}, unneeded string, unlisted string, load_ts timestamp_ntz",
        ("x", "S", "100", "BATCH", "x", "x", datetime(2025, 1, 1)),
    )
    mask_classes = {
        "hashed": MaskClass.HASH,
        "source_system": 4,
        "client": MaskClass.NULL,
        "who": MaskClass.USER,
    }
    policy = TablePolicy.of(
        [*mask_classes, "unneeded", "absent"], mask_classes, not_required=["unneeded"]
    )

    redacted_df = masking.redact(df, policy, delta=True)
    assert redacted_df.columns == [
        "source_system",
        "hashed",
        "client",
        "who",
        "load_ts",
        "dml_flag",
    ]
    anonymized_df = masking.anonymize(df, policy, directory)
    assert (
        anonymized_df.columns
        == "source_system client who hashed timezone_who user_type_who load_ts".split()
    )
    assert_rows_equal(anonymized_df.select("client", "who"), [(None, "BATCH")])


def test_mask_user_requires_client_column(uses, directory):
    with pytest.raises(PolicyError, match="client"):
        masking.mask_user(uses.drop("client"), ["who"], directory)


def test_policy_rejects_mask_class_for_unknown_column():
    with pytest.raises(PolicyError, match="woh"):
        TablePolicy.of(["who"], {"woh": MaskClass.USER})


def test_unknown_mask_class_drops_existing_view(uses, warehouse):
    warehouse.replace("uses", uses)
    view_name = publish_redacted(warehouse, "uses", TablePolicy.of(uses.columns))
    with pytest.raises(PolicyError, match="unknown masking classes"):
        publish_redacted(warehouse, "uses", TablePolicy.of(uses.columns, {"who": 9}))
    assert not warehouse.exists(view_name)


def test_view_reflects_table_and_directory_updates(table, identities, warehouse):
    store_directory(warehouse, identities)
    df = warehouse.replace("uses", table(USER_REFERENCE_SCHEMA, ("S", "100", "PERSON")))
    view_name = publish_anonymized(
        warehouse, "uses", TablePolicy.of(df.columns, {"who": MaskClass.USER})
    )

    warehouse.replace(
        "uses",
        table(USER_REFERENCE_SCHEMA, ("S", "100", "BOT"), ("S", "100", "LEAVER")),
    )
    store_directory(
        warehouse,
        IdentityTables(
            **vars(identities) | {"bots": table("bot_user_id string", ("LEAVER",))}
        ),
    )
    assert_rows_equal(warehouse.table(view_name).select("who"), [(None,), ("LEAVER",)])


def test_salted_view_is_correct_and_supports_join_elimination_and_pushdown(
    spark, awkward_dir, warehouse
):
    source = FolderSource(spark, awkward_dir)
    identities = IdentityTables.read(source)
    feed_df = warehouse.replace("feed", source.table("doc_history"))
    policy = header_policy(feed_df.columns)
    store_directory(warehouse, identities)
    expected = masking.anonymize(feed_df, policy, Directory.build(identities)).collect()

    with temporary_settings(spark, NO_BROADCAST):
        view_df = warehouse.table(publish_anonymized(warehouse, "feed", policy))
        assert "salt" in get_query_plan(view_df)
        assert_rows_equal(view_df, expected)
        assert "Join" not in get_query_plan(view_df.select("doc_id", "vendor_no"))
        assert (
            get_query_plan(view_df.select("department_changed_by")).count("Join") == 1
        )
        assert (
            get_query_plan(view_df.select("changed_by", "user_type_changed_by")).count(
                "Join"
            )
            == 1
        )
        assert "EqualTo(doc_id,7)" in get_query_plan(
            view_df.filter("doc_id = 7"), "formatted"
        )
        assert "Exchange" not in get_query_plan(
            warehouse.table(publish_redacted(warehouse, "feed", policy))
        )
