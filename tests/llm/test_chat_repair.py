"""Tests for conversation repair, checked against an exhaustive search over edit sequences. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, posexplode, shiftright

from tests.llm.repairs import find_min_cost_repair, repair_digest
from tests.support import assert_rows_equal, get_query_plan
from veilhouse.llm import jobs
from veilhouse.llm.chat_repair import repair_conversations
from veilhouse.llm.turn_edits import (
    MISSING_TURNS,
    START,
    EditCosts,
    find_min_cost_moves,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def random_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for position in range(length):
            turn = rng.choices(
                [position, position + 1, 3 * position, None], [20, 2, 1, 1]
            )[0]
            role = rng.choices(
                ["user", "assistant", "system", "agent", "tool", "", None],
                [9, 9, 2, 1, 1, 1, 1],
            )[0]
            suffix = rng.choice([".", "!", "? \n", ".", "", ". é"])
            text = rng.choices(
                [f"{rng.randrange(3 * length)}{suffix}", " \t\x0b", "", None],
                [15, 1, 1, 1],
            )[0]
            rows += [(conv_id, turn, role, text)] * rng.choices([1, 2], [12, 1])[0]
    rng.shuffle(rows)
    return rows


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        (conv_id, *repair_digest(turns)) for conv_id, turns in conversations.items()
    ]


def test_min_cost_moves_match_brute_force_for_all_short_sequences():
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    costs = EditCosts()
    for symbols in (
        "".join(sequence)
        for length in range(1, 5)
        for sequence in product("suaxSUA-", repeat=length)
    ):
        texts = (
            "" if symbol == "-" else f"{i}{'.' * symbol.islower()}"
            for i, symbol in enumerate(symbols)
        )
        cost, audit, _ = find_min_cost_repair(
            [(0, roles[symbol.lower()], text) for symbol, text in zip(symbols, texts)]
        )
        moves = list(find_min_cost_moves(costs, symbols, START, costs.at_the_end))
        num_missing = MISSING_TURNS[moves[-1].state]
        assert "".join(move.edits for move in moves) + "I" * num_missing == audit
        assert sum(move.cost for move in moves) + costs.insert * num_missing == cost


def test_repairs_conversation_and_counts_violations(cluttered):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", "What is"),
        (1, 2, "user", "What is"),
        (1, 5, "user", "A fruit."),
        (1, 6, "assistant", " \n"),
    ]
    (repaired,) = repair_conversations(cluttered(TURNS_SCHEMA, *rows)).collect()
    assert repaired[:10] == (1, 0, True, 2, 1, 1, 1, 3, 17, "KIKKDRD")
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hello!"),
        (2, "user", "What is"),
        (5, "assistant", "A fruit."),
    ]


def test_custom_costs_change_selected_edits(table):
    single_turn_df = table(TURNS_SCHEMA, (1, 0, "user", "Anyone?"))
    assert repair_conversations(single_turn_df).first().audit == "KI"
    assert (
        repair_conversations(single_turn_df, EditCosts(delete=2)).first().audit == "D"
    )


@pytest.mark.parametrize("section_rows", [1, 7, 2048])
def test_sectioned_repair_matches_whole_conversation_repair(
    cluttered, as_on_a_cluster, section_rows
):
    rows = random_turns(section_rows, [9, 300, *range(1, 30), *[4] * 60])
    rows += [(900, 3, "user", "Again.")] * 150 + [
        (901, 0, "user", "word " * 200_000),
        (902, None, None, None),
    ]
    turns_df = cluttered(TURNS_SCHEMA, *rows).repartition(5)
    assert_rows_equal(
        jobs.repair_digests(turns_df, turns_df, section_rows=section_rows),
        expected_digests(rows),
    )


def test_large_conversation_of_identical_rows_is_distributed_across_tasks(
    spark, as_on_a_cluster
):
    turns_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "1L AS conv_id", "0L AS turn", "'user' AS role", "'Hi.' AS text"
    )
    sections_df = repair_conversations(turns_df, section_rows=200)
    stats_df = sections_df.agg(
        F.max(F.length("audit")),
        F.sum("duplicate"),
        count_distinct(shiftright("section", 33)),
    )
    max_audit_length, num_duplicates, num_tasks = stats_df.first()
    assert max_audit_length <= 201 and num_duplicates == 19_999 and num_tasks >= 4


def test_handles_empty_input_and_reports_conversations_without_turns(table):
    assert repair_conversations(table(TURNS_SCHEMA)).isEmpty()
    conv_ids_df = table("conv_id bigint", (4,), (4,), (None,))
    assert_rows_equal(
        jobs.repair_digests(table(TURNS_SCHEMA), conv_ids_df),
        [(4, *repair_digest([])), (None, *repair_digest([]))],
    )


def test_repair_shuffles_typical_conversations_once_and_leaves_no_illegal_transitions(
    spark, sample_dir
):
    repaired_df = jobs.repaired_chats(spark, sample_dir)
    assert get_query_plan(repaired_df).count("Exchange") == 1
    exploded_df = repaired_df.select("conv_id", posexplode("turns"))
    turns_df = exploded_df.selectExpr("conv_id", "pos AS turn", "col.role", "col.text")
    assert_rows_equal(
        repair_conversations(turns_df).select("gaps", "illegal").distinct(), [(0, 0)]
    )
