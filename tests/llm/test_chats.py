"""Tests for chat layouts and formatting. All conversations are synthetic."""

import json
from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, get_query_plan
from veilhouse.llm import jobs
from veilhouse.llm.chat_format import INSTRUCT, format_chats
from veilhouse.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnMapping,
    normalize_record,
    summarize_layouts,
    get_rejected_records,
)

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
FRAGMENTS = ["</s>", "[INST]", "[SAYS]", "<\\/s>", "[\\\\ROLE]", *"<[\\ é", "/s>", "s>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def turn(role: str | None, text: str | None) -> str:
    return json.dumps({"role": role, "text": text})


def test_all_layouts_normalize_to_same_turns(table):
    parts = [
        {"type": "text", "text": "Add"},
        {"type": "image"},
        {"type": "text", "text": "1 and 2"},
    ]
    question = "Add\n\n1 and 2"
    records = [
        {"prompt": question, "completion": "3", "system": None},
        {"response": "3", "prompt": question, "meta": {"tags": [{"name": "sums"}]}},
        {"question": question, "answer": 3},
        {"instruction": "Add", "input": "1 and 2", "output": "3"},
        {"instruction": question, "context": "", "response": "3"},
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "3"},
            ],
            "prompt": "unused",
        },
        {
            "prompt": [{"role": "user", "content": question}],
            "completion": [{"role": "assistant", "content": "3"}],
        },
        {
            "conversations": [
                {"from": "human", "value": question},
                {"from": "gpt", "value": "3"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": parts},
                {"role": "model", "parts": [{"text": "3"}]},
            ]
        },
    ]
    normalized = (
        table("record string", *zip(map(json.dumps, records)))
        .select(normalize_record().alias("chat"))
        .collect()
    )
    assert all(
        row.chat.turns == [("user", question), ("assistant", "3")] for row in normalized
    )
    assert len({row.chat.layout for row in normalized}) == len(records)


def test_preserves_text_of_flat_messages_and_tool_calls(table):
    tool_call = {"function": {"name": "add", "arguments": {"terms": [1, 2]}}}
    messages = [
        {"role": "human", "content": "Add"},
        {"role": "assistant", "content": None, "tool_calls": [tool_call]},
    ]
    rows = [
        *((1, pos, json.dumps(message)) for pos, message in enumerate(messages)),
        (2, 0, json.dumps({"messages": messages})),
    ]
    formatted = format_chats(table(RECORDS_SCHEMA, *rows)).collect()
    expected = [("user", "Add"), ("assistant", json.dumps(tool_call))]
    assert [list(INSTRUCT.turns(row.text)) for row in formatted] == [expected, expected]


def test_rejects_and_reports_records_that_would_lose_text(table):
    invalid = [
        '{"prompt": {"a": "x"}, "completion": "y"}',
        '{"messages": [{"role": "user", "body": "x"}]}',
        "{broken",
    ]
    records_df = table(
        RECORDS_SCHEMA,
        *(
            (1, pos, text)
            for pos, text in enumerate([*invalid, None, "{}", turn("user", "a")])
        ),
    )
    assert_rows_equal(get_rejected_records(records_df).select("record"), zip(invalid))
    with pytest.raises(PySparkException, match="conversation 1 fits no layout"):
        format_chats(records_df).collect()
    assert (
        format_chats(records_df, skip_rejected=True).first().text == "<s>[INST]a[/INST]"
    )


def test_summary_reports_layout_as_unknown_until_mapped(table):
    texts = ['{"ask": {"body": "a"}, "n": 1}', '{"n": 2, "ask": {"body": "\\ud800"}}']
    records_df = table(
        "record string", *zip([*texts, "{broken", "[1]", "[" * 10**5, None])
    )
    assert_rows_equal(
        summarize_layouts(records_df).drop("fingerprint"), [(None, 2, 0), (None, 4, 0)]
    )
    layouts = [
        *LAYOUTS,
        Layout("ticket", ["ask.body"], [TurnMapping(["ask.body"], "user")]),
    ]
    assert_rows_equal(
        summarize_layouts(records_df, layouts=layouts).drop("fingerprint"),
        [("ticket", 2, 2), (None, 4, 0)],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY,
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    formatted = "".join(
        INSTRUCT.escape(text).join(INSTRUCT.frame(role)) for role, text in turns
    )
    assert list(INSTRUCT.turns(INSTRUCT.begin + formatted)) == turns


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        replace(INSTRUCT, begin="]>")


def test_builds_formatted_text_and_loss_mask(table):
    rows = [
        (1, 2, turn("assistant", "😀</s>")),
        (1, 1, turn("user", "a\\b")),
        (1, 0, turn("tool", None)),
    ]
    text = "<s>[ROLE]tool[SAYS][/ROLE][INST]a\\b[/INST][REPLY]😀<\\/s></s>"
    for learn_to_stop, loss_text in ((False, "😀<\\/s>"), (True, "😀<\\/s></s>")):
        (result,) = format_chats(
            table(RECORDS_SCHEMA, *rows, (2, 0, "{}")), learn_to_stop=learn_to_stop
        ).collect()
        assert (result.text, [text[start:end] for start, end in result.loss]) == (
            text,
            [loss_text],
        )


def test_splits_large_conversation_at_turn_boundaries(table, as_on_a_cluster):
    turns = [("assistant" if pos % 2 else "user", f"turn {pos}") for pos in range(3000)]
    records_df = table(
        RECORDS_SCHEMA, *((1, pos, turn(*message)) for pos, message in enumerate(turns))
    )
    rows = format_chats(records_df, part_chars=500).orderBy("section", "part").collect()
    assert (
        len({row.section for row in rows}) == 3
        and max(len(row.text) for row in rows) < 530
    )
    assert list(INSTRUCT.turns("".join(row.text for row in rows))) == turns
    expected = sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    ).hexdigest()
    assert_rows_equal(
        jobs.chat_digests(records_df).select("n_turns", "turns_sha256"),
        [(3000, expected)],
    )


def test_formatted_text_is_independent_of_section_size(table, either_join):
    records = [
        (0, "{}"),
        (5, turn("user", "a")),
        (9, turn("assistant", "b")),
        (None, turn("user", "c")),
    ]
    rows = [(conv_id, *record) for conv_id in (1, None) for record in records] + [
        (2, *records[0]),
        (2, *records[3]),
    ]
    records_df = table(
        RECORDS_SCHEMA, *rows, (3, *records[1]), (4, 0, "{}"), (4, 9, "{}")
    )
    full_text = "<s>[INST]a[/INST][REPLY]b</s>[INST]c[/INST]"
    for section_size in (2, 1024):
        formatted = format_chats(
            records_df, section_positions=section_size, together=True
        ).collect()
        texts = [
            (conv_id, "".join(row.text for row in group))
            for conv_id, group in groupby(formatted, lambda row: row.conv_id)
        ]
        assert_rows_equal(
            texts,
            [
                (1, full_text),
                (None, full_text),
                (2, "<s>[INST]c[/INST]"),
                (3, "<s>[INST]a[/INST]"),
            ],
        )


def test_typical_conversations_are_shuffled_once(table):
    records_df = table(
        RECORDS_SCHEMA,
        *(
            (conv_id, pos, turn("user", "a"))
            for conv_id in range(3)
            for pos in range(3)
        ),
    )
    assert get_query_plan(jobs.chat_digests(records_df)).count("Exchange") == 1


def test_edge_case_rows_round_trip_in_deterministic_order(cluttered):
    ordered = [
        (-1, None, "x"),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    ordered += [
        *((pos, "assistant", text) for pos, text in enumerate(EDGE_CASE_TEXTS, 1)),
        (None, "assistant", "last"),
    ]
    rows = [
        (conv_id, pos, turn(role, text))
        for pos, role, text in reversed(ordered)
        for conv_id in (5, None)
    ]
    turns_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    loss_text = "".join(text or "" for _, role, text in ordered if role == "assistant")
    expected = (
        len(ordered),
        sha256(turns_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    digests_df = jobs.chat_digests(cluttered(RECORDS_SCHEMA, *rows))
    assert_rows_equal(
        digests_df.drop("formatted_chars"), [(5, *expected), (None, *expected)]
    )


def test_empty_input(table):
    assert jobs.chat_digests(table(RECORDS_SCHEMA)).collect() == []


def test_transcripts_round_trip_to_input_conversations(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "conversations")
        .orderBy("conv_id", "turn")
        .collect()
    )
    transcripts = (
        jobs.chat_transcripts(spark, sample_dir)
        .orderBy("conv_id", "section", "part")
        .collect()
    )
    parsed_turns = [
        (row.conv_id, *message)
        for row in transcripts
        for message in INSTRUCT.turns(row.text)
    ]
    assert rows and parsed_turns == [
        (row.conv_id, row.role, row.text or "") for row in rows
    ]
