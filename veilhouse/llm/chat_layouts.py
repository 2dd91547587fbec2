"""Normalize chat records with different layouts into canonical turns.

Prompt, instruction and message datasets each use a different schema for conversations. A record's layout is
detected from its leaf paths, whose hash (the schema fingerprint) selects a declarative mapping. Supporting
another dataset only requires a new ``Layout``, with no parsing code.

Paths use dot notation, and ``[]`` selects every element of a list: ``messages[].content``.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_hexdigest

from veilhouse.llm.batches import apply_arrow_udf, sanitize_text

# Maps alternative role names to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_RESULT_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": _TURNS_TYPE,
        "is_rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TurnMapping:
    """Maps a record to one turn or, if ``each`` is set, to one turn per element at that path.

    :ivar text: paths whose values are joined with blank lines to form the text. Nulls are treated as empty.
    :ivar role: a fixed role. If ``role_at`` is set, the role is instead read from there and mapped through ``aliases``.
    :ivar optional: whether to skip a turn that has no text.
    :ivar calls: paths of tool calls and their results, which are appended to the text as JSON.
    """

    text: Sequence[str]
    role: str = ""
    role_at: str = ""
    each: str = ""
    optional: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)
    calls: Sequence[str] = ()

    def finds_text(self, paths: Collection[str]) -> bool:
        """Return whether ``paths`` includes any of this mapping's text or tool call fields."""
        text_paths, call_paths = (
            [f"{self.each}.{path}".lstrip(".") for path in subpaths]
            for subpaths in (self.text, self.calls)
        )
        return any(
            path in text_paths or path.startswith(tuple(call_paths)) for path in paths
        )

    def of(self, record: dict) -> Iterator[dict[str, str]]:
        """Extract the turns from a parsed record."""
        for item in _get_values_at_path(record, self.each):
            tool_calls = (
                json.dumps(call)
                for path in self.calls
                for call in _get_values_at_path(item, path)
                if call
            )
            text = "\n\n".join(
                [
                    *(
                        part
                        for path in self.text
                        for part in _iter_texts_at_path(item, path)
                    ),
                    *tool_calls,
                ]
            )
            role = (
                "".join(_iter_texts_at_path(item, self.role_at))
                if self.role_at
                else self.role
            )
            if text or not self.optional:
                yield {"role": self.aliases.get(role, role), "text": text}


@dataclass(frozen=True)
class Layout:
    """Turn mappings for records with a scalar at every ``needed`` path and a text field for each required turn."""

    name: str
    needed: Sequence[str]
    turns: Sequence[TurnMapping]

    def fits(self, paths: Collection[str]) -> bool:
        """Return whether this layout matches a record with the given paths."""
        return all(path in paths for path in self.needed) and all(
            t.optional or t.finds_text(paths) for t in self.turns
        )

    @property
    def detail(self) -> int:
        """Specificity, as the total depth of the required paths. The most specific matching layout is selected."""
        return sum(1 + path.count(".") + path.count("[]") for path in self.needed)


_SYSTEM_TURN = TurnMapping(["system", "system_prompt"], "system", optional=True)

# Paths to the text, tool calls and tool results in common message formats.
_CONTENT_PATHS = ("content", "content[]", "content[].text")
_TOOL_CALL_PATHS = (
    "tool_calls[]",
    "function_call",
    "content[].input",
    "content[].content",
)
_PART_TOOL_CALL_PATHS = ("parts[].functionCall", "parts[].functionResponse")


def _build_single_turn_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    return Layout(
        name,
        [prompt_paths[0], response_path],
        [
            _SYSTEM_TURN,
            TurnMapping(prompt_paths, "user"),
            TurnMapping([response_path], "assistant"),
        ],
    )


def _build_multi_turn_layout(
    name: str,
    list_paths: Sequence[str],
    role_path: str,
    text_paths: Sequence[str],
    call_paths: Sequence[str] = (),
) -> Layout:
    mappings = (
        TurnMapping(
            text_paths,
            role_at=role_path,
            each=f"{path}[]",
            aliases=ROLE_ALIASES,
            calls=call_paths,
        )
        for path in list_paths
    )
    return Layout(
        name,
        [f"{path}[].{role_path}" for path in list_paths],
        [_SYSTEM_TURN, *mappings],
    )


LAYOUTS = (
    Layout("turn_row", ["role", "text"], [TurnMapping(["text"], role_at="role")]),
    Layout(
        "message_row",
        ["role"],
        [
            TurnMapping(
                _CONTENT_PATHS,
                role_at="role",
                aliases=ROLE_ALIASES,
                calls=_TOOL_CALL_PATHS,
            )
        ],
    ),
    _build_single_turn_layout("prompt_completion", ["prompt"], "completion"),
    _build_single_turn_layout("prompt_response", ["prompt"], "response"),
    _build_single_turn_layout("question_answer", ["question"], "answer"),
    _build_single_turn_layout("instruction_output", ["instruction", "input"], "output"),
    _build_single_turn_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _build_multi_turn_layout(
        "messages", ["messages"], "role", _CONTENT_PATHS, _TOOL_CALL_PATHS
    ),
    _build_multi_turn_layout(
        "message_exchange",
        ["prompt", "completion"],
        "role",
        _CONTENT_PATHS,
        _TOOL_CALL_PATHS,
    ),
    _build_multi_turn_layout("speakers", ["conversations"], "from", ["value"]),
    _build_multi_turn_layout(
        "content_parts", ["contents"], "role", ["parts[].text"], _PART_TOOL_CALL_PATHS
    ),
)


def normalize_record(
    record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> Column:
    """Parse a JSON string column into a struct with its ``fingerprint``, ``layout`` name and list of ``turns``.

    A record that matches no layout has a null layout and no turns. If it is null or not a JSON object, its
    fingerprint is also null. Unmatched records are flagged ``is_rejected`` unless they are blank or contain
    no values. A missing role becomes an empty string.
    """
    schema = "fingerprint string, layout string, turns array<struct<role string, text string>>, is_rejected boolean"
    return apply_arrow_udf(
        partial(_normalize_batch, layouts), sanitize_text(record_col), schema
    )


def summarize_layouts(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records and turns per fingerprint. Rows with a null ``layout`` show which mappings are missing."""
    normalized_df = records.select(
        normalize_record(record_col, layouts).alias("found")
    ).select("found.*")
    return normalized_df.groupBy("fingerprint", "layout").agg(
        expr("count(*) records"), expr("sum(size(turns)) turns")
    )


def get_rejected_records(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the unmodified rows whose record is non-empty and matches no layout."""
    return records.filter(normalize_record(record_col, layouts)["is_rejected"])


def _normalize_batch(layouts: Sequence[Layout], records: pa.Array) -> pa.Array:
    layout_cache: dict[str, Layout | None] = {}

    def parse_record(text: str) -> tuple:
        try:
            record = json.loads(text)
            paths = set(_iter_json_paths(record, ""))
        except (ValueError, RecursionError):
            record = None
        if not isinstance(record, dict):
            return None, None, [], bool(text.strip())
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            matching_layouts = (layout for layout in layouts if layout.fits(paths))
            layout_cache[fingerprint] = max(
                matching_layouts, key=lambda layout: layout.detail, default=None
            )
        if (layout := layout_cache[fingerprint]) is None:
            return fingerprint, None, [], bool(paths)
        return (
            fingerprint,
            layout.name,
            [turn for mapping in layout.turns for turn in mapping.of(record)],
            False,
        )

    return pa.array(list(map(parse_record, records.to_pylist())), _RESULT_TYPE)


def _iter_json_paths(node: object, path: str) -> Iterator[str]:
    if isinstance(node, dict):
        for name, child in node.items():
            yield from _iter_json_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(node, list):
        for child in node:
            yield from _iter_json_paths(child, f"{path}[]")
    else:
        yield path


def _get_values_at_path(node: object, path: str) -> list:
    nodes = [node]
    for segment in filter(None, path.split(".")):
        nodes = [
            parent.get(segment.removesuffix("[]"))
            for parent in nodes
            if isinstance(parent, dict)
        ]
        if segment.endswith("[]"):
            nodes = [
                item for items in nodes if isinstance(items, list) for item in items
            ]
    return nodes


def _iter_texts_at_path(node: object, path: str) -> Iterator[str]:
    """Yield the non-empty scalars at ``path`` as text, replacing lone surrogates (valid in JSON but not in UTF-8)."""
    for value in _get_values_at_path(node, path):
        if isinstance(value, str | int | float) and value != "":
            yield (
                value.encode(errors="replace").decode()
                if isinstance(value, str)
                else json.dumps(value)
            )
