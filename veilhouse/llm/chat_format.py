"""Format conversations as training text with a loss mask. The text can be parsed back into turns."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)

from veilhouse.llm.batches import SLICE_BYTES, Batches, map_batches
from veilhouse.llm.chat_layouts import LAYOUTS, Layout, normalize_record
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import materialize, materialize_with_count

FORMATTED_SCHEMA = "conv_id bigint, section bigint, part int, text string, loss array<struct<start bigint, end bigint>>"

_LOSS_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "section": "int64",
        "part": "int32",
        "text": "string",
        "loss": _LOSS_SPANS_TYPE,
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit the turns of a conversation.

    A marker inside a text is escaped by inserting a backslash after its first character, even if there are
    backslashes there already. This prevents turn injection, leaves all other text unchanged, and is reversible.

    :ivar begin: the marker that starts a conversation.
    :ivar roles: the prefix and suffix markers for each standard role.
    :ivar other: for any other role, the markers before the role name, before the text, and after the text.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        opening_markers = [
            self.begin,
            self.other[0],
            *(prefix for prefix, _ in self.roles.values()),
        ]
        if len(set(opening_markers)) < len(opening_markers) or any(
            len(marker) < 2 or "\\" in marker for marker in self._markers
        ):
            raise ValueError(
                "markers need two characters and no backslash, and those that open must differ"
            )
        for first, second in (
            (first, second) for first in self._markers for second in self._markers
        ):
            if (first != second and first in second) or any(
                second.startswith(first[n:]) for n in range(1, len(first))
            ):
                raise ValueError(f"the markers {first} and {second} overlap")

    def escape(self, text: str) -> str:
        """Escape every marker in ``text``."""
        return self._disguised.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._disguised.sub(lambda match: match[0].replace("\\", "", 1), text)

    def frame(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix for a turn with the given role."""
        return self.roles.get(role) or (
            f"{self.other[0]}{self.escape(role)}{self.other[1]}",
            self.other[2],
        )

    def turns(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and unescaped text of each turn."""
        role_by_prefix = {prefix: role for role, (prefix, _) in self.roles.items()}
        segments = self._marker.split(formatted_text)
        custom_role = ""
        for marker, text in zip(segments[1::2], map(self.unescape, segments[2::2])):
            if marker == self.other[0]:
                custom_role = text
            elif marker == self.other[1] or marker in role_by_prefix:
                yield role_by_prefix.get(marker, custom_role), text

    @cached_property
    def _markers(self) -> list[str]:
        return sorted(
            {self.begin, *self.other, *chain.from_iterable(self.roles.values())}
        )

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self._markers))})")

    @cached_property
    def _disguised(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}"
                for marker in self._markers
            )
        )


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    layouts: Sequence[Layout] = LAYOUTS,
    learn_to_stop: bool = False,
    section_positions: int = 1024,
    part_chars: int = 1 << 20,
    together: bool = False,
    skip_rejected: bool = False,
) -> DataFrame:
    """Render each conversation as ``text``, with the code point spans of the assistant's text as ``loss``.

    ``records_df`` has the columns ``conv_id``, ``position`` and ``record``, a JSON string with one or more turns
    in any of the ``layouts``; other columns are ignored. Records are ordered by position (nulls last), then by
    role and text. Duplicate records are kept, null and empty records produce no turns, and records with a null
    ``conv_id`` form one conversation. Empty input produces empty output. A record that matches no layout raises
    an error to prevent data loss; use ``get_rejected_records`` to list such records.

    Nearly every conversation produces one row. Very large ones are split at turn boundaries so that no task has
    to hold a whole one in memory. Concatenating their rows in order of ``section`` (nulls last) and ``part``
    reproduces the unsplit text exactly.

    :param learn_to_stop: whether the loss spans include the assistant's end-of-turn marker.
    :param section_positions: the number of consecutive positions processed by one task.
    :param part_chars: the target row length. A row ends after the turn that reaches it.
    :param together: whether a conversation's rows must be contiguous and sorted within one partition.
        Only multi-section conversations need the extra shuffle.
    :param skip_rejected: drop records that match no layout instead of raising an error.
    """
    # Wrap the id in a struct to make the join key null-safe.
    key_expr = "struct(bigint(conv_id) AS conv_id) AS key"
    section_expr = f"position div {section_positions} AS section"
    sectioned_df = records_df.selectExpr(key_expr, section_expr, "position", "record")

    def parse_turns(df: DataFrame) -> DataFrame:
        layout_error = raise_error(
            format_string("a record of conversation %s fits no layout", "key.conv_id")
        )
        turns = when(
            col("found.is_rejected") & lit(not skip_rejected), layout_error
        ).otherwise(col("found.turns"))
        normalized_df = df.withColumn("found", normalize_record("record", layouts))
        return normalized_df.select("key", "section", "position", turns.alias("turns"))

    def render_sections(df: DataFrame, is_first_section: Column) -> DataFrame:
        df = df.select(
            "key.conv_id",
            "section",
            "position",
            "turns",
            is_first_section.alias("begins"),
        )
        sorted_df = df.repartition("conv_id", "section").sortWithinPartitions(
            "conv_id", "position", "turns"
        )
        return map_batches(
            sorted_df,
            partial(_render_batches, template, learn_to_stop, part_chars),
            FORMATTED_SCHEMA,
        )

    long_keys_df, long_count = materialize_with_count(
        _find_multi_section_keys(sectioned_df), lit(True)
    )
    short_df = render_sections(
        parse_turns(
            join_lookup(sectioned_df, long_keys_df, ["key"], "anti")
            if long_count
            else sectioned_df
        ),
        lit(True),
    )
    if not long_count:
        return short_df
    turns_df = parse_turns(join_lookup(sectioned_df, long_keys_df, ["key"], "semi"))
    first_sections_df = materialize(
        turns_df.filter("size(turns) > 0")
        .groupBy("key")
        .agg(F.min("section").alias("opening"))
    )
    long_df = render_sections(
        join_lookup(turns_df, first_sections_df, ["key"], "inner", like=sectioned_df),
        expr("section <=> opening"),
    )
    if together:
        long_df = long_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("section"), "part"
        )
    return short_df.unionByName(long_df)


def _find_multi_section_keys(sectioned_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each multi-section conversation. Records with a null position count as one section."""
    is_long = expr(
        "min(section) < max(section) OR count(section) BETWEEN 1 AND count(*) - 1 AS is_long"
    )
    return sectioned_df.groupBy("key").agg(is_long).filter("is_long").select("key")


def _render_batches(
    template: ChatTemplate, learn_to_stop: bool, part_chars: int, batches: Batches
) -> Batches:
    rows, buffered_chars = [], 0
    records = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (conv_id, section, is_first_section), section_records in groupby(
        records, itemgetter("conv_id", "section", "begins")
    ):
        turns = chain.from_iterable(record["turns"] for record in section_records)
        for part, (text, loss_spans) in enumerate(
            _render_parts(template, turns, is_first_section, learn_to_stop, part_chars)
        ):
            rows.append(
                {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    "text": text,
                    "loss": loss_spans,
                }
            )
            if (buffered_chars := buffered_chars + len(text)) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _FORMATTED_ARROW_SCHEMA)
                rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, _FORMATTED_ARROW_SCHEMA)


def _render_parts(
    template: ChatTemplate,
    turns: Iterable[dict],
    is_first_section: bool,
    learn_to_stop: bool,
    part_chars: int,
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    begin_marker = template.begin if is_first_section else ""
    segments = [begin_marker]
    length = len(begin_marker)
    loss_spans = []
    for turn in turns:
        (prefix, suffix), text = template.frame(turn["role"]), template.escape(
            turn["text"]
        )
        start = length + len(prefix)
        length = start + len(text) + len(suffix)
        segments += [prefix, text, suffix]
        if turn["role"] == "assistant":
            loss_spans.append((start, length if learn_to_stop else start + len(text)))
        if length >= part_chars:
            yield "".join(segments), loss_spans
            segments, length, loss_spans = [], 0, []
    if len(segments) > 1:
        yield "".join(segments), loss_spans
