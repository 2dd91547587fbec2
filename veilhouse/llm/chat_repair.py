"""Detect structural faults in conversations and repair them with minimum-cost edits.

Spark sorts the rows, detects the faults and applies the edits. Python receives one symbol per row, never the text.
Long conversations are split into sections that are repaired in parallel. Edit costs are checkpointed at the section
boundaries, so the edits are identical to those a single task would find.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from veilhouse.llm import turn_edits
from veilhouse.llm.batches import apply_row_udf, sanitize_text
from veilhouse.llm.turn_edits import (
    EXPECTED_ROLE,
    MISSING_TURNS,
    NEXT_STATE,
    START,
    UNUSABLE,
    EditCosts,
)
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# Valid role transitions, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")

_PLAN_TYPE = (
    "struct<cost: bigint, edits: array<struct<edit: string, at: int, role: string>>>"
)
_BOUNDARIES_TYPE = "array<struct<state: int, after: array<bigint>>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_rows: int = 2048
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); other columns are ignored.

    Each row is flagged with the first fault that applies: *blank* if it contains only whitespace, *duplicate* if an
    earlier row has the same role and text, *truncated* if it lacks terminal punctuation. Rows are kept (K), assigned
    a new role (R) or deleted (D), and empty turns are inserted (I), so that user and assistant alternate after at most
    one system turn. Blank and duplicate rows are always deleted. Ties between minimum-cost repairs go to the one whose
    edit codes sort first in ASCII order. Roles are compared by their initial.

    Returns one row per section: ``conv_id``; ``section``, which increases within a conversation; ``is_whole``, true if
    the conversation was not split; the repaired ``turns``, where inserted turns have a null turn number; the edit codes
    as ``audit``; and the ``COUNTS``, which can be summed per conversation. ``gaps`` counts missing turn numbers, and
    ``illegal`` counts invalid role transitions between adjacent rows.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and rows
    with a null id form one conversation. Repeated rows count as duplicates. Text is never truncated, whatever its
    length. Empty input produces empty output.

    :param section_rows: conversations with more rows are split into sections. The section size is this value or the
        square root of the longest conversation's row count, whichever is larger. A task holds one section at a time,
        or one checkpoint per section.
    """
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    keyed_df = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        role,
        text,
        struct("conv_id").alias("key"),
    )
    long_counts_df = keyed_df.groupBy("key").count().filter(col("count") > section_rows)
    long_keys_df, metrics = materialize_with_metrics(
        long_counts_df, longest=F.max("count")
    )
    if not metrics["longest"]:
        release_materialized(long_keys_df)
        return _repair_sections(_group_by_conversation(keyed_df), costs)
    short_df, long_df = (
        join_lookup(keyed_df, long_keys_df, ["key"], how) for how in ("anti", "semi")
    )
    sections_df = _split_into_sections(
        long_df, max(section_rows, isqrt(metrics["longest"]))
    )
    return _repair_sections(_group_by_conversation(short_df), costs).unionByName(
        _repair_sections(_add_boundary_states(sections_df, costs), costs)
    )


def _group_by_conversation(df: DataFrame) -> DataFrame:
    """Aggregate each conversation into one section, using a single shuffle."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged_df = df.repartition("conv_id").withColumn(
        "is_repeat", row_number().over(dedup_window) > 1
    )
    boundary_columns = {
        "section": lit(0).cast("bigint"),
        "is_whole": lit(True),
        "state": lit(START),
        "after": lit(None).cast("array<bigint>"),
        "previous": lit(None).cast("struct<turn: bigint, initial: string>"),
    }
    return _aggregate_ordered_rows(flagged_df).withColumns(boundary_columns)


def _split_into_sections(df: DataFrame, max_rows: int) -> DataFrame:
    """Split conversations into materialized sections of at most ``max_rows`` rows.

    Range partitioning splits a conversation even if all its rows are identical.
    """
    sort_cols = ["conv_id", "turn", "role", "text"]
    partitioned_df = df.withColumn("copy", spark_partition_id()).repartitionByRange(
        *sort_cols, "copy"
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).select(
            *sort_cols,
            monotonically_increasing_id().alias("place"),
            struct("conv_id", "role", unhex(sha2("text", 256)).alias("digest")).alias(
                "content"
            ),
        )
    )
    occurrences_df = indexed_df.groupBy("content").agg(
        F.min("place").alias("first"), count("*").alias("times")
    )
    duplicates_df = materialize(occurrences_df.filter("times > 1").drop("times"))
    flagged_df = join_lookup(indexed_df, duplicates_df, ["content"]).withColumn(
        "is_repeat", expr("coalesce(place > first, false)")
    )
    sections_df = materialize(
        _aggregate_ordered_rows(flagged_df, expr(f"place div {max_rows}"))
    )
    release_materialized(indexed_df, duplicates_df)
    return sections_df


def _aggregate_ordered_rows(
    flagged_df: DataFrame, block_id: Column | None = None
) -> DataFrame:
    """Collect the sorted ``rows`` per conversation, or per ``block_id`` within it, and add ``outline`` and ``symbols``."""
    last_character = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_character == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_character.isin(*SENTENCE_ENDS), "truncated")
    )
    sorted_rows = sort_array(
        collect_list(struct("turn", "role", "text", "is_repeat", fault.alias("fault")))
    )
    if block_id is None:
        sections_df = flagged_df.groupBy("conv_id").agg(sorted_rows.alias("rows"))
    else:
        by_block = flagged_df.groupBy("conv_id", block_id.alias("block"))
        sections_df = by_block.agg(
            F.min("place").alias("section"), sorted_rows.alias("rows")
        )

    def to_symbol(row: Column) -> Column:
        initial = when(
            row["role"].substr(1, 1).isin(*"sua"), row["role"].substr(1, 1)
        ).otherwise("x")
        usable_symbol = when(row["fault"].isNull(), initial).when(
            row["fault"] == "truncated", upper(initial)
        )
        return usable_symbol.otherwise(UNUSABLE)

    outline = transform(
        "rows",
        lambda row: struct(row["turn"], row["role"].substr(1, 1).alias("initial")),
    )
    return sections_df.withColumns(
        {"outline": outline, "symbols": array_join(transform("rows", to_symbol), "")}
    )


def _add_boundary_states(sections_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each section's entry ``state``, ``previous`` row and ``after`` cost vector (null for the last section)."""
    transitions = apply_row_udf(
        partial(turn_edits.crossings, costs), "array<array<bigint>>", col("symbols")
    )
    summary = struct(
        "section", transitions.alias("ways"), element_at("outline", -1).alias("last")
    )
    by_conversation = sections_df.select("conv_id", summary.alias("summary")).groupBy(
        "conv_id"
    )
    summaries_df = by_conversation.agg(
        sort_array(collect_list("summary")).alias("chain")
    )
    boundaries = apply_row_udf(
        lambda matrices: list(turn_edits.compute_section_boundaries(costs, matrices)),
        _BOUNDARIES_TYPE,
        col("chain.ways"),
    )

    def build_boundary_row(boundary: Column, idx: Column) -> Column:
        after = when(idx + 1 < size("chain"), boundary["after"]).alias("after")
        previous = get("chain", idx - 1)["last"].alias("previous")
        return struct(
            get("chain", idx)["section"].alias("section"),
            boundary["state"],
            after,
            previous,
        )

    boundaries_df = materialize(
        summaries_df.withColumn("found", boundaries).select(
            inline(transform("found", build_boundary_row))
        )
    )
    return sections_df.join(boundaries_df, "section").withColumn("is_whole", lit(False))


def _repair_sections(sections_df: DataFrame, costs: EditCosts) -> DataFrame:
    def get_previous_row(idx: Column) -> Column:
        return coalesce(get("outline", idx - 1), "previous")

    def apply_edit(edit: Column) -> Column:
        row = get("rows", edit["at"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(row["turn"].alias("turn"), role.alias("role"), text.alias("text"))

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("rows", lambda row: row["fault"] == fault))
            .cast("bigint")
            .alias(fault)
        )

    gap_sizes = transform(
        "outline",
        lambda row, idx: greatest(
            row["turn"] - get_previous_row(idx)["turn"] - 1, lit(0)
        ),
    )
    invalid_transitions = F.filter(
        "outline",
        lambda row, idx: ~concat(get_previous_row(idx)["initial"], row["initial"]).isin(
            *VALID_ROLE_PAIRS
        ),
    )
    plan = apply_row_udf(
        partial(_plan_edits, costs),
        _PLAN_TYPE,
        *map(col, ("symbols", "state", "after")),
    )
    return sections_df.withColumn("plan", plan).select(
        "conv_id",
        "section",
        "is_whole",
        aggregate(gap_sizes, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "gaps"
        ),
        *map(count_faults, FAULTS),
        size(invalid_transitions).cast("bigint").alias("illegal"),
        "plan.cost",
        array_join("plan.edits.edit", "").alias("audit"),
        transform(
            F.filter("plan.edits", lambda edit: edit["edit"] != "D"), apply_edit
        ).alias("turns"),
    )


def _plan_edits(
    costs: EditCosts, symbols: str, state: int, after: list[int] | None
) -> dict:
    """Return a section's repair cost and edits, each with its target row index and the role it assigns."""
    moves = list(
        turn_edits.find_min_cost_moves(
            costs, symbols, state, tuple(after or costs.at_the_end)
        )
    )
    trailing_inserts = 0 if after else MISSING_TURNS[moves[-1].state]
    moves.append(
        turn_edits.Move("I" * trailing_inserts, costs.insert * trailing_inserts, START)
    )
    return {
        "cost": sum(move.cost for move in moves),
        "edits": list(_expand_moves(moves, state)),
    }


def _expand_moves(
    moves: list[turn_edits.Move], state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    for idx, move in enumerate(moves):
        for edit in move.edits:
            yield edit, None if edit == "I" else idx, (
                EXPECTED_ROLE[state] if edit in "IR" else None
            )
            state = NEXT_STATE[state] if edit == "I" else move.state
