"""Semi-joins on arbitrary conditions, using blocking keys to avoid a full cross join.

Rows on both sides are assigned a few *blocking keys*, chosen so that every matching pair shares at least one:

* equality: the join keys form the blocking key;
* range: a range maps to the few similarly sized bins it overlaps, and a value to its bin at every bin size in use;
* substring: the substring maps to the hash of one of its n-grams, and the searched text to all of its n-gram hashes.

The full condition is evaluated on pairs that share a key. A skewed key is split into a grid of tiles, so no task
compares more than one block of rows from each side at a time. This also handles conditions that yield only one key.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, expr, lit

from veilhouse.frames import fingerprint, fits_broadcast
from veilhouse.operators.bloom import apply_bloom_filter
from veilhouse.operators.conditions import Alternative, Relation, Term, terms_of
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)

BLOCK_ROWS = 4096

# Maximum n-gram length. A substring of up to this many bytes is hashed whole.
NGRAM_BYTES = 32

# Ratio between consecutive bin sizes.
BIN_FACTOR = 4

# SQL templates for a non-decreasing mapping from each type to a double. Strings skip the prefix common to all bounds.
_NUMERIC_CONVERSIONS = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint", "decimal"), "double({0})"),
    **dict.fromkeys(("float", "double"), "greatest(least(double({0}), 1e38), -1e38)"),
    "date": "double(unix_date({0}))",
    "timestamp": "double(unix_seconds({0}))",
    "timestamp_ntz": "(unix_date(date({0})) * 86400D + hour({0}) * 3600 + minute({0}) * 60 + second({0}))",
    "string": "double(conv(hex(rpad(substr(binary({0}), {skipped} + 1), 6, X'00')), 16, 10))",
}
_FRACTIONAL_TYPES = ("decimal", "float", "double")

# SQL expressions for the blocking key arrays of the left side and the right (partner) side.
type Places = tuple[str, str]


def find_matching_rows(
    df: DataFrame,
    partner_df: DataFrame,
    condition: Column,
    alternatives: Sequence[Alternative],
) -> DataFrame:
    """Semi-join the distinct rows in ``df`` to ``partner_df`` on ``condition`` and materialize the result.

    Both inputs are read several times, so they should be materialized and pruned to the required columns.

    :param alternatives: sets of terms such that every matching pair satisfies all terms of at least one set.
    """
    key_pairs = [
        key_pair
        for alternative in alternatives
        for key_pair in _build_blocking_keys(alternative, df, partner_df)
    ]
    exploded_dfs = [
        _explode_blocking_keys(source_df, key_arrays)
        for source_df, key_arrays in zip((df, partner_df), zip(*key_pairs))
    ]
    all_keys_df = (
        exploded_dfs[0]
        .selectExpr("_place", "true AS is_row")
        .union(exploded_dfs[1].selectExpr("_place", "false"))
    )
    block_counts = (
        f"int(ceil(count_if({side}) / {BLOCK_ROWS}))"
        for side in ("is_row", "NOT is_row")
    )
    grid_sizes_df = (
        all_keys_df.groupBy("_place")
        .agg(*map(expr, block_counts))
        .toDF("_place", "_height", "_width")
    )
    common_keys_df, key_count = materialize_with_count(
        grid_sizes_df.filter("_height > 0 AND _width > 0"), lit(True)
    )

    def assign_tiles(
        source_df: DataFrame,
        exploded_df: DataFrame,
        num_blocks: str,
        other_num_blocks: str,
    ) -> DataFrame:
        if not fits_broadcast(common_keys_df):
            exploded_df = apply_bloom_filter(
                exploded_df, col("_place"), common_keys_df.select("_place"), key_count
            )
        joined_df = join_lookup(
            exploded_df, common_keys_df, ["_place"], "inner"
        ).withColumn("_block", fingerprint(source_df))
        return joined_df.selectExpr(
            "*",
            f"pmod(_block, {num_blocks}) AS _own",
            f"explode(sequence(0L, {other_num_blocks} - 1)) AS _other",
        )

    left_df = assign_tiles(df, exploded_dfs[0], "_height", "_width").selectExpr(
        "*", "xxhash64(_place, _own, _other) AS _tile"
    )
    right_df = assign_tiles(
        partner_df, exploded_dfs[1], "_width", "_height"
    ).selectExpr("*", "xxhash64(_place, _other, _own) AS _met")
    # Force a sort-merge join: Spark's size estimates ignore the replicated rows and could wrongly trigger a broadcast.
    matched_df = left_df.join(
        right_df.hint("merge"), expr("_tile = _met") & condition, "semi"
    )
    result_df = materialize(matched_df.to(df.schema).distinct())
    release_materialized(common_keys_df)
    return result_df


def _explode_blocking_keys(df: DataFrame, key_arrays: Sequence[str]) -> DataFrame:
    hashed_arrays = (
        f"transform({key_array}, _place -> xxhash64({index}, _place))"
        for index, key_array in enumerate(key_arrays)
    )
    keyed_df = df.selectExpr("*", f"concat({', '.join(hashed_arrays)}) AS _places")
    # Explode only uses codegen on a plain column, and codegen avoids copying a long string for each blocking key.
    return (
        keyed_df.withColumn("_place", explode_outer("_places"))
        .drop("_places")
        .dropna(subset="_place")
    )


def _build_blocking_keys(
    alternative: Alternative, df: DataFrame, partner_df: DataFrame
) -> Iterator[Places]:
    """Yield the most selective blocking keys available, scoped by the equi-join keys. Null join keys produce none."""
    equality_terms = terms_of(alternative, Relation.EQUAL)

    def scope_by_join_keys(join_keys: Sequence[str], key_array: str) -> str:
        keys_not_null = " AND ".join(
            ["true", *(f"({key}) IS NOT NULL" for key in join_keys)]
        )
        return f"if({keys_not_null}, transform({key_array}, _inner -> xxhash64({', '.join([*join_keys, '_inner'])})), array())"

    for left_keys, right_keys in _choose_blocking_keys(alternative, df, partner_df):
        yield scope_by_join_keys(
            [term.of_row for term in equality_terms], left_keys
        ), scope_by_join_keys([term.of_partner for term in equality_terms], right_keys)


def _choose_blocking_keys(
    alternative: Alternative, df: DataFrame, partner_df: DataFrame
) -> list[Places]:
    for term in terms_of(alternative, Relation.CONTAINS):
        return [_build_ngram_keys(term.of_row, term.of_partner, partner_df)]
    for term in terms_of(alternative, Relation.CONTAINED):
        return [_build_ngram_keys(term.of_partner, term.of_row, df)[::-1]]
    ranges = [
        (lower, upper)
        for lower in terms_of(alternative, Relation.AT_LEAST)
        for upper in terms_of(alternative, Relation.AT_MOST)
        if _NUMERIC_CONVERSIONS.get(_get_base_type(lower.data_type), "")
        == _NUMERIC_CONVERSIONS.get(_get_base_type(upper.data_type))
    ]
    if not ranges:
        return [("array(0L)", "array(0L)")]
    lower, upper = max(ranges, key=lambda bounds: _bounds_share_operand(*bounds))
    # If two ranges overlap, one contains the start of the other. A point-in-range check needs only one direction.
    key_pairs = []
    base_type = _get_base_type(lower.data_type)
    if lower.of_partner != upper.of_partner or lower.of_row == upper.of_row:
        key_pairs.append(
            _build_range_bins(
                upper.of_row, lower.of_partner, upper.of_partner, base_type, partner_df
            )
        )
    if lower.of_row != upper.of_row:
        key_pairs.append(
            _build_range_bins(
                lower.of_partner, upper.of_row, lower.of_row, base_type, df
            )[::-1]
        )
    return key_pairs


def _bounds_share_operand(lower: Term, upper: Term) -> bool:
    return lower.of_row == upper.of_row or lower.of_partner == upper.of_partner


def _build_range_bins(
    value: str, low: str, high: str, base_type: str, ranges_df: DataFrame
) -> Places:
    """Build the bin keys for a value and for a range. A range of any length covers at most ``BIN_FACTOR + 1`` bins."""
    prefix_length, is_valid_range = 0, f"({low}) <= ({high})"
    if base_type == "string":
        bounds = (
            ranges_df.filter(is_valid_range)
            .selectExpr(f"binary(min({low}))", f"binary(max({high}))")
            .first()
        )
        prefix_length = len(commonprefix([bytes(bound or b"") for bound in bounds]))
    point, start, stop = (
        _NUMERIC_CONVERSIONS[base_type].format(expression, skipped=prefix_length)
        for expression in (value, low, high)
    )
    length = f"greatest({stop} - {start}, abs({start}) * 1e-12, {'1e-6' if base_type in _FRACTIONAL_TYPES else '1D'})"
    level = f"floor(log({BIN_FACTOR}, {length}))"

    def build_bin_index(position: str, level: str) -> str:
        return f"floor({position} / pow({BIN_FACTOR}, {level}))"

    levels = _distinct_values_sql(ranges_df.filter(is_valid_range), level)
    value_keys = f"transform({levels}, _level -> xxhash64(_level, {build_bin_index(point, '_level')}))"
    range_keys = f"transform(sequence({build_bin_index(start, level)}, {build_bin_index(stop, level)}), _bin -> xxhash64({level}, _bin))"
    return (
        f"if(({value}) IS NOT NULL, {value_keys}, array())",
        f"if({is_valid_range}, {range_keys}, array())",
    )


def _build_ngram_keys(text: str, substring: str, substrings_df: DataFrame) -> Places:
    """Build the blocking keys for ``text`` (all n-gram hashes) and ``substring`` (its minimum n-gram hash)."""

    def hash_ngrams(value: str, length: str) -> str:
        offsets = f"sequence(1L, greatest(length(_bytes) - {length} + 1, 1L))"
        ngram_hashes = f"transform({offsets}, _start -> xxhash64(substr(_bytes, _start, {length})))"
        return f"transform(array(binary({value})), _bytes -> {ngram_hashes})[0]"

    length = f"least(octet_length({substring}), {NGRAM_BYTES}L)"
    lengths = _distinct_values_sql(
        substrings_df.filter(f"({substring}) IS NOT NULL"), length
    )
    text_keys = f"array_distinct(flatten(transform({lengths}, _length -> {hash_ngrams(text, '_length')})))"
    substring_keys = f"array(array_min({hash_ngrams(substring, length)}))"
    return (
        f"if(({text}) IS NOT NULL, {text_keys}, array())",
        f"if(({substring}) IS NOT NULL, {substring_keys}, array())",
    )


def _distinct_values_sql(df: DataFrame, expression: str) -> str:
    """Collect the distinct bin levels or n-gram lengths (at most about a hundred) into a SQL array literal."""
    values = sorted(df.selectExpr(f"collect_set({expression})").first()[0])
    return f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)"


def _get_base_type(data_type: str) -> str:
    return data_type.partition("(")[0]
