"""Semi- and anti-joins between two tables of any size on a free-text condition from the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, xxhash64

from veilhouse.conventions import SYSTEM
from veilhouse.frames import with_join_hint, fits_broadcast
from veilhouse.functions.logic import all_of
from veilhouse.functions.sql import quoted, quoted_list, extract_words
from veilhouse.operators.bloom import apply_bloom_filter
from veilhouse.operators.conditions import (
    Alternative,
    ConditionReader,
    Relation,
    Term,
    is_selective,
    terms_of,
)
from veilhouse.operators.meetings import find_matching_rows
from veilhouse.operators.skew import find_hot_keys, salted_join
from veilhouse.sources.scratch import release_materialized, materialize

# If no join key has more partner rows than this, use an equi-join with the rest of the condition as a residual filter.
FEW_PARTNERS = 64

_RANGE_RELATIONS = (Relation.AT_LEAST, Relation.AT_MOST)


@dataclass(frozen=True)
class Link:
    """A join from ``table`` to the ``partner`` rows in the same source system that satisfy both conditions."""

    table: str
    partner: str
    join_condition: str
    partner_condition: str | None = None

    def split(
        self, df: DataFrame, partner_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into matched (semi-join) and unmatched (anti-join) rows.

        The full condition is always evaluated, so its decomposition only affects the join strategy. Equi-joins run
        directly. For ranges, substring matches, disjunctions and other predicates, the distinct values of the
        referenced columns are matched first, and the result is then joined back to ``df``.
        """
        df = df.alias(self.table)
        partner_df = partner_df.alias(self.partner)
        if self.partner_condition and not self._filter_joins:
            partner_df = partner_df.filter(self.partner_condition)
        has_system = SYSTEM in df.columns and SYSTEM in partner_df.columns
        system_columns = [
            f"{quoted(name)}.{SYSTEM}" for name in (self.table, self.partner)
        ]
        system_terms = (Term(Relation.EQUAL, *system_columns),) if has_system else ()
        condition = all_of(
            map(
                expr,
                [
                    self._condition,
                    *([" = ".join(system_columns)] if has_system else []),
                ],
            )
        )
        # Fail fast: have Spark analyze the condition before any job runs.
        df.join(partner_df, condition, "semi")

        alternatives, reduced_df = self.alternatives(df, partner_df), self._reduced(
            partner_df
        )
        partner_df = reduced_df.alias(self.partner)
        common_keys = _get_common_join_keys(alternatives)
        join_keys = {
            term.of_row: term.of_partner for term in (*system_terms, *common_keys)
        }
        if common_keys and (
            _is_equi_join(alternatives)
            or _has_few_rows_per_key(partner_df, list(join_keys.values()))
        ):
            return _split_by_keys(df, partner_df, join_keys, condition)

        alternatives = [system_terms + terms for terms in alternatives]
        if _has_single_inequality(alternatives):
            partner_df = _get_widest_bound_per_key(partner_df, *alternatives).alias(
                self.partner
            )
        values_df = materialize(self._mentioned(df).distinct())
        matched_values_df = find_matching_rows(
            values_df.alias(self.table), partner_df, condition, alternatives
        )
        release_materialized(values_df, reduced_df)
        return split_by_values(df, matched_values_df)

    def alternatives(self, df: DataFrame, partner_df: DataFrame) -> list[Alternative]:
        """Decompose the condition into alternatives such that every match satisfies all terms of at least one."""
        return ConditionReader(self.table, df, self.partner, partner_df).alternatives(
            self._condition
        )

    def is_plain(self, df: DataFrame, partner_df: DataFrame) -> bool:
        """Return whether the condition is a pure equi-join."""
        return _is_equi_join(self.alternatives(df, partner_df))

    def is_keyed(self, df: DataFrame, partner_df: DataFrame) -> bool:
        """Return whether the condition prunes candidate pairs. If not, it needs a tiled cross join per system."""
        alternatives = self.alternatives(df, partner_df)
        return all(map(is_selective, alternatives)) or _has_single_inequality(
            alternatives
        )

    @property
    def _filter_joins(self) -> bool:
        return bool(self.partner_condition) and self.table.lower() in extract_words(
            self.partner_condition
        )

    @property
    def _condition(self) -> str:
        combined_condition = (
            f"({self.join_condition}\n) AND ({self.partner_condition}\n)"
        )
        return combined_condition if self._filter_joins else self.join_condition

    def _mentioned(self, df: DataFrame) -> DataFrame:
        condition_words = extract_words(f"{SYSTEM} {self._condition}")
        referenced_columns = [
            name for name in df.columns if extract_words(name) <= condition_words
        ] or df.columns[:1]
        return df.select(*map(quoted, referenced_columns))

    def _reduced(self, partner_df: DataFrame) -> DataFrame:
        """Select the referenced columns, then deduplicate and materialize the result if it is too large to broadcast.

        Deduplicating is safe because one match is enough. Materializing gives Spark the actual size, which after a
        filter is often small enough to broadcast.
        """
        pruned_df = self._mentioned(partner_df)
        return (
            pruned_df
            if fits_broadcast(pruned_df)
            else materialize(pruned_df.distinct())
        )


def split_by_values(df: DataFrame, values_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows with a null-safe join on all columns of ``values_df``.

    ``values_df`` must be distinct and materialized.
    """
    right_expr, left_key = (
        f"struct({quoted_list(values_df.columns)})" + alias
        for alias in (" AS _wanted", "")
    )
    return _split_by_keys(df, values_df.selectExpr(right_expr), {left_key: "_wanted"})


def _split_by_keys(
    df: DataFrame,
    partner_df: DataFrame,
    join_keys: dict[str, str],
    condition: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the semi-join and anti-join of ``df`` with ``partner_df``.

    If ``partner_df`` is too large to broadcast, hot keys are salted and a Bloom filter reduces the semi-join shuffle.
    """
    candidate_df, hot_keys = df, None
    if not (can_broadcast := fits_broadcast(partner_df)):
        left_hash, right_hash = (
            xxhash64(*map(expr, side_keys)) for side_keys in zip(*join_keys.items())
        )
        candidate_df = apply_bloom_filter(
            df, left_hash, partner_df.select(right_hash), partner_df.count()
        )
        hot_keys = find_hot_keys(df, join_keys)
    is_unique = len(set(join_keys.values())) >= len(partner_df.columns)
    right_df = (
        with_join_hint(partner_df, df) if can_broadcast or is_unique else partner_df
    )
    return salted_join(
        candidate_df, right_df, join_keys, "semi", hot_keys, condition
    ), salted_join(df, right_df, join_keys, "anti", hot_keys, condition)


def _get_common_join_keys(alternatives: Sequence[Alternative]) -> list[Term]:
    return [
        term
        for term in terms_of(alternatives[0], Relation.EQUAL)
        if all(term in terms for terms in alternatives)
    ]


def _get_non_equi_relations(alternatives: Sequence[Alternative]) -> list[Relation]:
    relations = (term.relation for terms in alternatives for term in terms)
    return [
        relation
        for relation in relations
        if relation not in (Relation.EQUAL, Relation.PARTNER_ONLY)
    ]


def _is_equi_join(alternatives: Sequence[Alternative]) -> bool:
    return not _get_non_equi_relations(alternatives)


def _has_single_inequality(alternatives: Sequence[Alternative]) -> bool:
    return _get_non_equi_relations(alternatives) in (
        [relation] for relation in _RANGE_RELATIONS
    )


def _has_few_rows_per_key(partner_df: DataFrame, join_keys: Sequence[str]) -> bool:
    key_counts_df = partner_df.groupBy(*map(expr, join_keys)).agg(
        count("*").alias("_rows")
    )
    return key_counts_df.filter(col("_rows") > FEW_PARTNERS).isEmpty()


def _get_widest_bound_per_key(partner_df: DataFrame, terms: Alternative) -> DataFrame:
    """Return the partner row with the least restrictive bound for each join key.

    With a single inequality, a row that matches any partner row for its key also matches this one.
    """
    (bound,) = terms_of(terms, *_RANGE_RELATIONS)
    widest_row = (min_by if bound.relation is Relation.AT_LEAST else max_by)(
        struct("*"), expr(bound.of_partner)
    )
    eligible_df = partner_df.filter(
        all_of(expr(term.of_partner) for term in terms_of(terms, Relation.PARTNER_ONLY))
    )
    grouped = eligible_df.groupBy(
        *(expr(term.of_partner) for term in terms_of(terms, Relation.EQUAL))
    )
    return (
        grouped.agg(widest_row.alias("_widest"))
        .filter("_widest IS NOT NULL")
        .select("_widest.*")
    )
