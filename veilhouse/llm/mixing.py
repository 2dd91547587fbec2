"""Resample the sources of a corpus to target weights, without sorting or shuffling its documents.

If a source's target is 2.4 times its size, every document is included twice, and those whose ID hashes
below a threshold are included a third time. The threshold comes from a histogram of document sizes over
the leading hash bits; only the bucket in which the budget is exhausted is refined using further bits.
Thresholds increase with the budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from veilhouse.frames import union_all
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import materialize, materialize_with_count

HASH_BITS = 60
BUCKET_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def weights_by_name(weights: Mapping[str | None, float]) -> Callable[[Column], Column]:
    """Return a function that looks up a source's weight by name, defaulting to 0."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0),
    )


@dataclass(frozen=True)
class Mix:
    """Sampling plan that determines the number of copies of each document for one or more budgets.

    Documents have ``doc_id``, ``source`` and ``text`` columns. A null source is treated as its own source, and
    null text has size 0. Rows with the same ID, or with a null ID and the same text, get the same number of copies.
    Apart from such duplicates, a source deviates from its target by at most half the size of one document, because
    documents are never split, regardless of length. Other columns pass through regardless of their names, and
    empty input produces an empty mix.

    :ivar sizes: ``doc_id``, ``source``, ``size`` and sampling hash (``draw``) of every document.
    :ivar thresholds: one row per ``source``, with a ``budgets`` array of ``budget``, ``source_size``, ``target``,
        the number of full ``epochs``, and the hash ``threshold`` below which a document gets an extra copy.
    """

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weight_fn: Callable[[Column], Column],
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ) -> Self:
        """Compute the sampling thresholds for every source in a single pass over the text.

        :param weight_fn: returns a source's weight, evaluated on one row per source. Null or negative weights are
            treated as 0.
        :param budgets: mix sizes, as multiples of the corpus size.
        :param max_epochs: maximum number of copies of a document. Any shortfall from a source reaching this cap
            is redistributed among the other sources by weight.
        :param size: document size expression. Defaults to the word count.
        """
        budgets = tuple(sorted(set(map(float, budgets))))
        if not budgets or budgets[0] < 0 or max_epochs < 1:
            raise ValueError(
                "a mix needs budgets of at least 0, and at least one epoch"
            )
        size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
        sizes = materialize(
            documents.select(
                "doc_id", "source", size.alias("size"), _sampling_hash(documents, seed)
            )
        )
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = sources.withColumn(
            "weight", greatest(weight_fn(col("source")).cast("double"), lit(0.0))
        )
        targets = _compute_source_targets(
            sources.select(_null_safe_source_key(), "source_size", "weight"),
            budgets,
            max_epochs,
        )
        plans = _add_sampling_thresholds(
            sizes.select(_null_safe_source_key(), "draw", "size"), materialize(targets)
        )
        entry = struct("budget", "source_size", "target", "epochs", "threshold")
        thresholds = plans.groupBy("origin.source").agg(
            sort_array(collect_list(entry)).alias("budgets")
        )
        return cls(sizes, materialize(thresholds), budgets, seed)

    def allotment(self, budget: float = 1.0) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, the source's size and ``target``, and ``copies`` per document."""
        allocation = self._with_copies(self.sizes, col("draw"), budget)
        return allocation.select(
            "document.*", "plan.source_size", "plan.target", "copies"
        ).drop("draw")

    def take(self, documents: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample ``documents``, emitting each row unchanged once per allocated copy."""
        copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        allocation = self._with_copies(
            documents, _sampling_hash(documents, self.seed), budget
        )
        return allocation.select("document", copies).select("document.*")

    def _with_copies(
        self, documents: DataFrame, sampling_hash: Column, budget: float
    ) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mix was planned for the budgets {self.budgets}")
        plans = self.thresholds.select(
            _null_safe_source_key(),
            col("budgets")[self.budgets.index(budget)].alias("plan"),
        )
        hashed_docs = documents.select(
            struct("*").alias("document"), _null_safe_source_key(), sampling_hash
        )
        copies = col("plan.epochs") + (col("draw") < col("plan.threshold")).cast("int")
        return join_lookup(hashed_docs, plans, ["origin"], "inner").withColumn(
            "copies", copies
        )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(documents: DataFrame, seed: int) -> Column:
    """Hash the document ID, falling back to the text so that rows with a null ID are not all sampled together."""
    fallback = (
        [when(col("doc_id").isNull(), col("text"))]
        if "text" in documents.columns
        else []
    )
    return shiftrightunsigned(
        xxhash64("doc_id", *fallback, lit(seed)), 64 - HASH_BITS
    ).alias("draw")


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` per ``budget``, split into full ``epochs`` and a remainder (``left``).

    Uses water-filling: sources saturate in order of their capacity-to-weight ratio. Assuming all preceding sources
    are saturated gives a candidate size per unit of weight for the rest, and the largest candidate is the solution.
    """
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    allocated = coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    desc_window = budget_window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("origin")
    )
    level = try_divide(
        col("budget") * F.sum("source_size").over(budget_window) - allocated,
        F.sum(weight).over(desc_window),
    )
    return (
        sources.withColumn("budget", explode(lit(list(budgets))))
        .withColumn("level", coalesce(level, lit(0.0)))
        .withColumn(
            "target", least(capacity, weight * F.max("level").over(budget_window))
        )
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .selectExpr(
            "origin",
            "budget",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size AS left",
        )
    )


def _add_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the hash ``threshold`` below which a source's total document size is closest to ``left``."""
    columns = [name for name in targets.columns if name != "left"]
    resolved = [
        targets.filter("left <= 0").select(
            *columns, lit(0).cast("bigint").alias("threshold")
        )
    ]
    pending = targets.filter("left > 0").withColumn("parent", lit(0).cast("bigint"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin", "parent").orderBy("bucket")
    ) - col("size")

    for shift in reversed(range(0, HASH_BITS, BUCKET_BITS)):
        hashed_docs = hashed_docs.withColumn("bucket", shiftright("draw", shift))
        histogram = (
            hashed_docs.groupBy("origin", "bucket")
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("draw"),
                expr("min(draw) < max(draw) AS divisible"),
            )
            .withColumn("parent", shiftright("bucket", BUCKET_BITS))
            .withColumn("before", preceding_size)
        )
        candidates = histogram.join(pending, ["origin", "parent"]).withColumn(
            "left", expr("left - before")
        )
        boundaries, num_pending = materialize_with_count(
            candidates.filter("left > 0 AND left <= size"), col("divisible")
        )
        resolved.append(
            boundaries.filter("NOT divisible").selectExpr(
                *columns, "draw + int(2 * left >= size) AS threshold"
            )
        )
        if not num_pending:
            break
        boundaries = boundaries.filter("divisible")
        pending = boundaries.select(*columns, "left", col("bucket").alias("parent"))
        buckets = boundaries.select("origin", "bucket").distinct()
        hashed_docs = materialize(
            join_lookup(hashed_docs, buckets, buckets.columns, "semi")
        )
    return union_all(resolved)
