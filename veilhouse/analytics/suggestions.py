"""Suggest masking classes from similar catalog columns to detect unmasked personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    when,
)

from veilhouse.catalog.control import TABLE_KEY
from veilhouse.functions.text import is_held_out
from veilhouse.specs import MASKED_CLASSES

CLASSES = (0, *MASKED_CLASSES)

# Each feature's SQL expression and cap on its total vote weight. A frequent column name dominates,
# the name's suffix outweighs a single example, and the column position only breaks ties.
VOTING_FEATURES = {
    "name": ("column_name", 1000.0),
    "last_word": ("substring_index(lower(column_name), '_', -1)", 1.5),
    "place": ("concat_ws('/', is_key, column_pos)", 0.01),
}


def suggest_mask_classes(policies: DataFrame) -> DataFrame:
    """Predict a ``suggested_class`` for every named column by a weighted vote of similar columns.

    ``held_out`` tables are excluded from voting so that they can be used to evaluate the suggestions.
    Ties and columns with no matching features resolve to the lowest class.
    """
    columns = policies.dropna(subset="column_name").withColumns(
        {
            "given_class": when(
                col("treatment") == "masked", col("mask_class")
            ).otherwise(0),
            "held_out": is_held_out("table_name"),
        }
    )
    group_cols = [*TABLE_KEY, "column_name", "given_class", "held_out"]
    stack_args = ", ".join(
        f"'{name}', {expr}, {limit}D" for name, (expr, limit) in VOTING_FEATURES.items()
    )
    features = columns.selectExpr(
        *group_cols,
        f"stack({len(VOTING_FEATURES)}, {stack_args}) AS (kind, cue, vote_limit)",
    )

    weight = least(lit(1.0), F.max("vote_limit") / count("*"))
    votes = (
        features.filter(~col("held_out"))
        .groupBy("kind", "cue")
        .agg(
            *(
                (count_if(col("given_class") == code) * weight).alias(f"for_{code}")
                for code in CLASSES
            )
        )
    )
    vote_totals = array(
        *(F.round(coalesce(F.sum(f"for_{code}"), lit(0.0)), 9) for code in CLASSES)
    )
    suggested_class = lit(list(CLASSES))[
        array_position("totals", array_max("totals")) - 1
    ]
    return (
        features.join(votes, ["kind", "cue"], "left")
        .groupBy(*group_cols)
        .agg(vote_totals.alias("totals"))
        .select(*group_cols, suggested_class.alias("suggested_class"))
        .withColumn(
            "needs_review", (col("given_class") == 0) & (col("suggested_class") != 0)
        )
    )
