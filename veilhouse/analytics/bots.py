"""Detect bots missing from the bot list. They are masked as human users, which understates automation."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    hour,
    hypot,
    lit,
    log,
    log1p,
    sin,
    weekday,
)

from veilhouse.conventions import CHANGE_SEQ, CHANGE_TS
from veilhouse.functions.logic import is_true
from veilhouse.functions.text import is_held_out
from veilhouse.functions.times import seconds_between, time_literal
from veilhouse.operators.directory import deduplicate_bots
from veilhouse.operators.sequence import add_sequence_columns
from veilhouse.sources.schemas import DOCUMENT_KEY
from veilhouse.sources.scratch import create_local_dataframe

MIN_CHANGES = 5
QUICK_REACTION_SECONDS = 600

FEATURES = (
    "volume",
    "weekend_share",
    "hour_focus",
    "quick_share",
    "reaction_time",
    "no_terminal_share",
)


def build_user_features(feed: DataFrame, bots: DataFrame) -> DataFrame:
    """Compute ``changes``, ``FEATURES``, ``is_listed`` and ``held_out`` for users with at least ``MIN_CHANGES``.

    Bots are active at all hours and react to a document's previous change within minutes. ``hour_focus``
    measures how concentrated activity is around one time of day, regardless of the user's time zone.
    """
    # Reverse the sort order so that the next row is the document's previous change.
    changes = feed.select(
        *DOCUMENT_KEY,
        (time_literal(datetime(1970, 1, 1)) - col(CHANGE_TS)).alias("back_in_time"),
        bitwise_not(CHANGE_SEQ).alias("back_in_sequence"),
        CHANGE_TS,
        col("changed_by").alias("user_id"),
        col("terminal").isNull().alias("no_terminal"),
    )
    ordered = add_sequence_columns(
        changes,
        DOCUMENT_KEY,
        ["back_in_time", "back_in_sequence"],
        following=[CHANGE_TS],
    )
    reaction_seconds = seconds_between(col(f"next_{CHANGE_TS}"), col(CHANGE_TS))
    hour_angle = hour(CHANGE_TS) * (math.tau / 24)
    feature_exprs = (
        log(count("*")),
        count_if(weekday(CHANGE_TS) >= 5) / count("*"),
        hypot(avg(sin(hour_angle)), avg(cos(hour_angle))),
        avg((reaction_seconds < QUICK_REACTION_SECONDS).cast("int")),
        avg(log1p(reaction_seconds)) - math.log1p(3600),
        count_if("no_terminal") / count("*"),
    )
    # Round so that results are reproducible regardless of floating-point summation order.
    features = [
        F.round(coalesce(expr, lit(0.0)), 6).alias(name)
        for name, expr in zip(FEATURES, feature_exprs)
    ]
    return (
        ordered.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(count("*").alias("changes"), *features)
        .filter(col("changes") >= MIN_CHANGES)
        .join(deduplicate_bots(bots), "user_id", "left")
        .withColumns(
            {"is_listed": is_true(col("is_bot")), "held_out": is_held_out("user_id")}
        )
        .drop("is_bot")
    )


def train_bot_model(features_df: DataFrame, path: str) -> None:
    """Fit a logistic regression on the training split and save it to ``path``, which must not exist yet."""
    train_df = features_df.filter(~col("held_out")).select(
        array(*FEATURES).alias("values"),
        col("is_listed").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # A weak, neutral prior keeps the fit well-defined when the training set has no bots or is empty.
    prior = [([0.0] * len(FEATURES), label, 0.01) for label in (0.0, 1.0)]
    train_df = train_df.unionByName(
        create_local_dataframe(features_df.sparkSession, prior, train_df.schema)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    estimator.fit(train_df.withColumn("features", array_to_vector("values"))).save(path)


def score_users(features_df: DataFrame, path: str) -> DataFrame:
    """Return each user's bot probability as ``score``, using the model saved at ``path``."""
    model = LogisticRegressionModel.load(path)
    # As with the features, round so that summation order during training does not affect the scores.
    intercept, *weights = (
        float(f"{weight:.4f}") for weight in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (weight * col(name) for weight, name in zip(weights, FEATURES)), lit(intercept)
    )
    return features_df.select(
        "user_id",
        "changes",
        "is_listed",
        "held_out",
        (1 / (1 + exp(-margin))).alias("score"),
    )
