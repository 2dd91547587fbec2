"""Bounded-size lookup tables embedded as literals in a Spark plan, for use inside higher-order functions."""

import base64
import json
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)

# Spark map lookups are linear scans, so a large map is split into an array of small buckets indexed by key hash.
ENTRIES_PER_BUCKET = 2
TEXTS_PER_BUCKET = 4

# Returns the value for a key, or null if the key is missing.
type Lookup = Callable[[Column], Column]


def literal_array(
    spark: SparkSession, values: list[int] | list[bytes | None]
) -> Column:
    """Build a single array literal from integers, or from bytes cast to strings without UTF-8 validation.

    Unlike ``lit``, this does not create a separate expression for each element.
    """
    is_text = any(isinstance(value, bytes) for value in values)
    values_json = json.dumps(
        values, default=lambda data: base64.b64encode(data).decode()
    )
    parsed = from_json(
        lit(values_json), "array<binary>" if is_text else "array<bigint>"
    )
    # Parse the JSON eagerly. In a plan over a local relation, Spark would otherwise reparse it for every lookup.
    query = spark.sql("SELECT 1").select(
        (parsed.cast("array<string>") if is_text else parsed).alias("constant")
    )
    if not is_text:
        return _query_to_literal(query)
    return _to_column(
        spark, query._jdf.queryExecution().optimizedPlan().expressions().head().child()
    )


def literal_map(entries: DataFrame, num_entries: int, frequency: Column) -> Lookup:
    """Build a lookup from ``num_entries`` rows, each with a distinct ``key`` and its ``value``.

    The table is stored in Spark's binary row format, so tasks receive it as a single byte array. It passes through
    a single task and the driver, so the caller must limit its size.

    :param frequency: relative lookup frequency of each key. More frequent keys come first in their buckets.
    """
    get_bucket = _build_bucket_lookup(
        entries,
        num_entries // ENTRIES_PER_BUCKET,
        frequency,
        struct("key", "value"),
        map_from_entries,
    )
    return lambda key: try_element_at(get_bucket(key), key)


def literal_texts(entries: DataFrame, num_entries: int, frequency: Column) -> Lookup:
    """Build a string lookup that is slower than ``literal_map`` but a third of the size.

    Keys and values must be valid UTF-8, and values must be non-empty.
    """
    # Neither byte occurs in valid UTF-8, so keys and values can be concatenated without escaping.
    key_prefix, value_prefix = (lit(byte).cast("string") for byte in (b"\xff", b"\xfe"))
    entry = concat(key_prefix, col("key"), value_prefix, col("value"))
    get_bucket = _build_bucket_lookup(
        entries,
        num_entries // TEXTS_PER_BUCKET,
        -frequency,
        entry,
        lambda items: array_join(items, ""),
    )

    def get_value(key: Column) -> Column:
        suffix = call_function(
            "substring_index",
            get_bucket(key),
            concat(key_prefix, key, value_prefix),
            lit(-1),
        )
        return let(
            call_function("substring_index", suffix, key_prefix, lit(1)),
            lambda v: when(v != "", v),
        )

    return get_value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, which is evaluated and stored in the plan only once, however often it is used."""
    # Aggregating an empty array binds the initial value to the finish function's argument without allocating an array.
    return aggregate(
        array().cast("array<int>"), value, lambda acc, _: acc, lambda acc: body(acc)
    )


def _build_bucket_lookup(
    entries: DataFrame,
    min_buckets: int,
    sort_key: Column,
    entry: Column,
    pack: Callable[[Column], Column],
) -> Lookup:
    """Hash entries into more than ``min_buckets`` buckets and return a lookup from key to bucket.

    Each bucket is built by applying ``pack`` to its entries in descending ``sort_key`` order.
    """
    num_buckets = 1 << min_buckets.bit_length()

    def get_bucket_id(key: Column) -> Column:
        return F.hash(key).bitwiseAND(num_buckets - 1)

    sortable_entry = struct(sort_key.alias("order"), entry.alias("entry"))
    bucketed = entries.select(
        get_bucket_id(col("key")).alias("id"), sortable_entry.alias("ranked")
    )
    per_bucket = bucketed.unionByName(
        entries.sparkSession.range(num_buckets), allowMissingColumns=True
    ).groupBy("id")
    buckets = per_bucket.agg(
        pack(sort_array(collect_list("ranked"), asc=False)["entry"]).alias("bucket")
    )
    table = _query_to_literal(
        buckets.repartition(1).sortWithinPartitions("id").agg(collect_list("bucket"))
    )
    return lambda key: get(table, get_bucket_id(key))


def _query_to_literal(query: DataFrame) -> Column:
    """Execute a query that produces a single array and return the array as a literal."""
    spark = query.sparkSession
    array_data = (
        query._jdf.queryExecution().executedPlan().executeCollect()[0].getArray(0)
    )
    literal_class = spark._jvm.org.apache.spark.sql.catalyst.expressions.Literal
    return _to_column(
        spark, literal_class(array_data.copy(), query._jdf.schema().head().dataType())
    )


def _to_column(spark: SparkSession, expression: JavaObject) -> Column:
    return Column(
        spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
    )
