"""A Bloom filter, implemented as a broadcast table, that drops unmatched rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# At the size limit the filter uses fewer bits per key, down to a minimum that gives a 10% false positive rate.
MAX_BYTES = 64 * 1024**2
BITS_PER_KEY = 32
MIN_BITS_PER_KEY = 6

# Bits set per key (all within one 64-bit word), and words stored per row of the filter table.
NUM_HASHES = 5
WORDS_PER_ROW = 64


def apply_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame, num_keys: int
) -> DataFrame:
    """Return the rows whose ``key_hash`` is in ``hashes``, plus some false positives, without shuffling ``df``.

    All rows are returned if there are too many hashes to fit in a filter of ``MAX_BYTES``.

    :param hashes: a single-column DataFrame of 64-bit key hashes.
    :param num_keys: the number of rows in ``hashes``.
    """
    num_bits = min(num_keys * BITS_PER_KEY, 8 * MAX_BYTES)
    if num_bits < num_keys * MIN_BITS_PER_KEY:
        return df
    num_rows = num_bits // (64 * WORDS_PER_ROW) + 1

    def locate_bits(hash_col: Column) -> tuple[Column, Column, Column]:
        chunks = (
            shiftrightunsigned(xxhash64(hash_col), 6 * i).bitwiseAND(63)
            for i in range(1 + NUM_HASHES)
        )
        word_index, *bit_positions = (chunk.cast("int") for chunk in chunks)
        masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return (
            pmod(hash_col, lit(num_rows)),
            word_index % WORDS_PER_ROW,
            reduce(lambda a, b: a.bitwiseOR(b), masks),
        )

    per_word = (
        hashes.select(*locate_bits(hashes[0]))
        .toDF("_line", "word", "mask")
        .groupBy("_line", "word")
    )
    per_row = per_word.agg(bit_or("mask").alias("bits")).groupBy("_line")
    filter_table = per_row.agg(
        expr("map_from_entries(collect_list((word, bits))) AS words")
    ).selectExpr(
        "_line",
        f"transform(sequence(0, {WORDS_PER_ROW - 1}), at -> coalesce(words[at], 0L)) AS _words",
    )
    row_index, word_index, mask = locate_bits(key_hash)
    might_contain = get("_words", word_index).bitwiseAND(mask) == mask
    return df.join(
        broadcast(filter_table), (row_index == col("_line")) & might_contain, "semi"
    )
