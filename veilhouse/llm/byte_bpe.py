"""Byte-level byte-pair encoding (BPE) and decoding using Spark's higher-order functions, without a Python worker.

Each word starts as an array of byte token ids. A fold merges the leftmost lowest-ranked pair until no mergeable pair
remains, looking up ranks in a literal table. Frequent words in a corpus are encoded once and cached in literal
maps, and all other words are encoded inline. This avoids shuffling documents or their tokens.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    least,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from veilhouse.functions.sql import quoted
from veilhouse.llm.batches import sanitize_text
from veilhouse.llm.byte_ranks import (
    BYTES,
    SPLIT_PATTERN,
    to_java_pattern,
    derive_merges,
    compute_pair_offsets,
    read_ranks,
)
from veilhouse.llm.literal_map import (
    Lookup,
    let,
    literal_array,
    literal_map,
    literal_texts,
)
from veilhouse.sources.scratch import release_materialized, materialize_with_count

# Words up to this length can be cached and merge one pair per step. Longer words merge many pairs per step.
SHORT_WORD_BYTES = 64

# Number of most frequent words that are also cached in a format that is faster to look up but three times as large.
COMMON_WORDS = 30_000

# While a short word is merged, each token is packed into one integer: the rank of its pair with the previous token in
# the high bits, and its id in the low bits. A token is always formed from the same pair, so the first occurrence of
# the minimum value identifies the next merge.
_RANK_SHIFT = 24
_NO_RANK = _ID_MASK = (1 << _RANK_SHIFT) - 1

type RankOf = Callable[[Column, Column], Column]


@dataclass(frozen=True, eq=False)
class ByteLevelCodec:
    """A byte-level BPE codec that produces the same ids as tiktoken, with special tokens treated as ordinary text.

    Null text is treated as empty and produces no ids, and invalid UTF-8 is replaced. Texts and words of any length
    are encoded in full. Rows are encoded independently, so duplicate rows, extra columns and empty DataFrames need
    no special handling.
    """

    pattern: str
    id_count: int
    longest_token: int
    byte_tokens: Column
    pieces: Column
    offsets: Column
    ranks: Column
    known_words: tuple[Lookup, ...] = ()

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteLevelCodec":
        """Load a codec from a ``.tiktoken`` file. Only the driver reads the file."""
        return cls.of(spark, read_ranks(path), pattern)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> "ByteLevelCodec":
        """Build a codec from a trained vocabulary. Merges are applied within each match of ``pattern``."""
        id_count = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        if id_count > _NO_RANK:
            raise ValueError(f"ids must be below {_NO_RANK}")
        merges = {(left, right): rank for left, right, rank in derive_merges(ranks)}
        offsets = compute_pair_offsets(merges)
        slots = {
            offsets[left] + right: right << _RANK_SHIFT | rank
            for (left, right), rank in merges.items()
        }
        slot_count = max(slots, default=0) + 1
        # Initial packed tokens for every (previous byte, byte) pair, followed by those for bytes that start a word.
        pairs = [
            (ranks.get(prev_byte + byte, _NO_RANK), byte)
            for prev_byte in BYTES
            for byte in BYTES
        ]
        pairs += [(_NO_RANK, byte) for byte in BYTES]
        return cls(
            to_java_pattern(pattern),
            id_count,
            max(map(len, ranks)),
            byte_tokens=literal_array(
                spark, [rank << _RANK_SHIFT | ranks[byte] for rank, byte in pairs]
            ),
            pieces=literal_array(
                spark, [id_to_token.get(rank) for rank in range(id_count)]
            ),
            offsets=literal_array(
                spark, [offsets.get(left, slot_count) for left in range(id_count)]
            ),
            ranks=literal_array(
                spark, [slots.get(slot, _NO_RANK) for slot in range(slot_count)]
            ),
        )

    def remembering(
        self, documents: DataFrame, column: str = "text", max_words: int = 300_000
    ) -> "ByteLevelCodec":
        """Return a copy of this codec with cached encodings of the most frequent words in ``documents``.

        :param max_words: limits the lookup maps held by every task, at about 40 bytes per word. The driver needs ten
            times that memory to send them. This affects only performance, never the resulting ids.
        """
        words_df = documents.select(explode(self._words(column)).alias("key"))
        counts_df = (
            words_df.filter(octet_length("key") <= SHORT_WORD_BYTES)
            .groupBy("key")
            .count()
            .filter("count > 1")
        )
        frequent_df = counts_df.orderBy(desc("count"), "key").limit(max_words)
        repartitioned_df = frequent_df.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, "key"
        )
        encoded_df = repartitioned_df.select(
            "key", "count", self._folded(col("key")).alias("value")
        )
        materialized_df, word_count = materialize_with_count(encoded_df, lit(True))
        frequency = col("count")
        ids_csv = array_join(col("value").cast("array<string>"), ",")
        most_frequent_df = materialized_df.orderBy(frequency.desc(), "key").limit(
            COMMON_WORDS
        )
        common_lookup = literal_map(
            most_frequent_df, min(word_count, COMMON_WORDS), frequency
        )
        csv_lookup = literal_texts(
            materialized_df.withColumn("value", ids_csv), word_count, frequency
        )
        release_materialized(materialized_df)
        return replace(
            self,
            known_words=(
                common_lookup,
                lambda word: split(csv_lookup(word), ",").cast("array<int>"),
            ),
        )

    def encode(self, column: str = "text") -> Column:
        """Encode each text as an array of token ids."""

        def encode_word(word: Column) -> Column:
            return coalesce(
                *(lookup(word) for lookup in self.known_words), self._folded(word)
            )

        return flatten(transform(self._words(column), encode_word))

    def decode(self, ids: Column) -> Column:
        """Decode ids to bytes, which may not be valid UTF-8. Null returns null, and an unknown id raises an error."""

        def decode_token(token_id: Column) -> Column:
            return coalesce(
                get(self.pieces, token_id),
                raise_error(format_string("unknown token id %s", token_id)),
            )

        # Only strings can be joined in one pass, so the pieces are typed as strings. Spark does not validate the bytes.
        return array_join(transform(ids, decode_token), "").cast("binary")

    def _words(self, column: str) -> Column:
        return regexp_extract_all(sanitize_text(quoted(column)), lit(self.pattern), 0)

    def _folded(self, word: Column) -> Column:
        def build_initial_tokens(byte_values: Column) -> Column:
            def lookup_byte_token(value: Column, index: Column) -> Column:
                prev_byte = coalesce(get(byte_values, index - 1), lit(len(BYTES)))
                return get(self.byte_tokens, prev_byte * len(BYTES) + value)

            return transform(byte_values, lookup_byte_token)

        def merge_tokens(tokens: Column) -> Column:
            def get_rank_or_null(left: Column, right: Column) -> Column:
                return let(
                    self._rank_of(left, right),
                    lambda rank: when(rank != _NO_RANK, rank.cast("int")),
                )

            long_word_ids = _merge_in_parallel(
                _ids(tokens), get_rank_or_null, self.longest_token
            )
            return _if_else(
                size(tokens) <= SHORT_WORD_BYTES,
                _ids(_merge_sequentially(tokens, self._rank_of)),
                long_word_ids,
            )

        byte_values = transform(
            split(F.decode(word.cast("binary"), "ISO-8859-1"), ""),
            lambda byte: F.ascii(byte),
        )
        return let(let(byte_values, build_initial_tokens), merge_tokens)

    def _rank_of(self, left: Column, right: Column) -> Column:
        """Return a pair's rank, or ``_NO_RANK``. Each slot stores its pair's right id in the bits above the rank."""
        slot = get(self.ranks, get(self.offsets, left) + right)
        return least(
            slot.bitwiseXOR(shiftleft(right.cast("bigint"), _RANK_SHIFT)), lit(_NO_RANK)
        )


def _ids(tokens: Column) -> Column:
    return transform(tokens, lambda token: token.bitwiseAND(_ID_MASK).cast("int"))


def _merge_sequentially(tokens: Column, get_rank: RankOf) -> Column:
    """Merge one pair per step. Each merge looks up two new ranks and drops the pair's right token."""

    def merge_pair(word: Column, merged_id: Column, right_index: Column) -> Column:
        def pack_token(prev_id: Column, token_id: Column) -> Column:
            return shiftleft(get_rank(prev_id, token_id), _RANK_SHIFT).bitwiseOR(
                token_id
            )

        def update_token(token: Column, index: Column) -> Column:
            merged_token = pack_token(
                get(word, index - 1).bitwiseAND(_ID_MASK), merged_id
            )
            left_value = _if_else(index + 1 < right_index, token, merged_token)
            right_value = _if_else(
                index - 1 > right_index,
                token,
                _if_else(
                    index > right_index,
                    pack_token(merged_id, token.bitwiseAND(_ID_MASK)),
                    tombstone,
                ),
            )
            return _if_else(index < right_index, left_value, right_value)

        tombstone = lit(-1).cast("bigint")
        return array_remove(transform(word, update_token), tombstone)

    def merge_lowest_ranked(word: Column, min_token: Column) -> Column:
        merged_id = shiftright(min_token, _RANK_SHIFT)
        right_index = array_position(word, min_token).cast("int") - 1
        return _if_else(
            merged_id == _NO_RANK,
            word,
            let(
                right_index,
                lambda right_index: merge_pair(word, merged_id, right_index),
            ),
        )

    return aggregate(
        tokens,
        tokens,
        lambda word, _: let(
            array_min(word), lambda min_token: merge_lowest_ranked(word, min_token)
        ),
    )


def _if_else(condition: Column, value: Column, otherwise: Column) -> Column:
    """Build a SQL ``if`` expression, which Spark interprets faster than ``CASE``."""
    return call_function("if", condition, value, otherwise)


def _merge_in_parallel(ids: Column, get_rank: RankOf, max_token_len: int) -> Column:
    """In each step, merge every pair that has the lowest rank within ``max_token_len`` tokens of it.

    No earlier merge could consume either token of such a pair, so the ids match those of sequential merging, while
    the number of steps that do any work barely grows with word length.
    """

    def compute_window_mins(ranks: Column) -> Column:
        blocks = sequence(lit(0), (size(ranks) / max_token_len).cast("int"))
        starts = transform(
            blocks, lambda block: greatest(block - 1, lit(0)) * max_token_len + 1
        )
        return transform(
            starts, lambda start: array_min(F.slice(ranks, start, 3 * max_token_len))
        )

    def compute_merge_flags(ranks: Column, window_mins: Column) -> Column:
        def flag_pair(rank: Column, index: Column) -> Column:
            overlap_flag = when(rank == get(ranks, index - 1), "o").otherwise("f")
            return when(
                rank == get(window_mins, (index / max_token_len).cast("int")),
                overlap_flag,
            ).otherwise("-")

        # In a run of overlapping equal pairs, merge ("m") every other pair from the first and drop ("d") its right token.
        return regexp_replace(
            array_join(transform(ranks, flag_pair), ""), r"(?:f|\Go).", "md"
        ).cast("binary")

    def apply_merge_flags(tokens: Column, ranks: Column, flags: Column) -> Column:
        def update_token(token: Column, index: Column) -> Column:
            flag = substring(flags, index + 1, 1)
            return when(flag == b"m", get(ranks, index)).when(flag != b"d", token)

        return array_compact(transform(tokens, update_token))

    def merge_pairs(tokens: Column, ranks: Column) -> Column:
        flags = let(
            compute_window_mins(ranks),
            lambda window_mins: compute_merge_flags(ranks, window_mins),
        )
        merged_ids = let(flags, lambda flags: apply_merge_flags(tokens, ranks, flags))
        return struct(
            merged_ids.alias("ids"), array_min(ranks).isNull().alias("is_done")
        )

    def run_merge_step(word: Column, _: Column) -> Column:
        ranks = transform(
            word["ids"],
            lambda token, index: get_rank(token, get(word["ids"], index + 1)),
        )
        return when(word["is_done"], word).otherwise(
            let(ranks, lambda ranks: merge_pairs(word["ids"], ranks))
        )

    return aggregate(
        ids,
        struct(ids.alias("ids"), lit(False).alias("is_done")),
        run_merge_step,
        lambda word: word["ids"],
    )
