"""Word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilhouse.llm.batches import concat_lists, list_sizes, sizes_to_offsets

CACHE_BYTES = 64 << 20

# Below this number of words, re-encoding is faster than searching the cache.
_MIN_CACHED_LOOKUP = 1000

# Covers every ASCII whitespace character, plus word boundaries that might affect tokenization.
_PROBE_TEXT = " The cat's\t'hat  12 34\n\nis ... ! é ́x\r\nend\x0b.\x0c"

type Encode = Callable[[Sequence[str]], pa.ListArray]


class WordCache:
    """A caching wrapper with the same output as ``encode``, which maps strings to lists of 32-bit token ids.

    A tokenizer that drops whitespace encodes each word independently, so it only needs to be called
    for cache misses. Any other tokenizer receives the full texts. Broadcast the cache to the
    executors so that each worker reuses its copy across tasks.
    """

    def __init__(self, encode: Encode, capacity: int = CACHE_BYTES):
        self._encode, self._capacity = encode, capacity
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._drops_white_space:
            return self._encode(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        return concat_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
            list_sizes(words),
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        return (
            self._encode([_PROBE_TEXT]).flatten()
            == self._encode(_PROBE_TEXT.split()).flatten()
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(words) < _MIN_CACHED_LOOKUP:
            return self._encode(words.to_pylist())
        if self._known.nbytes > self._capacity:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known.slice(0, len(self._known) // 2)
        # Hashing the few requested words and scanning the cache is cheaper than the reverse.
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        encoded = self._encode(uncached_words.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_batches(
            [self._known, pa.record_batch({"word": uncached_words, "ids": encoded})]
        )
        return self._known["ids"].take(cache_indices)


def pack_ids(ids: pa.ListArray, dtype: str = "<u4") -> pa.BinaryArray:
    """Serialize each list of token ids to the raw bytes of a NumPy array of ``dtype``."""
    values = ids.flatten().to_numpy().astype(dtype, copy=False)
    offsets = pa.array(sizes_to_offsets(list_sizes(ids)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
