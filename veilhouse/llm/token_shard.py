"""Binary shard format for the token ids of a contiguous range of documents.

Token ids are stored as frequency ranks, so most fit in one byte. All integers are little-endian::

    header         b"VHTOKEN1", then four 64-bit counts: documents, null doc ids, tokens, vocabulary size
    doc ids        64 bits per document; nulls first
    token offsets  64 bits per document, followed by the total token count
    data offsets   64 bits per document: byte offset of the four-rank group containing its first token
    vocabulary     32 bits per rank: the corresponding token id
    control        one byte per four ranks, see ``varbyte``
    data           one to four bytes per rank

Shards are self-contained, readable without Spark, and can be memory-mapped.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from veilhouse.llm import varbyte
from veilhouse.llm.batches import to_list_array, sizes_to_offsets

MAGIC = b"VHTOKEN1"

# Number of tokens encoded per chunk. Must be a multiple of varbyte.GROUP.
TOKENS_AT_ONCE = 1 << 20

_HEADER = struct.Struct("<8s4q")


def serialize_shard(
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    ids: np.ndarray,
    by_frequency: np.ndarray,
) -> Iterator[bytes]:
    """Serialize a shard, yielding its bytes in chunks.

    :param ids: concatenated token ids of all documents, with per-document counts in ``doc_lengths``.
    :param by_frequency: all distinct token ids, in descending frequency order.
    """
    id_to_rank = np.zeros(by_frequency.max(initial=0) + 1, np.uint32)
    id_to_rank[by_frequency] = np.arange(len(by_frequency))
    token_offsets = sizes_to_offsets(doc_lengths)
    control_chunks = []
    data_chunks = []
    data_offsets = np.zeros(len(doc_lengths), "<i8")
    bytes_written = 0
    for start in range(0, len(ids), TOKENS_AT_ONCE):
        control, data = varbyte.encode(
            id_to_rank.take(ids[start : start + TOKENS_AT_ONCE])
        )
        doc_slice = slice(
            *np.searchsorted(token_offsets[:-1], [start, start + TOKENS_AT_ONCE])
        )
        groups = (token_offsets[:-1][doc_slice] - start) // varbyte.GROUP
        data_offsets[doc_slice] = (
            bytes_written + sizes_to_offsets(varbyte.DATA_BYTES.take(control))[groups]
        )
        control_chunks.append(control)
        data_chunks.append(data)
        bytes_written += len(data)

    yield _HEADER.pack(
        MAGIC, len(doc_lengths), doc_ids.null_count, len(ids), len(by_frequency)
    )
    index = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        token_offsets.astype("<i8"),
        data_offsets,
        by_frequency.astype("<u4"),
    )
    yield from (chunk.tobytes() for chunk in (*index, *control_chunks, *data_chunks))


class TokenShard:
    """Random-access shard reader that decodes only the requested documents.

    :ivar doc_ids: document ids in storage order.
    :ivar starts: each document's token offset within the shard, followed by the total token count.
    """

    def __init__(self, content: pa.Buffer | bytes):
        if len(content) < _HEADER.size or bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a shard of token ids")
        _, num_docs, num_null_ids, num_tokens, vocab_size = _HEADER.unpack_from(content)
        sizes = [
            _HEADER.size,
            8 * num_docs,
            8 * (num_docs + 1),
            8 * num_docs,
            4 * vocab_size,
        ]
        sections = np.split(
            np.frombuffer(content, np.uint8),
            np.cumsum([*sizes, -(-num_tokens // varbyte.GROUP)]),
        )
        doc_ids, self.starts, self._data_starts = (
            section.view("<i8") for section in sections[1:4]
        )
        self._id_of = sections[4].view("<u4")
        self._control = sections[5]
        self._data = sections[6]
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids)

    def ids(self, start: int, stop: int) -> pa.ListArray:
        """Decode the token ids of the documents in the index range ``[start, stop)``."""
        token_start = self.starts[start]
        token_stop = self.starts[stop]
        control = self._control[
            token_start // varbyte.GROUP : -(-token_stop // varbyte.GROUP)
        ]
        ranks = varbyte.decode(control, self._data[self._data_starts[start] :])[
            token_start % varbyte.GROUP :
        ]
        return to_list_array(
            self._id_of.take(ranks[: token_stop - token_start]),
            np.diff(self.starts[start : stop + 1]),
        )
