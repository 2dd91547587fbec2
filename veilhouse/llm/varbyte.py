"""Variable-byte encoding of 32-bit integers, with lengths stored in separate control bytes.

Each value is stored in one to four low-order bytes. A control byte packs the lengths of four values, two bits
each, least significant first. This is the Stream VByte layout of Lemire, Kurz and Rupp (2018). Value
boundaries depend only on the control bytes, so decoding uses a 256-row lookup table.
"""

import numpy as np

GROUP = 4

_SHIFTS = 2 * np.arange(GROUP)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1

# Indexed by control byte: the encoded size of its four values, and a mask of which of their 16 bytes are stored.
DATA_BYTES = _LENGTHS.sum(axis=1).astype(np.uint8)
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as (control bytes, data bytes), zero-padding the input to a multiple of ``GROUP``."""
    padded = np.zeros(-(-len(values) // GROUP) * GROUP, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::GROUP] << (2 * i) for i in range(GROUP))
    return control, padded.view(np.uint8)[_IS_STORED.take(control, axis=0).ravel()]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four values per control byte. Trailing bytes in ``data`` are ignored."""
    is_stored = _IS_STORED.take(control, axis=0).ravel()
    expanded = np.zeros(len(is_stored), np.uint8)
    expanded[is_stored] = data[: np.count_nonzero(is_stored)]
    return expanded.view("<u4")
