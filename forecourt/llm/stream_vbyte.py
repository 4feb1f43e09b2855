"""Stream VByte encoding of unsigned 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Lengths are stored separately in control bytes, at two bits per
value, so the decoder reads all of them with one table lookup instead of branching on every byte.
"""

from __future__ import annotations

import numpy as np

# Lookup table from a control byte to the byte lengths of its four values, lowest bits first.
_LENGTHS = (((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1).astype(np.uint8)
# Bit masks that extract a value from a four-byte load, indexed by the value's byte length.
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode(values: np.ndarray) -> bytes:
    """Encode the values as all control bytes followed by all data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * _control_byte_count(len(values)), np.uint8)
    for max_value in _MASKS[1:4]:
        codes[: len(values)] += values > max_value
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = _MASKS.take(codes[: len(values)] + 1).view(np.uint8) > 0
    return control.tobytes() + values.view(np.uint8).compress(byte_mask).tobytes()


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from bytes produced by `encode`."""
    data_start = _control_byte_count(count)
    lengths = _LENGTHS.take(
        np.frombuffer(encoded, np.uint8, data_start), axis=0
    ).ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    if data_start + ends[-1:].sum() != len(encoded):
        raise ValueError("The control bytes do not describe the data bytes")
    # Create one overlapping four-byte window per data byte, so that a single gather loads every value.
    windows = np.ndarray(
        len(encoded) - data_start, "<u4", encoded + bytes(3), data_start, strides=(1,)
    )
    return windows[ends - lengths] & _MASKS.take(lengths)


def _control_byte_count(count: int) -> int:
    return (count + 3) // 4
