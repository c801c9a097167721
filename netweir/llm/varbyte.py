"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths stored separately.

A control byte holds four two-bit codes (byte length minus one), starting from the lowest bits. The data bytes are
little-endian. Because lengths are separate from the data, a whole block decodes with vectorized table lookups.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the lengths of its four integers and the masks that extract them from four-byte reads.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    byte_mask = np.ones((len(values), 4), bool)
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for byte_index in (1, 2, 3):
        byte_mask[:, byte_index] = needs_byte = values >= 1 << 8 * byte_index
        codes[: len(values)] += needs_byte
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        values.view(np.uint8).compress(byte_mask.ravel()).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    keys = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS.take(keys, axis=0).ravel()[:count]
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return (
        uint32_view[np.cumsum(lengths, dtype=np.int64) - lengths]
        & _MASKS.take(keys, axis=0).ravel()[:count]
    )


def control_size(count: int) -> int:
    return (count + 3) // 4
