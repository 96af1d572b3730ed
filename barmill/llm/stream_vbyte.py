"""Stream VByte (Lemire, Kurz and Rupp, 2018): variable-byte integer encoding with separate control and data streams.

Each control byte holds two-bit length codes for four values, starting from the least significant bits. The
codes represent 0, 1, 2 and 4 little-endian data bytes, so the zeros that pad each list to a full control byte
use no data bytes. Every list is therefore byte-aligned in both streams and can be decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barmill.llm.arrays import offsets_of, pack, concat_ranges

_WIDTH_OF_CODE = np.array([0, 1, 2, 4])

# Lookup tables indexed by control byte: the four values' widths, total size, byte offsets and bit masks.
_WIDTHS = _WIDTH_OF_CODE[np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3]
_GROUP_BYTES = _WIDTHS.sum(axis=1)
_BYTE_OFFSETS = np.cumsum(_WIDTHS, axis=1) - _WIDTHS
_MASKS = ((1 << 8 * _WIDTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def count_control_bytes(lengths: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each list length."""
    return (lengths + 3) // 4


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each list of unsigned 32-bit values into control bytes and data bytes."""
    lengths = np.diff(offsets)
    groups = np.insert(
        values.astype("<u4"), np.repeat(offsets[1:], -lengths % 4), 0
    ).reshape(-1, 4)
    codes = (groups > 0).view(np.uint8) + (groups > 0xFF) + (groups > 0xFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = np.compress(_USED_BYTES.take(control, axis=0).ravel(), groups.view(np.uint8))
    control_offsets = offsets_of(count_control_bytes(lengths))
    return pack(control, control_offsets), pack(
        data, offsets_of(_GROUP_BYTES.take(control))[control_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode consecutive lists of the given lengths into a flat array."""
    padded_data = np.concatenate((data, np.zeros(4, np.uint8)))
    uint32_windows = np.ndarray(len(data) + 1, "<u4", padded_data, strides=(1,))
    value_offsets = _BYTE_OFFSETS.take(control, axis=0).ravel()
    value_offsets += np.repeat(offsets_of(_GROUP_BYTES.take(control))[:-1], 4)
    values = uint32_windows.take(value_offsets) & _MASKS.take(control, axis=0).ravel()
    padding_indices = concat_ranges(
        4 * offsets_of(count_control_bytes(lengths))[:-1] + lengths, -lengths % 4
    )
    return np.delete(values, padding_indices)
