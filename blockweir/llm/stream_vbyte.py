"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes integers in one to four bytes, with lengths stored separately.

Each control byte packs four 2-bit codes (byte length minus one), with the first value's code in the lowest bits. The
data bytes store the values in little-endian order, omitting high-order zero bytes.
"""

import numpy as np

# Lookup table: for each control byte, a mask of which of the 16 bytes of four 32-bit integers are in the data stream.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8)[_stored_byte_positions(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the control bytes and data bytes."""
    if len(control) != -(-count // 4) or len(
        positions := _stored_byte_positions(control, count)
    ) != len(data):
        raise ValueError("the control bytes do not fit the data bytes")
    decoded_bytes = np.zeros(4 * count, np.uint8)
    decoded_bytes[positions] = data
    return decoded_bytes.view("<u4")


def _stored_byte_positions(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTES.take(control, axis=0).reshape(-1)[: 4 * count])
