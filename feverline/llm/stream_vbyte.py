"""Stream VByte (Lemire, Kurz and Rupp, 2018): integers encoded in one to four bytes, with widths stored separately.

Each control byte stores ``width - 1`` for four values, in two bits each, least significant bits first. The last group
is zero-padded.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of which of the 16 little-endian bytes of its four values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= ((np.arange(256)[:, None] >> _SHIFTS) & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers, returning the control bytes and the data bytes."""
    groups = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    width_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        width_codes[:, 0]
        | width_codes[:, 1] << 2
        | width_codes[:, 2] << 4
        | width_codes[:, 3] << 6
    )
    return (
        control,
        groups.view(np.uint8).ravel()[_STORED_BYTE_MASKS.take(control, axis=0).ravel()],
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers, using one table lookup per control byte to scatter the data bytes."""
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[_STORED_BYTE_MASKS.take(control, axis=0).ravel()] = data
    return decoded_bytes.view("<u4")[:count]
