"""Serialize an ensemble's trees to one compressed binary value, avoiding per-node overhead in Spark.

The header holds the number of trees and the number of internal nodes per tree. It is followed by one Zstandard frame
containing all thresholds, then all leaves, then all features. Numbers are little-endian.
"""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<ii"
_FIELD_DTYPES = {"thresholds": "<f8", "leaves": "<f8", "features": "<i2"}


def pack_trees(trees: pa.ListArray) -> pa.BinaryArray:
    """Serialize each row of a ``trees`` column to a compressed binary value."""
    return pa.array([_pack(row.values) for row in trees], pa.binary())


def unpack_trees(trees: pa.Array) -> pa.Array:
    """Deserialize a packed ``trees`` column to lists. An unpacked column is returned unchanged."""
    if not isinstance(trees, pa.BinaryArray | pa.LargeBinaryArray):
        return trees
    return pa.concat_arrays([_unpack(packed.as_buffer()) for packed in trees])


def _pack(trees: pa.StructArray) -> bytes:
    arrays = [
        np.asarray(trees.field(name).flatten(), dtype)
        for name, dtype in _FIELD_DTYPES.items()
    ]
    header = struct.pack(
        _HEADER_FORMAT, len(trees), len(arrays[0]) // max(1, len(trees))
    )
    return header + pa.compress(b"".join(arrays), "zstd", asbytes=True)


def _unpack(packed: pa.Buffer) -> pa.ListArray:
    num_trees, num_internal = struct.unpack_from(_HEADER_FORMAT, packed)
    sizes = {
        "features": num_internal,
        "thresholds": num_internal,
        "leaves": num_internal + 1,
    }
    layout = np.dtype(
        [
            (name, dtype, (num_trees * sizes[name],))
            for name, dtype in _FIELD_DTYPES.items()
        ]
    )
    nodes = np.ndarray(
        (),
        layout,
        pa.decompress(
            packed[struct.calcsize(_HEADER_FORMAT) :], layout.itemsize, "zstd"
        ),
    )
    arrays = [
        pa.ListArray.from_arrays(np.arange(num_trees + 1) * size, nodes[name])
        for name, size in sizes.items()
    ]
    return pa.ListArray.from_arrays(
        [0, num_trees], pa.StructArray.from_arrays(arrays, list(sizes))
    )
