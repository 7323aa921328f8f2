"""Lossless compression of numeric arrays into binary blobs, for data that is shuffled or stored many times."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<3sq"


def deflated(numbers: np.ndarray) -> bytes:
    """Flatten and compress an array. Bytes are grouped by significance, which greatly improves compression."""
    downcast = _downcast_if_lossless(numbers.ravel())
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy()
    header = struct.pack(_HEADER_FORMAT, downcast.dtype.str.encode(), len(downcast))
    return header + pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def decompress_array(blob: bytes, dtype: str) -> np.ndarray:
    """Decompress a blob produced by `deflated` into a flat array of the given dtype."""
    dtype_code, size = struct.unpack_from(_HEADER_FORMAT, blob)
    stored_dtype = np.dtype(dtype_code.decode())
    payload = blob[struct.calcsize(_HEADER_FORMAT) :]
    byte_planes = np.frombuffer(
        pa.decompress(payload, size * stored_dtype.itemsize, "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(stored_dtype.itemsize, size), axis=1)
        .ravel()
        .view(stored_dtype)
        .astype(dtype, copy=False)
    )


def decompress_and_concat(rows: list[list[bytes]], *dtypes: str) -> list[np.ndarray]:
    """Decompress rows of blobs and concatenate them into one array per column."""
    return [
        np.concatenate([decompress_array(row[i], dtype) for row in rows])
        for i, dtype in enumerate(dtypes)
    ]


def _downcast_if_lossless(numbers: np.ndarray) -> np.ndarray:
    dtype = (
        np.float32
        if numbers.dtype.kind == "f"
        else np.min_scalar_type(numbers.max(initial=0))
    )
    with np.errstate(over="ignore"):
        downcast = numbers.astype(dtype)
    return downcast if np.array_equal(downcast, numbers) else numbers
