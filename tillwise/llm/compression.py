"""Compress columns of small numbers into one binary value for storage and shuffles.

Some operators produce a record for every few bytes of text. One Spark row per record would
take several times the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def compress(*columns: np.ndarray) -> bytes:
    """Compress each column with zstd, splitting it into byte planes first for a better ratio."""
    byte_planes = (
        column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns
    )
    frames = (
        pa.compress(planes.tobytes(), "zstd", asbytes=True) for planes in byte_planes
    )
    return np.array(list(map(len, columns)), "<u4").tobytes() + b"".join(frames)


def decompress(payload: bytes, *dtypes: type) -> list[np.ndarray]:
    """Restore the columns passed to :func:`compress`, given their dtypes."""
    widths = np.array([np.dtype(dtype).itemsize for dtype in dtypes])
    ends = np.cumsum(np.frombuffer(payload, "<u4", len(dtypes)) * widths)
    raw = np.frombuffer(
        pa.decompress(payload[4 * len(dtypes) :], ends[-1], "zstd"), np.uint8
    )
    return [
        np.frombuffer(planes.reshape(width, -1).T.tobytes(), dtype)
        for planes, width, dtype in zip(np.split(raw, ends[:-1]), widths, dtypes)
    ]
