"""Compact binary blocks of integers, for tables that hold many numbers in a row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """zstd over the values' first bytes, then their second bytes, and so on: small numbers cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpack(block: bytes, count: int, dtype: str) -> np.ndarray:
    """The inverse of :func:`pack` for ``count`` values of ``dtype``."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(block, count * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(dtype).ravel()
