"""Words of many texts at once: where they stand in the bytes, which are the same, and how often each occurs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest stretches of true values start and end; none goes over an offset, where one text ends and the next begins."""
    if not inside.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of UTF-8 bytes between ``starts`` and ``ends`` as strings."""
    sizes = ends - starts
    upto = np.append(0, np.cumsum(sizes))
    at = np.arange(upto[-1]) + np.repeat(starts - upto[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(data[at].tobytes())).cast(pa.string())
