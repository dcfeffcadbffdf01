"""Integer arrays as compact bytes, and runs gathered from flat arrays."""

from __future__ import annotations

import struct

import numpy as np
import zstandard


def pack(*arrays: np.ndarray) -> bytes:
    """Compressed arrays; bytes of one weight lie together, as high ones are mostly zero."""
    parts = []
    for array in arrays:
        parts += [struct.pack("<BQ", array.itemsize, len(array)),
                  array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()]
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(packed), 0, []
    while at < len(data):
        size, count = struct.unpack_from("<BQ", data, at)
        at += 9
        planes = np.frombuffer(data, np.uint8, size * count, at).reshape(size, count)
        out.append(np.ascontiguousarray(planes.T).view(f"<u{size}").ravel())
        at += size * count
    return out


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the runs ``start`` to ``start + size``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
