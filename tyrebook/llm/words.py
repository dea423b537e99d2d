"""Hashes of all words of many texts at once, as NumPy arrays.

Every word gets a polynomial hash modulo 2**64 of its bytes, read off
one running sum over them, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Bytes hashed together; a longer text is cut between two words.
BYTES_AT_ONCE = 1 << 17
#: ASCII white space.
BLANKS = b" \t\n\v\f\r"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads unsigned 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=8)
def _inside(blanks: bytes) -> bytes:
    return bytes(b not in blanks for b in range(256))


def word_hashes(data: bytes, blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and stop (byte places) of every word; words end at the bytes in ``blanks``."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.frombuffer(b"\0" + data.translate(_inside(blanks)) + b"\0", np.uint8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    up, down = _powers(max(BYTES_AT_ONCE, 1 << max(len(codes) - 1, 1).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(up[:len(codes)] * codes, out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts]), starts, stops


def in_pieces(data: bytes, blanks: bytes = BLANKS, size: int = BYTES_AT_ONCE) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut only at blanks.  A word over that length stays whole."""
    inside, start = _inside(blanks), 0
    while len(data) - start > size:
        stop = start + size
        while stop < len(data):  # the next stretch with a blank
            blank = data[stop:stop + 4096].translate(inside).find(0)
            if blank >= 0:
                break
            stop += 4096
        else:
            break
        yield data[start:stop + blank]
        start = stop + blank
    yield data[start:]


def text_hashes(data: bytes, blanks: bytes = BLANKS) -> np.ndarray:
    """Hashes of all words of one text of any length."""
    return np.concatenate([word_hashes(piece, blanks)[0] for piece in in_pieces(data, blanks)])
