"""Word shingles of texts as 64-bit hashes, computed over whole byte arrays with numpy.

Words are runs of letters, digits and underscores in the lower-cased text. A text
of fewer than ``size`` words has one shingle of all its words; a text without words
has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
_PIECE = 1 << 16  # characters hashed at once, which bounds the arrays and the two tables of powers
_OTHER = re.compile(r"[^\w\x00-\x7f]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() or b == 0x5F for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, base))), dtype=np.uint64)


_UP = _powers(_BASE, 4 * _PIECE + 64)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), 4 * _PIECE + 64)


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of bounded length that don't cut a word (but for one longer than a part)."""
    at = 0
    while len(text) - at > _PIECE:
        end = at + _PIECE
        while end > at and (text[end - 1].isalnum() or text[end - 1] == "_"):
            end -= 1
        end = end if end > at else at + _PIECE
        yield text[at:end]
        at = end
    yield text[at:] if at else text


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, in order."""
    found = []
    for piece in _pieces(text):
        piece = piece.lower()
        if not piece.isascii():
            piece = _OTHER.sub(" ", piece)
        raw = np.frombuffer(piece.encode("utf-8", "replace"), np.uint8)
        edge = np.flatnonzero(np.diff(_IS_WORD[raw], prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[raw] * _UP[: raw.size], dtype=np.uint64)))
        found.append(mix((sums[end] - sums[start]) * _DOWN[start]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of ``text``."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not words.size:
        return words
    size = min(size, words.size)
    total = np.zeros(words.size - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + total.size]
    return np.unique(mix(total))
