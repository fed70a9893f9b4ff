"""Word shingles of whole text columns, hashed with numpy straight from Arrow buffers.

Words are maximal runs of characters other than space and the ASCII controls
tab to carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
PIECE_BYTES = 1 << 20  # bytes hashed at a time: bounds the working arrays whatever the text length

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES + 1), _powers(_BASE_INVERSE, PIECE_BYTES + 1)


def _piece_hashes(raw: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of ``raw``: a polynomial over its bytes, shifted to the word's start."""
    blank = _BLANK[raw]
    edge = np.diff(np.concatenate(([True], blank, [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    n = len(raw)
    up, down = (_UP, _DOWN) if n <= PIECE_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of all words of one text given as UTF-8 bytes, in order."""
    if len(raw) <= PIECE_BYTES:
        return _piece_hashes(raw)
    parts, at = [], 0
    while at < len(raw):
        end = min(at + PIECE_BYTES, len(raw))
        while end < len(raw) and not _BLANK[raw[end]]:  # cut only between words
            end += 1
        parts.append(_piece_hashes(raw[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_set(words: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; fewer words count as one shingle, none as no shingle."""
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + n] * _PLACE[k]
    return np.unique(mix(total))


def text_shingles(texts: pa.Array, size: int = SIZE) -> Iterator[np.ndarray]:
    """The shingle set of each text of an Arrow string array; NULL gives an empty set."""
    for raw in text_bytes(texts):
        yield shingle_set(word_hashes(raw), size)


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string array, without copying; NULL counts as empty."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    filled = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield raw[at[i]:at[i + 1]] if filled[i] else raw[:0]
