"""Words, shingles and byte n-grams of whole Arrow text columns, as NumPy arrays.

Texts are read straight from the Arrow buffer in windows of about a megabyte,
so memory stays bounded however long one text is, apart from eight bytes per
word of the current batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 20

# Words end at a space or at one of the control characters tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

# Only A to Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and low bits of them behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, WINDOW_BYTES + 4096)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), WINDOW_BYTES + 4096)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about WINDOW_BYTES that end between words."""
    low = 0
    while low < len(data):
        high = min(low + WINDOW_BYTES, len(data))
        if high < len(data):
            end = int(offsets[np.searchsorted(offsets, high)])
            step = high
            while step < end:  # the next separator, unless the text ends before it
                found = np.flatnonzero(SEPARATOR[data[step:min(step + 4096, end)]])
                if len(found):
                    end = step + int(found[0])
                    break
                step += 4096
            high = end
        yield low, high
        low = high


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the range of each text's words among them."""
    data, offsets = text_bytes(texts)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _windows(data, offsets):
        part = LOWER[data[low:high]] if lower else data[low:high]
        inside = ~SEPARATOR[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        begins[cuts] = inside[cuts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        n = high - low
        powers, inverse = (_POWERS, _INVERSE) if n <= len(_POWERS) else (
            _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
        values = (part.astype(np.uint64) + np.uint64(1)) * inside * powers[:n]
        hashes.append(mix(np.add.reduceat(values, starts) * inverse[starts]))
        places.append(starts + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as ascending 64-bit hashes.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    words, ranges = word_hashes(texts)
    factors = _powers(0xD6E8FEB86659FD93, width + 1)[1:]
    usable = max(len(words) - width + 1, 0)
    rolled = np.zeros(usable, np.uint64)
    for k in range(width):
        rolled += words[k:k + usable] * factors[k]
    rolled = mix(rolled)
    for first, last in zip(ranges[:-1], ranges[1:]):
        if last - first >= width:
            yield np.unique(rolled[first:last - width + 1])
        elif last > first:
            whole = np.add.reduce(words[first:last] * factors[:last - first], dtype=np.uint64, keepdims=True)
            yield mix(whole + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)


def gram_counts(texts: pa.Array, bits: int, width: int = 3) -> Iterator[np.ndarray]:
    """For each text, how often each of 2**bits hashed byte n-grams occurs, ignoring A-Z case."""
    data, offsets = text_bytes(texts)
    shift = np.uint32(32 - bits)
    for start, end in zip(offsets[:-1], offsets[1:]):
        counts = np.zeros(1 << bits, np.int64)
        for low in range(int(start), int(end), WINDOW_BYTES):
            part = LOWER[data[low:min(low + WINDOW_BYTES + width - 1, int(end))]].astype(np.uint32)
            usable = len(part) - width + 1
            if usable > 0:
                code = np.zeros(usable, np.uint32)
                for k in range(width):
                    code = code * np.uint32(257) + part[k:k + usable]
                counts += np.bincount((code * np.uint32(2654435769)) >> shift, minlength=1 << bits)
        yield counts
