"""Words of whole texts as 64-bit codes, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BLOCK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    """A number per byte: 0 for separators, the same for capitals A-Z and their small letters."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SEPARATORS)] = 0
    return values


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = _byte_values()
_SPACE = _VALUES == 0
_up, _down = _powers(_FACTOR, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    global _up, _down
    if len(data) > len(_up):
        _up, _down = _powers(_FACTOR, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
    space = _SPACE[data]
    first = np.empty(len(data), bool)
    first[:1] = True
    first[1:] = space[:-1]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    sums = np.add.reduceat(_VALUES[data] * _up[:len(data)], starts) * _down[starts]
    return mix(sums), np.diff(np.searchsorted(starts, bounds))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One code per word of all texts in order, and the number of words per text.

    Words are runs of bytes other than the separators; letters A-Z count as
    small. Null texts have no words.
    """
    data, bounds = text_bytes(texts)
    codes, counts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        found, each = _codes(data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        codes.append(found)
        counts.append(each)
        at = end
    return np.concatenate(codes), np.concatenate(counts)
