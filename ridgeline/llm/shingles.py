"""Word shingles of whole texts as 64-bit hashes, and circulant MinHash signatures of their sets.

Words are the runs of characters other than ASCII white space, with A-Z
lower-cased. A text's set holds the distinct shingles of ``width``
consecutive words; a text with fewer words has its whole word sequence as
its only shingle, and a text without words has an empty set.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base)))) for base in (_ODD, inverse))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the index of each text's first word (plus the end).

    A word's hash is a polynomial of its bytes, read off running sums over
    the column's buffer, so no word becomes a Python object.
    """
    texts = texts.fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or at[0] == at[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]
    at -= at[0]
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        low, high = starts[i], ends[j - 1]
        power, inverse = _powers(max(_BLOCK, int(high - low)))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTES[data[low:high]] * power[: high - low], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(out), np.searchsorted(starts, at)


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    words, first = word_hashes(texts)
    run = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        run = run * _ODD + words[k : k + len(run)]
    run = mix(run)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            out.append(np.unique(run[low : high - width + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            for w in words[low:high]:
                whole = mix(np.array([whole]) * _ODD + w)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _permuted(x: np.ndarray) -> np.ndarray:
    """The second permutation, of 32-bit integers, in place."""
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash signatures: one row of ``length`` 32-bit coordinates per set, which must not be empty.

    The first permutation scatters the shingles over a circle of 2^32
    places. Coordinate k shifts the circle by k places, applies the second
    permutation and takes the minimum, so two permutations serve every
    coordinate. Shingles are taken in blocks that fit the CPU's cache.
    """
    out = np.full((len(sets), length), 0xFFFFFFFF, np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    start = 0
    while start < len(sets):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + _BLOCK // 4, "right")) - 1)
        places = (np.concatenate(sets[start:stop]) >> np.uint64(32)).astype(np.uint32)
        if stop == start + 1:  # one set, maybe a long one, in pieces
            heads, pieces = np.zeros(1, np.intp), [places[i : i + _BLOCK] for i in range(0, len(places), _BLOCK)]
        else:
            heads, pieces = bounds[start:stop] - bounds[start], [places]
        for piece in pieces:
            for k in range(length):
                low = np.minimum.reduceat(_permuted(piece + np.uint32(k)), heads)
                np.minimum(out[start:stop, k], low, out=out[start:stop, k])
        start = stop
    return out
