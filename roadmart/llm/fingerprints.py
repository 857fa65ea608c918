"""Document fingerprints by one-permutation MinHash.

A text's word shingles are hashed once and dealt into bins by their upper
bits; each bin keeps its smallest hash.  Bins left empty borrow from a bin that
a fixed random sequence of their own names ("optimal densification"), so that
short texts compare as well as long ones.  Only the lowest bits of each bin
are stored.  Two unequal values agree in these by chance, which ``likeness``
corrects for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from roadmart.llm.text_features import BETWEEN_SPACES, blocks, mix, tokens

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Bits stored per bin.
KEPT_BITS = 4

#: Of a text without words, hexadecimal like all others.
EMPTY = "-" * (BINS * KEPT_BITS // 4)

_PROBES = (mix(np.arange(1, 64 * BINS + 1, dtype=np.uint64)) >> np.uint64(64 - BIN_BITS)).astype(np.int64).reshape(-1, BINS)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + words[i:i + len(total)]
    return mix(total)


def fill_empty(least: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Give each empty bin the value of the first full bin in its own sequence."""
    least, empty = least.copy(), np.flatnonzero(~full)
    source = np.flatnonzero(full)
    for probes in _PROBES:
        if not len(empty):
            return least
        found = full[probes[empty]]
        least[empty[found]] = least[probes[empty[found]]]
        empty = empty[~found]
    # So few bins are full that the sequences missed them: deal these out directly.
    least[empty] = least[source[(mix(empty.astype(np.uint64)) % np.uint64(len(source))).astype(np.int64)]]
    return least


def pack(shingles: np.ndarray) -> str:
    """The fingerprint of a text, given its shingles' hashes."""
    if not len(shingles):
        return EMPTY
    ordered = np.sort(shingles)
    bins = (ordered >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    least, full = np.zeros(BINS, np.uint8), np.zeros(BINS, bool)
    full[bins[first]] = True
    least[bins[first]] = (ordered[first] & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
    least = fill_empty(least, full)
    return ((least[::2] << 4) | least[1::2]).tobytes().hex()


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of every text in a string column; nulls count as empty."""
    out: list[str] = []
    for first, end, data, bounds in blocks(texts):
        words, rows, _ = tokens(data, bounds, BETWEEN_SPACES)
        ends = np.searchsorted(rows, np.arange(end - first + 1))
        out += [pack(shingle_hashes(words[a:b])) for a, b in zip(ends, ends[1:])]
    return out


def likeness(one: str, other: str) -> float:
    """Estimated share of common shingles (0 to 1) of two texts, from their fingerprints."""
    if one == other:
        return 1.0
    if EMPTY in (one, other):
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    differ = a ^ b
    same = (np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> 4 == 0)) / BINS
    chance = 2.0 ** -KEPT_BITS
    return float(max(0.0, (same - chance) / (1.0 - chance)))
