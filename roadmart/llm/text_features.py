"""Hashed text features, computed over whole Arrow columns at once.

Texts arrive as an Arrow string column; numpy works directly on its UTF-8
buffer, so no Python object is made per document or word.  Buffers are taken
in blocks of a few hundred kilobytes, which bounds the working memory (a
single longer text forms a block of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

SPACE, WORD, SYMBOL = 0, 1, 2

_byte = np.arange(256)
_is_space = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
_is_upper = (_byte >= ord("A")) & (_byte <= ord("Z"))
_is_word = (_byte >= 128) | _is_upper | ((_byte >= ord("a")) & (_byte <= ord("z"))) | (
    (_byte >= ord("0")) & (_byte <= ord("9")))

#: Space, word character (ASCII letter, digit, any non-ASCII byte) or symbol.
WORDS_AND_SYMBOLS = np.where(_is_space, SPACE, np.where(_is_word, WORD, SYMBOL)).astype(np.uint8)
#: Space or anything else: words as they stand between white space.
BETWEEN_SPACES = np.where(_is_space, SPACE, WORD).astype(np.uint8)

_LOWER = (np.where(_is_upper, _byte + 32, _byte) + 1).astype(np.uint64)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: (first row, end row, bytes, row bounds).

    Nulls count as empty texts.  ``bounds`` has one more entry than the block
    has rows and counts from the start of its bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def tokens(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray,
           stem: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hash the tokens of a block: maximal runs of one class, spaces left out.

    ASCII letters count as lower case.  Returns the tokens' hashes, the row
    each belongs to and, if ``stem`` is given, hashes of their first ``stem``
    bytes (0 for tokens that are no longer than that).
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64) if stem else None
    kind = classes[data]
    edge = np.empty(n, bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[bounds[bounds < n]] = True
    starts = np.flatnonzero(edge)
    sizes = np.diff(starts, append=n)
    place = np.arange(n) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    terms = _LOWER[data] * powers[place]
    kept = kind[starts] != SPACE
    rows = np.searchsorted(bounds, starts[kept], "right") - 1
    hashes = mix(np.add.reduceat(terms, starts)[kept])
    if not stem:
        return hashes, rows, None
    terms[place >= stem] = 0
    stems = mix(np.add.reduceat(terms, starts)[kept] + np.uint64(1))
    stems[sizes[kept] <= stem] = 0
    return hashes, rows, stems


def pair_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(3) + right)


def distinct_buckets(rows: np.ndarray, hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct buckets of ``bits`` bits, as (row, bucket) in order."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
