"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal), at least six words and four periods long, that can't be extended on
either side.

All runs of a text are found from its suffixes.  Suffixes that begin alike form
classes; taking the longest common prefixes (LCP) first, as Kruskal's algorithm takes
edges, classes are united until only prefixes too short for a run are left.
Each class keeps its places in order.  When two classes with a common prefix of
``l`` words are united, places that become neighbours at a distance ``d`` within
``l`` begin a stretch of ``d + l`` words with period ``d``, and no shorter one, as no
place of the class lies between them.  Every run is met exactly once like this, at
its first word.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
#: The second place of a run shares this many words with the first, or more.
_MIN_LCP = min(max(MIN_WORDS, MIN_PERIODS * d) - d for d in range(1, MIN_WORDS + 1))

#: Start, length and period of a run, counted in words.
Run = tuple[int, int, int]

_CHUNK = 1024


class Places:
    """An ordered set of places, in chunks, so that adding one stays cheap in very large sets."""

    def __init__(self, place: int):
        self.chunks = [[place]]
        self.size = 1

    def __iter__(self) -> Iterator[int]:
        for chunk in self.chunks:
            yield from chunk

    def _chunk(self, place: int) -> int:
        """The chunk in which ``place`` belongs."""
        if len(self.chunks) == 1:
            return 0
        return max(bisect_left(self.chunks, place, key=lambda chunk: chunk[0]) - 1, 0)

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The nearest places before and after one that isn't in the set."""
        c = self._chunk(place)
        chunk = self.chunks[c]
        i = bisect_left(chunk, place)
        after = chunk[i] if i < len(chunk) else self.chunks[c + 1][0] if c + 1 < len(self.chunks) else None
        return chunk[i - 1] if i else None, after

    def add(self, place: int) -> None:
        c = self._chunk(place)
        chunk = self.chunks[c]
        insort(chunk, place)
        self.size += 1
        if len(chunk) > 2 * _CHUNK:
            self.chunks[c:c + 1] = [chunk[:_CHUNK], chunk[_CHUNK:]]


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each has in common with the one before it.

    ``words`` are numbers from 0.  Suffixes are ranked by their first 1, 2, 4, ...
    words until no two are alike; the ranks then tell the common words.
    """
    n = len(words)
    ranks, size = [np.append(words, -1).astype(np.int32)], 1
    while True:
        later = np.append(ranks[-1][size:], np.full(min(size, n + 1), -1))[:n]
        keys = ranks[-1][:n].astype(np.int64) * (n + 1) + later + 1
        order = np.argsort(keys, kind="stable")
        new = np.append(False, np.diff(keys[order]) != 0)
        rank = np.full(n + 1, -1, np.int32)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
        size *= 2
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for i in reversed(range(len(ranks))):
        alike = (ranks[i][a] == ranks[i][b]).astype(np.int64) << i
        common += alike
        a += alike
        b += alike
    return order, common


def _may_repeat(words: np.ndarray) -> bool:
    """Whether any ``_MIN_LCP`` neighbouring words come twice (or seem to, by their hashes)."""
    grams = np.zeros(len(words) - _MIN_LCP + 1, np.uint64)
    for i in range(_MIN_LCP):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(grams)].astype(np.uint64)
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs of a text, given its words as numbers from 0, by start and period."""
    if len(words) < MIN_WORDS or not _may_repeat(words):
        return []
    order, common = sorted_suffixes(words)
    edges = np.flatnonzero(common >= _MIN_LCP)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    first, second, shared = order[edges].tolist(), order[edges + 1].tolist(), common[edges].tolist()
    parent: dict[int, int] = {}
    places: dict[int, Places] = {}

    def root(place: int) -> int:
        if place not in parent:
            parent[place], places[place] = place, Places(place)
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    found = []

    def meet(i: int, j: int, length: int) -> None:
        """Note the run that begins with neighbours ``i`` and ``j``, if it does so at ``i``."""
        d = j - i
        if d + length >= max(MIN_WORDS, MIN_PERIODS * d) and (not i or words[i - 1] != words[j - 1]):
            found.append((i, d + length, d))

    for a, b, length in zip(first, second, shared):
        large, small = root(a), root(b)
        if places[large].size < places[small].size:
            large, small = small, large
        held, moved = places[large], list(places.pop(small))
        parent[small] = large
        around = [held.around(place) for place in moved]
        for i, (place, (before, after)) in enumerate(zip(moved, around)):
            # Neighbours only if no other moved place lies between.
            if before is not None and (not i or moved[i - 1] < before):
                meet(before, place, length)
            if after is not None and (i + 1 == len(moved) or moved[i + 1] > after):
                meet(place, after, length)
        for place in moved:
            held.add(place)
    return sorted(found, key=lambda run: (run[0], run[2]))


def split_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words between ASCII white space, and the same number for equal words."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    known: dict[bytes, int] = {}
    return words, np.array([known.setdefault(w, len(known)) for w in words], np.int64)


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that stay if only the first period of each run is kept."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods; of equal ones the first, then the one with the shortest period."""
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def periodic_runs(text: str | Column) -> Column:
    """Column with the runs of each whole text and the text without its repeats.

    A struct of ``runs`` (array of ``start``, ``length`` and ``period``, by start and
    period), ``strongest`` (the one with most periods, null if there is none) and
    ``collapsed``, the words outside all repeats joined by single blanks.  Null and
    empty texts have no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(f"struct<runs: array<{_RUN}>, strongest: {_RUN}, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts:
            words, numbers = split_words(text.as_py())
            runs.append(runs_of(numbers))
            collapsed.append(b" ".join(without_repeats(words, runs[-1])))
        ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        best = list(map(strongest, runs))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, _structs([run for own in runs for run in own])),
             _structs([run or (0, 0, 0) for run in best], pa.array([run is None for run in best], pa.bool_())),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "strongest", "collapsed"])

    return found(F.col(text) if isinstance(text, str) else text)


def _structs(runs: list[Run], missing: pa.Array | None = None) -> pa.StructArray:
    flat = np.array(runs, np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"], mask=missing)
