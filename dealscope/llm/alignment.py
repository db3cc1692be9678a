"""Word sequences of texts, and their alignment."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

SHINGLE = 5  # words in a shingle
SHORT = 256  # words in both parts together, up to which a search by edits is the faster one


def words_of(text: str | None) -> list[str]:
    """Lower-case words, split at white space."""
    return (text or "").lower().split()


def shingle_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of every run of five words; of all words, if there are fewer."""
    from xxhash import xxh3_64_intdigest

    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(each))
    if not size:
        return each
    total = np.zeros(len(each) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ each[i:len(each) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def align(a: list, b: list, band: int) -> list[tuple[int, int, int]] | None:
    """Matching runs (start in a, start in b, length) of the alignment with the fewest insertions and deletions.

    Paths that need more than ``band`` of them are not followed: None.
    """
    n, m = len(a), len(b)
    if abs(n - m) > band:
        return None
    reach: dict[int, tuple[int, tuple | None]] = {1: (0, None)}  # by diagonal: furthest place in a, runs so far
    for edits in range(band + 1):
        for d in range(-edits, edits + 1, 2):
            down = d == -edits or (d != edits and reach[d - 1][0] < reach[d + 1][0])
            x, runs = reach[d + 1] if down else reach[d - 1]
            x += not down
            y = x - d
            start = x
            while x < n and y < m and a[x] == b[y]:
                x += 1
                y += 1
            if x > start:
                runs = (runs, (start, start - d, x - start))
            if x >= n and y >= m:
                found = []
                while runs:
                    runs, run = runs
                    found.append(run)
                return found[::-1]
            reach[d] = x, runs
    return None


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many places of ``a`` match in order within the first 0, 1, 2 ... places of ``b``."""
    row = np.zeros(len(b) + 1, np.int64)
    for code in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == code)))
    return row


def align_all(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs of ``align`` for any number of edits, in memory that grows with the length only."""
    if len(a) + len(b) <= SHORT:
        return align(a.tolist(), b.tolist(), len(a) + len(b))
    if len(a) < 2:
        return [(0, int(at), 1) for at in np.flatnonzero(b == a[0])[:1]] if len(a) else []
    half = len(a) // 2
    cut = int(np.argmax(_common(a[:half], b) + _common(a[half:][::-1], b[::-1])[::-1]))
    runs = align_all(a[:half], b[:cut])
    for x, y, length in align_all(a[half:], b[cut:]):
        x, y = x + half, y + cut
        if runs and (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) == (x, y):
            x, y, length = runs[-1][0], runs[-1][1], runs.pop()[2] + length
        runs.append((x, y, length))
    return runs


def fixed_points(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Places of shingles that ``a`` and ``b`` have once each, the most that ascend in both."""
    once = []
    for shingles in (a, b):
        values, places, counts = np.unique(shingles, return_index=True, return_counts=True)
        once.append((values[counts == 1], places[counts == 1]))
    _, i, j = np.intersect1d(once[0][0], once[1][0], assume_unique=True, return_indices=True)
    points = sorted(zip(once[0][1][i].tolist(), once[1][1][j].tolist()))
    ends: list[int] = []  # the smallest place in b at which 1, 2, 3 ... points in a row can end
    last: list[int] = []
    before = []
    for k, (_, place) in enumerate(points):
        at = bisect_left(ends, place)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [place], [k]
    found, k = [], last[-1] if last else -1
    while k >= 0:
        found.append(points[k])
        k = before[k]
    return found[::-1]


def matching_runs(a: list[str], b: list[str]) -> list[tuple[int, int, int]]:
    """Matching runs (start in a, start in b, length) of two texts, however much lies between them.

    Shingles that each text has once hold the alignment, so only the words between
    them need a search.  Before the first and after the last of them, words are left
    out unless a whole shingle matches there.
    """
    codes: dict[str, int] = {}
    x, y = (np.array([codes.setdefault(w, len(codes)) for w in words], np.int64) for words in (a, b))
    shingles = [shingle_hashes(words) for words in (a, b)]
    runs, at, other = [], 0, 0
    for p, q in [*fixed_points(*shingles), (len(a), len(b))]:
        if p < at or q < other:
            continue
        end = p
        while end < len(a) and end - p + q < len(b) and a[end] == b[end - p + q]:
            end += 1
        start = p
        while start > at and start - p + q > other and a[start - 1] == b[start - p + q - 1]:
            start -= 1
        inner = runs and p < len(a)
        if inner or np.intersect1d(shingles[0][at:start], shingles[1][other:start - p + q]).size:
            runs += [(i + at, j + other, n) for i, j, n in align_all(x[at:start], y[other:start - p + q])]
        if end > start:
            runs.append((start, start - p + q, end - start))
        at, other = end, end - p + q
    return runs
