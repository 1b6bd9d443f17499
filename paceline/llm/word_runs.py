"""Stretches of a text that repeat themselves, found in a grammar of its words.

A run is a stretch of words with period p: words p apart are equal, and no neighbouring
word can join without breaking that.  It counts from ``LEAST_WORDS`` words and
``LEAST_TURNS`` periods on.

The words of a text are compressed by replacing pairs that occur again, frequent ones first
(Re-Pair), in rounds: pairs that are more frequent than those they overlap are replaced
together.  When no pair is left that repeats, neighbours are joined until one symbol stands
for the text.  Every run crosses the border between the two halves of some symbol that holds all
of it, so each symbol is searched once, at its border, and what is found there is valid at
all places where the symbol stands for text.  Of the stretches with one period, those inside others go.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_TURNS = 24, 3
#: Words compared to find candidate periods.  A run of 24 words and 3 periods repeats 4 words next to any border inside it.
ANCHOR = 4
#: At least so many words in a row come again one period later in any run.
AGAIN = LEAST_WORDS - LEAST_WORDS // LEAST_TURNS

Run = tuple[int, int, int]  # first word, word after the last, period


def stretch_hashes(ids: np.ndarray, words: int) -> np.ndarray:
    """A hash of the words from each place on; ``words`` is a power of two."""
    h, step = ids.astype(np.uint64) + np.uint64(1), 1
    while step < words:
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15) + (h[step:] ^ (h[step:] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        step *= 2
    return h


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays agree."""
    at, step = 0, 32
    while at < len(a):
        other = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return len(a)


def crossing_runs(ids: np.ndarray, anchors: np.ndarray, first: int, border: int, end: int) -> list[Run]:
    """Runs of the words ``first`` to ``end`` that touch the border."""
    most = (end - first) // LEAST_TURNS
    ahead = np.flatnonzero(anchors[border + 1:min(border + most, end - ANCHOR) + 1] == anchors[border]) + 1 if border + ANCHOR <= end else []
    last = border - ANCHOR
    low = max(first, last - most)
    behind = last - low - np.flatnonzero(anchors[low:last] == anchors[last]) if last > first else []
    found: list[Run] = []
    for period, side in sorted([(int(p), 0) for p in ahead] + [(int(p), 1) for p in behind]):
        a, b = (last - period, border) if side else (border, border + period + ANCHOR)
        if any(period % p == 0 and s <= a and b <= e for s, e, p in found):
            continue  # several periods of a run that is known
        at = border - period if side else border
        start = at - _equal(ids[first:at][::-1], ids[first + period:at + period][::-1])
        stop = at + period + _equal(ids[at:end - period], ids[at + period:end])
        if stop - start >= max(LEAST_WORDS, LEAST_TURNS * period):
            found.append((start, stop, period))
    return found


def _chosen_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace in this round, and a number for each one's kind."""
    _, kind, counts = np.unique(symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:], return_inverse=True, return_counts=True)
    if counts.max() == 1:
        places = np.arange(0, len(symbols) - 1, 2)
        return places, places
    # By count; equal counts in an order that does not follow the text.  Pairs that occur once stay.
    rank = np.where(counts > 1, counts << 32 | (np.arange(len(counts)) * 2654435761 & 0xFFFFFFFF), 0)[kind]
    starts = np.flatnonzero(np.diff(rank, prepend=-1))
    level = rank[starts]
    peak = (level > np.append(-1, level[:-1])) & (level > np.append(level[1:], -1)) & (level > 0)
    sizes = np.diff(np.append(starts, len(rank)))
    offset = np.arange(len(rank)) - np.repeat(starts, sizes)
    places = np.flatnonzero(np.repeat(peak, sizes) & (offset % 2 == 0))  # in a a a a every other pair
    return places, kind[places]


def text_runs(ids: np.ndarray) -> list[Run]:
    """All runs of a text whose words are given as numbers, by first word and period."""
    if len(ids) < LEAST_WORDS:
        return []
    again = np.sort(stretch_hashes(ids, AGAIN))
    if not (again[1:] == again[:-1]).any():
        return []  # no stretch of 16 words comes twice, so nothing can be a run
    anchors = stretch_hashes(ids, ANCHOR)
    symbols, places, fresh = ids.astype(np.int64), np.arange(len(ids)), int(ids.max()) + 1
    found: set[Run] = set()
    while len(symbols) > 1:
        at, kinds = _chosen_pairs(symbols)
        ends = np.append(places[1:], len(ids))
        order = np.argsort(kinds, kind="stable")
        cuts = np.flatnonzero(np.diff(kinds[order], prepend=-1))
        long = ends[at[order[cuts]] + 1] - places[at[order[cuts]]] >= LEAST_WORDS
        for i, j in zip(cuts[long], np.append(cuts[1:], len(order))[long]):
            one = at[order[i]]
            first = int(places[one])
            for start, stop, period in crossing_runs(ids, anchors, first, int(places[one + 1]), int(ends[one + 1])):
                found.update((p + start - first, p + stop - first, period) for p in places[at[order[i:j]]].tolist())
        symbols[at] = fresh + np.unique(kinds, return_inverse=True)[1]
        fresh = int(symbols.max()) + 1
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, places = symbols[left], places[left]
    whole, reached = [], {}
    for start, stop, period in sorted(found, key=lambda r: (r[0], -r[1])):
        if stop > reached.get(period, 0):
            reached[period] = stop
            whole.append((start, stop, period))
    return sorted(whole, key=lambda r: (r[0], r[2]))


def _judged(text: str | None) -> tuple[list[Run], str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()  # splits at the six ASCII white-space characters
    numbers: dict[bytes, int] = {}
    runs = text_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
    if runs:
        kept = np.ones(len(words), bool)
        for start, stop, period in runs:
            kept[start + period:stop] = False
        words = [w for w, k in zip(words, kept) if k]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods, exactly; of equals the first, then the one with the shortest period."""
    return min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2]), default=None)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeats``: a struct of ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` has (start, length, period) of each run in words, by start and period; ``strongest`` is the one with
    most periods, null without runs.  ``collapsed`` is the text's words, joined by spaces, without those that a run only
    repeats.  Null, empty and blank texts have no runs and collapse to an empty text.
    Each row is judged alone: repeated rows stay, other columns too; one named ``repeats`` is replaced.
    """
    run = "struct<start long, length long, period long>"

    @F.pandas_udf(f"runs array<{run}>, strongest {run}, collapsed string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        shown = lambda r: r and {"start": r[0], "length": r[1] - r[0], "period": r[2]}
        rows = [(list(map(shown, runs)), shown(strongest(runs)), text) for runs, text in map(_judged, texts)]
        return pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"], dtype=object)

    return docs.withColumn("repeats", judge("text"))
