"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STEP, _PLACE = np.uint64(0x9E3779B97F4A7C15), _BYTE[:WORDS] ^ np.uint64(0x5555555555555554)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order.

    A-Z count as a-z.  A text with fewer than five words has one shingle of all its words;
    a text without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
    if not len(data):
        return []
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash: its bytes' numbers, each times a power that depends on its place in the word.
    longest = int((ends - starts).max(initial=1))
    powers = np.cumprod(np.full(longest, _STEP))
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(np.where(inside, _BYTE[data] * powers[np.minimum(place, longest - 1)], np.uint64(0)))])
    words = mixed(sums[ends] - sums[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    cuts = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    joined = np.zeros(max(len(words) - WORDS + 1, 0), dtype=np.uint64)
    for k in range(WORDS):
        joined += words[k:k + len(joined)] * _PLACE[k]
    joined = mixed(joined)
    out = []
    for a, b in zip(cuts, cuts[1:]):
        if b - a >= WORDS:
            found = np.sort(joined[a:b - WORDS + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            short = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([short] * int(b > a), dtype=np.uint64)))
    return out
