"""Token ids of text chunks, remembered by a task so that common words are encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

#: Chunks remembered; beyond them the memory starts anew.
REMEMBERED = 700_000
#: Chunks looked up at a time.
GROUP = 1 << 18


def in_a_row(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and their sizes."""
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes


class ChunkIds:
    """Looks up chunks in flat arrays and encodes the ones it has not met."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 known: tuple[list[str], np.ndarray, np.ndarray] | None = None, remembered: int = REMEMBERED):
        """``encode``: the ids of some chunks in a row, and how many each chunk has.
        ``known``: chunks with their ids in a row and where each chunk's ids end.
        ``remembered``: most other chunks kept at a time."""
        self.encode, self.remembered = encode, remembered
        self.known = known or ([], np.empty(0, np.int64), np.empty(0, np.uint32))
        self._forget()

    def _forget(self) -> None:
        chunks, ids, ends = self.known
        self.numbers = dict(zip(chunks, range(len(chunks))))
        self.ids = np.concatenate([ids.astype(np.uint32), np.empty(1 << 20, np.uint32)])
        self.ends = np.zeros(len(chunks) + self.remembered + 1, dtype=np.int64)  # those of chunk k are at k + 1
        self.ends[1:len(chunks) + 1] = ends

    def _learn(self, chunks: list[str]) -> None:
        for at in range(0, len(chunks), 8192):
            part = chunks[at:at + 8192]
            ids, sizes = self.encode(part)
            n = len(self.numbers)
            first = self.ends[n]
            ends = first + np.cumsum(sizes)
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), ends[-1] - len(self.ids)), np.uint32)])
            self.ids[first:ends[-1]] = ids
            self.ends[n + 1:n + 1 + len(part)] = ends
            self.numbers.update(zip(part, range(n, n + len(part))))

    def of_texts(self, texts: Iterable[list[str] | None]) -> Iterator[np.ndarray | None]:
        """The ids of each text, given as its chunks; None stays None."""
        group, size = [], 0
        for chunks in texts:
            group.append(chunks)
            size += len(chunks or ())
            if size >= GROUP:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[list[str] | None]) -> Iterator[np.ndarray | None]:
        chunks = list(chain.from_iterable(t for t in texts if t))
        numbers = list(map(self.numbers.get, chunks))
        if None in numbers:
            new = list({c for c, k in zip(chunks, numbers) if k is None})
            if len(self.numbers) + len(new) > len(self.ends) - 1:
                self._forget()
                new = list({c for c in chunks if c not in self.numbers})
                self.ends = np.concatenate([self.ends, np.zeros(max(0, len(self.numbers) + len(new) + 1 - len(self.ends)), np.int64)])
            self._learn(new)
            numbers = list(map(self.numbers.__getitem__, chunks))
        k = np.array(numbers, dtype=np.int64)
        first, size = self.ends[k], self.ends[k + 1] - self.ends[k]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)]
        cuts = np.concatenate([[0], ends])[np.cumsum([0] + [len(t or ()) for t in texts])]
        for chunks_of, i, j in zip(texts, cuts, cuts[1:]):
            yield None if chunks_of is None else ids[i:j]
