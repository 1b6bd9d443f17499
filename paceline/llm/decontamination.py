"""Finds benchmark items in documents, small edits included.

An item may differ from a passage by ``ERRORS`` of its characters.  It is cut into one
piece more than it may have errors, so at least one piece must occur unchanged
(pigeonhole).  An automaton finds all pieces of all items in one pass over a text;
around each hit, Myers' bit-parallel algorithm measures the edit distance.

Short items are looked for as they are, as whole words.  Texts and items are compared in lower case with
runs of white space as one space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.shared import stored

#: Share of an item's characters that may be added, missing or other.
ERRORS = 0.06
#: Shorter items may have no errors.
LEAST_CHARS = 20
#: Characters of items searched for in one pass; larger benchmarks take several passes.
PASS_CHARS = 8_000_000


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def edit_search(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edit distance of a pattern to any part of ``text``, and where that part ends.

    ``masks`` has a bit for each place of each of the pattern's characters.
    """
    top, ones = 1 << (length - 1), (1 << length) - 1
    up, down, score, best, end = ones, 0, length, length, 0
    for i, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & ones, up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & ones, less << 1 & ones
        same |= down
        up, down = less | ~(same | more) & ones, more & same
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """All items of one pass, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        places = defaultdict(list)
        self.items = []
        for item_id, text in items:
            text = normalised(text)
            if not text:
                continue
            errors = int(ERRORS * len(text)) if len(text) >= LEAST_CHARS else 0
            masks: dict[str, int] = defaultdict(int)
            for i, c in enumerate(text):
                masks[c] |= 1 << i
            for k in range(errors + 1):
                first, end = len(text) * k // (errors + 1), len(text) * (k + 1) // (errors + 1)
                places[text[first:end]].append((len(self.items), end))
            self.items.append((item_id, text, errors, dict(masks)))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, distance, end) of each item in a text: its closest passage, first on a tie."""
        if not text or not self.items:
            return []
        text = normalised(text)
        found: dict[int, tuple[int, int]] = {}
        searched: dict[int, int] = {}
        for last, where in self.pieces.iter(text):
            for k, piece_end in where:
                item_id, item, errors, masks = self.items[k]
                start = last + 1 - piece_end
                if found.get(k, (1, 0))[0] == 0 or searched.get(k) == start:
                    continue
                searched[k] = start
                if len(item) < LEAST_CHARS:
                    if not (text[start - 1:start].isalnum() or text[last + 1:last + 2].isalnum()):
                        found[k] = (0, last + 1)
                    continue
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found[k] = (0, start + len(item))
                    continue
                window = max(start - errors, 0)
                distance, end = edit_search(masks, len(item), text[window:start + len(item) + errors])
                if distance <= errors and distance < found.get(k, (errors + 1, 0))[0]:
                    found[k] = (distance, window + end)
        return [(self.items[k][0], distance, end) for k, (distance, end) in sorted(found.items())]


@lru_cache(maxsize=1)
def finder(items) -> ItemFinder:
    """The finder of this Python worker, from broadcast items."""
    return ItemFinder(items.value)


def _passes(docs: DataFrame, benchmark: DataFrame) -> Iterator[tuple[Column, bool]]:
    """A search for each share of the benchmark, as a function of the column ``text``, and whether it is the last.

    The items of one search are dropped when the next is asked for, so what an earlier one found must be stored by then.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        yield _search(shared), k == passes - 1
        shared.unpersist()


def _search(items) -> Column:
    @F.pandas_udf("array<struct<item_id long, distance int, end int>>")
    def search(texts: pd.Series) -> pd.Series:
        find = finder(items).find
        return pd.Series([[{"item_id": i, "distance": d, "end": e} for i, d, e in find(t)] for t in texts], dtype=object)

    return search("text")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, end): each item found in a document, with where it ends in the normalised text.

    Null and empty texts hold nothing.  Repeated documents give repeated rows; repeated
    items count once, and items with one id but different texts are searched for apart.
    """
    found = []
    for search, last in _passes(docs, benchmark):
        rows = docs.select("doc_id", F.explode(search).alias("m")).select("doc_id", "m.*")
        found.append(rows if last else stored(rows, "benchmark_passages"))
        if last:
            return reduce(DataFrame.unionByName, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    for search, last in _passes(docs, benchmark):
        docs = docs.where(F.size(search) == 0)
        if last:
            return docs
        docs = stored(docs, "without_benchmark")
