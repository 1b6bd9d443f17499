"""Token counts that follow edits of a text without encoding it again.

The text is split into pre-tokens (the pieces between which a byte-pair tokenizer
never merges).  Leaves of about 64 pre-tokens hold their length and token count,
and a tree above them holds subtree sums.  An edit encodes only the leaves it
touches, one leaf before them for context, and on until the new pre-tokens fall
in step with an old leaf's start; then the sums above these leaves are updated.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.byte_pairs import CHUNK, encoder

#: Chunks (a word and the white space before it) in a leaf.
LEAF = 64
#: Texts whose first trees are built at a time.
TOGETHER = 500


def _leaves(text: str) -> list[str]:
    """The text in runs of ``LEAF`` chunks."""
    chunks = CHUNK.findall(text)
    return ["".join(chunks[i:i + LEAF]) for i in range(0, len(chunks), LEAF)]


class CountTree:
    """Characters and tokens of a text, by leaf, with sums over subtrees.

    ``levels[0]`` has a (characters, tokens) row for each leaf; each further level has the
    sums of pairs of rows, up to one row for the text.
    """

    def __init__(self, leaves: np.ndarray):
        self.levels = [np.asarray(leaves, dtype=np.int64).reshape(-1, 2)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self._above(self.levels[-1]))

    @staticmethod
    def _above(rows: np.ndarray) -> np.ndarray:
        return np.add.reduceat(rows, np.arange(0, len(rows), 2), axis=0)

    @property
    def tokens(self) -> int:
        return int(self.levels[-1][:, 1].sum())

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; found from the top down."""
        leaf, start = 0, 0
        for level in reversed(self.levels[:-1]):
            leaf *= 2
            if leaf + 1 < len(level) and place >= start + level[leaf, 0]:
                start += int(level[leaf, 0])
                leaf += 1
        return leaf, start

    def replace(self, first: int, end: int, leaves: np.ndarray) -> None:
        """Put new leaves in place of some; sums change above them only, or to their right if their number changed."""
        same = len(leaves) == end - first
        self.levels[0] = np.concatenate([self.levels[0][:first], leaves.reshape(-1, 2), self.levels[0][end:]])
        low, high = first, first + len(leaves)
        for k in range(1, 64):
            below = self.levels[k - 1]
            if len(below) <= 1:
                del self.levels[k:]
                return
            low, high = low // 2, -(-high // 2) if same else -(-len(below) // 2)
            new = self._above(below[2 * low:2 * high])
            old = self.levels[k] if k < len(self.levels) else np.empty((0, 2), np.int64)
            row = np.concatenate([old[:low], new, old[high:] if same else old[:0]])
            self.levels[k:k + 1] = [row]


def _counted(leaves: list[str], tokenizer_file: str) -> np.ndarray:
    """A (characters, tokens) row for each leaf."""
    ids = encoder(tokenizer_file).encode(leaves)
    return np.array([(len(x), len(i)) for x, i in zip(leaves, ids)], dtype=np.int64).reshape(-1, 2)


def build_trees(texts: list[str], tokenizer_file: str) -> list[CountTree]:
    """The trees of some texts.  Their leaves are encoded in one go, so that new words are, too."""
    leaves = [_leaves(t) for t in texts]
    rows = _counted(list(chain.from_iterable(leaves)), tokenizer_file)
    ends = np.cumsum([len(x) for x in leaves], dtype=np.int64).tolist()
    return [CountTree(rows[end - len(x):end]) for x, end in zip(leaves, ends)]


def build_tree(text: str, tokenizer_file: str) -> CountTree:
    return build_trees([text], tokenizer_file)[0]


def apply_edit(text: str, tree: CountTree, at: int, removed: int, added: str, tokenizer_file: str) -> tuple[str, int]:
    """Replace ``removed`` characters from ``at`` on by ``added``; the tree follows.

    Returns the new text and how many of its characters were encoded for it.
    """
    at = min(max(at, 0), len(text))
    removed = min(max(removed, 0), len(text) - at)
    new = text[:at] + added + text[at + removed:]
    rows = tree.levels[0]
    if not len(rows):
        fresh = build_tree(new, tokenizer_file)
        tree.levels = fresh.levels
        return new, len(new)
    first, start = tree.leaf_at(max(at - 1, 0))
    if first:
        first -= 1
        start -= int(rows[first, 0])
    last, last_start = tree.leaf_at(min(at + removed, len(text) - 1))
    end, stop = last + 1, last_start + int(rows[last, 0])
    shift = len(new) - len(text)
    # A leaf may start only where white space follows a character that is none.
    while end < len(rows) and not _is_cut(new, stop + shift):
        stop += int(rows[end, 0])
        end += 1
    part = new[start:stop + shift]
    tree.replace(first, end, _counted(_leaves(part), tokenizer_file))
    return new, len(part)


def _is_cut(text: str, at: int) -> bool:
    return 0 < at < len(text) and len(CHUNK.findall(text[at - 1:at + 1])) == 2


def edited_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts before and after edits, one row per document.

    ``docs`` has doc_id, text and ``edits``, an array of (at, removed, added) applied in
    turn to the text as the earlier ones left it.  Places beyond the text are moved to
    its end.  A null text counts as empty, null or empty edits change nothing.
    """
    @F.pandas_udf("n_before long, n_tokens long, n_chars long, n_encoded long")
    def count(text: pd.Series, edits: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(text), TOGETHER):
            bodies = [t or "" for t in text.iloc[at:at + TOGETHER]]
            for body, tree, changes in zip(bodies, build_trees(bodies, tokenizer_file), edits.iloc[at:at + TOGETHER]):
                before, encoded = tree.tokens, 0
                for e in changes if changes is not None else ():
                    body, n = apply_edit(body, tree, int(e["at"] or 0), int(e["removed"] or 0), e["added"] or "", tokenizer_file)
                    encoded += n
                out.append((before, tree.tokens, len(body), encoded))
        return pd.DataFrame(out, columns=["n_before", "n_tokens", "n_chars", "n_encoded"])

    return docs.select("doc_id", count("text", "edits").alias("c")).select("doc_id", "c.*")
