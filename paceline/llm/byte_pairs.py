"""Byte-pair token ids of texts, looked up chunk by chunk.

The tokenizer splits a text by a pattern before it merges bytes, and no match of
that pattern has white space after other characters.  A text can therefore be
cut wherever white space follows a character that is none, and the ids of the
text are the ids of its chunks in a row.  Chunks repeat (most are common words), so
each task keeps the ids of those it has met.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from paceline.llm.chunk_ids import ChunkIds, in_a_row

SPACE = "\t-\r \x85\xa0  -     　"
#: White space and the characters after it.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BLANK = re.compile(f"[{SPACE}]")
#: Texts with these are encoded whole: their kind differs between pattern libraries.
UNSURE = re.compile("[\x1c-\x1f᠎​﻿]")


class ByteChunks:
    """Ids of texts from one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # bytes of each token: one for each character of its name
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.chunks = ChunkIds(self._new)

    def _new(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new chunks.  They are joined to texts that are cut between them, which is faster than each alone."""
        texts, closed = [], True
        for c in chunks:
            if closed or not BLANK.match(c):
                texts.append([])
            texts[-1].append(c)
            closed = BLANK.match(c[-1])
        ids, _ = in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(list(map("".join, texts)), add_special_tokens=False)])
        ends = np.cumsum([len(c.encode()) for c in chunks])
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1, prepend=0)

    def whole(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _uncut(self, text: str) -> bool:
        return UNSURE.search(text) is not None or any(s in text for s in self.special)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = (None if self._uncut(t) else CHUNK.findall(t) for t in texts)
        return [self.whole(t) if ids is None else ids for t, ids in zip(texts, self.chunks.of_texts(split))]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> ByteChunks:
    """The encoder of this Python worker."""
    return ByteChunks(tokenizer_file)
