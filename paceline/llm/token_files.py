"""Token ids of a corpus in compact binary segments that can be read from any token on.

Documents are encoded in order of doc_id, and an end id follows each of them.  A
segment holds whole documents and has, all numbers little-endian:

* header: magic ``TOK1``, documents (u32), tokens (u64), blocks (u32);
* the token count of each document (u32);
* for each block of 256 ids: byte offset of its data (u32), smallest id (u32),
  packed width in bits (u8), exceptions (u8);
* block data: the ids less the smallest one, packed at the width that fits 90 % of
  them as bit planes of 32 bytes; then, for those that need more, their places (u8)
  and high bits (u32).

Segments are rows of a Parquet table, so that they are committed together and any
storage that Spark knows can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.byte_pairs import encoder
from paceline.llm.shared import stored

MAGIC, HEADER = b"TOK1", "<4sIQI"
BLOCK = 256
#: Share of a block's ids that its packed width must fit.
FITTING = 0.9
#: A segment is closed once it has this many tokens.
SEGMENT_TOKENS = 1 << 20
INDEX = np.dtype([("offset", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def pack(documents: list[np.ndarray]) -> bytes:
    """One segment from the ids of its documents."""
    ids = np.concatenate(documents).astype(np.uint32) if documents else np.empty(0, np.uint32)
    counts = np.array([len(d) for d in documents], dtype="<u4")
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids))]).reshape(n_blocks, BLOCK)
    index = np.zeros(n_blocks, dtype=INDEX)
    index["least"] = padded.min(axis=1) if n_blocks else 0
    rest = padded - index["least"][:, None]
    fitted = np.partition(rest, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1] if n_blocks else rest[:, 0]
    index["width"] = width = np.ceil(np.log2(fitted.astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> width[:, None].astype(np.uint32)
    index["exceptions"] = n_high = (high > 0).sum(axis=1)
    sizes = width.astype(np.int64) * (BLOCK // 8) + n_high.astype(np.int64) * 5
    start = np.cumsum(sizes) - sizes
    index["offset"] = start
    data = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for bit in range(int(width.max(initial=0))):
        of = np.flatnonzero(width > bit)
        plane = np.packbits(((rest[of] >> np.uint32(bit)) & 1).astype(np.uint8), axis=1)
        data[(start[of] + bit * (BLOCK // 8))[:, None] + np.arange(BLOCK // 8)] = plane
    for b in np.flatnonzero(n_high):
        places = np.flatnonzero(high[b])
        raw = places.astype(np.uint8).tobytes() + high[b, places].astype("<u4").tobytes()
        at = start[b] + int(width[b]) * (BLOCK // 8)
        data[at:at + len(raw)] = np.frombuffer(raw, dtype=np.uint8)
    return struct.pack(HEADER, MAGIC, len(counts), len(ids), n_blocks) + counts.tobytes() + index.tobytes() + data.tobytes()


def unpack(segment: bytes, first: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token counts of the segment's documents, and its ids from ``first`` to before ``end``."""
    magic, n_docs, n_ids, n_blocks = struct.unpack_from(HEADER, segment)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    at = struct.calcsize(HEADER)
    counts = np.frombuffer(segment, "<u4", n_docs, at)
    index = np.frombuffer(segment, INDEX, n_blocks, at + 4 * n_docs)
    data = np.frombuffer(segment, np.uint8, offset=at + 4 * n_docs + INDEX.itemsize * n_blocks)
    end = n_ids if end is None else min(end, n_ids)
    first_block = first // BLOCK
    index = index[first_block:-(-end // BLOCK)]
    start, width = index["offset"].astype(np.int64), index["width"].astype(np.int64)
    rest = np.zeros((len(index), BLOCK), dtype=np.uint32)
    for bit in range(int(width.max(initial=0))):
        of = np.flatnonzero(width > bit)
        plane = data[(start[of] + bit * (BLOCK // 8))[:, None] + np.arange(BLOCK // 8)]
        rest[of] |= np.unpackbits(plane, axis=1).astype(np.uint32) << np.uint32(bit)
    for b in np.flatnonzero(index["exceptions"]):
        n, at = int(index["exceptions"][b]), int(start[b] + width[b] * (BLOCK // 8))
        high = np.frombuffer(data[at + n:at + 5 * n].tobytes(), "<u4")
        rest[b, data[at:at + n]] |= high << np.uint32(width[b])
    ids = (rest + index["least"][:, None]).ravel()
    return counts, ids[first - first_block * BLOCK:end - first_block * BLOCK]


def write_segments(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and store them: (part, number, doc_ids, n_tokens, segment).

    Parts follow each other in order of doc_id, as do segments within a part.  A null
    text has the end id alone; documents that share an id stand in order of their text's hash.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        end, ids, documents, n, number, part = np.array([end_id], np.uint32), [], [], 0, 0, 0

        def segment() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "number": [number], "doc_ids": [ids], "n_tokens": [n], "segment": [pack(documents)]})

        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            texts = [t or "" for t in batch["text"]]
            for doc_id, tokens in zip(batch["doc_id"].astype(object), encode(texts)):
                tokens = np.concatenate([tokens, end])
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                documents.append(tokens)
                n += len(tokens)
                if n >= SEGMENT_TOKENS:
                    yield segment()
                    ids, documents, n, number = [], [], 0, number + 1
        if documents:
            yield segment()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ranges = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranges.withColumn("part", F.spark_partition_id()).mapInPandas(
        segments, "part int, number int, doc_ids array<long>, n_tokens long, segment binary"), "token_segments")


def read_documents(segments: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32, as read from the segments."""
    order = ["part", "number"]
    # One line for each part, of which there are as many as tasks.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = parts.select("part", F.coalesce(F.sum("_n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select(*order, F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("_within")) \
        .join(before, "part").select(*order, (F.col("_before") + F.col("_within")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, segment in zip(batch["start"], batch["doc_ids"], batch["segment"]):
                counts, ids = unpack(segment)
                ends = np.cumsum(counts.astype(np.int64))
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in doc_ids], dtype="Int64"),
                    "start": start + ends - counts, "n_tokens": counts.astype(np.int64),
                    "ids_crc32": [zlib.crc32(raw[4 * (e - c):4 * e]) for e, c in zip(ends.tolist(), counts.tolist())]})

    return segments.join(F.broadcast(starts), order).select("start", "doc_ids", "segment").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
