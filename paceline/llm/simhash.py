"""Near duplicates by SimHash: fingerprints of 64 bits that differ in at most two.

A fingerprint is cut into two halves.  Of two halves that together differ in at most two
bits, one differs in at most one.  So every half is indexed 32 times, each time with
another bit left out: fingerprints that may be linked share one of these 64 signatures.  They
are brought together by an equality join on signatures and compared bit by bit.

Where very many fingerprints share a signature, comparing all of them would grow with the
square of their number.  Those are brought together once more by the points between them:
two fingerprints differ in at most two bits exactly if some number is at most one bit away from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.llm.shared import stored
from paceline.operators.components import connected_components

WORDS, SEED = 3, 42
#: Bits in which linked fingerprints may differ.
DISTANCE = 2
#: Fingerprints under one signature that are compared with each other directly.
CROWD = 64
#: Shingles whose bits are counted at a time.
PART = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's 3-word shingles, repeats included; A-Z count as a-z.

    A text with fewer words has one shingle of all its words, one without words the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(WORDS))) if len(words) >= WORDS else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), np.uint64)
    set_in = sum(np.unpackbits(hashes[i:i + PART].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), PART))
    return int(np.packbits(2 * set_in > len(hashes)).view(np.int64)[0])


@F.pandas_udf(T.LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def signatures(prints: DataFrame) -> DataFrame:
    """(bucket, print) for each half of a fingerprint and each bit left out of it."""
    half = "shiftrightunsigned(print, 32 * (k div 32)) & 4294967295L & ~shiftleft(1L, k % 32)"
    return prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("k")).select(
        F.expr(f"shiftleft(cast(k as long), 32) | ({half})").alias("bucket"), "print")


def points_between(prints: DataFrame) -> DataFrame:
    """(bucket, print) for each number at most one bit away from a fingerprint."""
    flips = F.expr("transform(sequence(0, 64), k -> if(k = 64, print, print ^ shiftleft(1L, k)))")
    return prints.select(F.explode(flips).alias("bucket"), "print")


def _in_buckets(rows: DataFrame, found, schema: str) -> DataFrame:
    """Hands each task whole buckets, one after the other, in batches."""
    return rows.repartition("bucket").sortWithinPartitions("bucket", "print").mapInPandas(found, schema)


def close_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (src, dst) within buckets; members of a crowded bucket come alone, with a null ``dst``."""
    buckets, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    crowded = None  # the bucket at the end of the last batch, if it is known to be crowded

    def linked(final: bool) -> pd.DataFrame:
        nonlocal buckets, prints, crowded
        starts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
        sizes = np.diff(np.append(starts, len(buckets)))
        full = sizes > CROWD
        if buckets[0] == crowded:
            full[0] = True
        many = np.repeat(full, sizes)
        done = len(buckets) if final or full[-1] else starts[-1]  # more of the last bucket may follow
        crowded = buckets[-1] if full[-1] else None
        src, dst = [], []
        for d in range(1, min(CROWD, done)):
            a, b = prints[:done - d], prints[d:done]
            together = (buckets[:done - d] == buckets[d:done]) & ~many[:done - d]
            if not together.any():
                break
            near = together & (np.bitwise_count((a ^ b).view(np.uint64)) <= DISTANCE)
            src.append(a[near])
            dst.append(b[near])
        alone = prints[:done][many[:done]]
        src, dst = np.concatenate([*src, np.empty(0, np.int64)]), np.concatenate([*dst, np.empty(0, np.int64)])
        out = pd.DataFrame({"src": np.concatenate([src, alone]).astype(np.int64),
                            "dst": pd.array(np.concatenate([dst, alone]).astype(np.int64), dtype="Int64")})
        out.loc[len(src):, "dst"] = pd.NA
        buckets, prints = buckets[done:], prints[done:]
        return out

    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy(np.int64)])
        prints = np.concatenate([prints, batch["print"].to_numpy(np.int64)])
        if len(buckets):
            yield linked(False)
    if len(buckets):
        yield linked(True)


def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ties each fingerprint to the next one in its bucket, where all are near each other."""
    last = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        bucket, prints = (np.concatenate([old, batch[c].to_numpy(np.int64)]) for old, c in zip(last, ("bucket", "print")))
        same = bucket[1:] == bucket[:-1]
        last = bucket[-1:], prints[-1:]
        yield pd.DataFrame({"src": prints[:-1][same], "dst": prints[1:][same]})


def similar_prints(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that tie together exactly the fingerprints (print) that near ones lead to."""
    found = stored(_in_buckets(signatures(prints), close_pairs, "src long, dst long").distinct(), "close_prints")
    crowd = found.where("dst is null").select(F.col("src").alias("print"))
    return found.where("dst is not null").unionByName(_in_buckets(points_between(crowd), neighbours, "src long, dst long").distinct())


def simhash_components(docs: DataFrame) -> DataFrame:
    """(doc_id, print, component_id) of each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that near fingerprints lead to, the row's own included.
    Null, empty and blank texts share the fingerprint 0 and are linked like others.  Repeated rows stay; rows
    without a doc_id are linked too, and a component of such rows alone has none.
    """
    marked = stored(docs.select("doc_id", fingerprints("text").alias("print")), "fingerprints")
    least = stored(marked.groupBy("print").agg(F.min("doc_id").alias("least_id")), "different_fingerprints")
    named = connected_components(stored(similar_prints(least.select("print")), "print_links")).toDF("print", "component")
    placed = least.join(named, "print", "left").withColumn("component", F.coalesce("component", "print"))
    ids = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return marked.join(placed.join(ids, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
