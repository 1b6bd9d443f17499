"""Reproducible shuffle of a table into shards of near-equal row counts.

Rows are numbered 0 to n - 1 in key order.  A keyed Feistel permutation over a
grid of a x b cells just large enough for n numbers sends each row number to
its place in the shuffle; a place outside 0 to n - 1 is sent on until it falls
inside (cycle walking), which keeps the mapping one to one.  Place p lies in
shard p mod shards at slot p div shards.  Anyone who knows n and the seed can
compute a row's place, or a place's row, without reading the table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.shared import stored

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each value (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def permuted(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each row number in a shuffle of 0 to n - 1."""
    a = math.isqrt(max(n - 1, 0)) + 1
    b = -(-n // a)
    out = np.asarray(rows, dtype=np.int64).copy()
    moving = np.arange(len(out))
    while len(moving):
        left, right = out[moving] // b, out[moving] % b
        for i in range(ROUNDS):
            if i % 2:
                right = (right + (_mix(left, seed * ROUNDS + i + 1) % np.uint64(b)).astype(np.int64)) % b
            else:
                left = (left + (_mix(right, seed * ROUNDS + i + 1) % np.uint64(a)).astype(np.int64)) % a
        out[moving] = left * b + right
        moving = moving[out[moving] >= n]
    return out


def numbered(rows: DataFrame, keys: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in order of ``keys``.

    Equal rows are counted before they are dealt out, so one that fills a third of
    the table is a single line until the end.  Ranges of keys are numbered apart
    and shifted by the rows in earlier ranges.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ranges = stored(counted.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "row_numbers")
    sizes = ranges.groupBy("_range").agg(F.sum("_copies").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0))).join(offsets, "_range")
    first = F.col("_offset") + F.col("_before")
    return placed.select(*rows.columns, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias(name))


def shuffled_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Adds ``shard`` and ``slot`` to every row; ``keys`` must order all different rows.

    Shard sizes differ by one row at most, slots count from 0 without gaps.  Null
    keys sort first; an empty table gives an empty result.
    """
    table = stored(numbered(rows, keys, "_row"), "shards")
    n = table.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permuted(row.to_numpy(), n, seed))

    return table.withColumn("_place", place("_row")).select(
        *rows.columns, (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"))
