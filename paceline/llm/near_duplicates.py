"""Near-duplicate documents: an exact Jaccard join on 5-word shingles by grouped prefixes.

Two sets that share 80 % of their union must share a shingle among the first fifth of
each, whatever one order all shingles are sorted in.  The order used puts shingles
that many texts hold last, so common passages rarely bring unrelated texts together.

1. Shingles are counted over all texts; the frequent ones get a later place.
2. Documents with one set of shingles form a class; classes of equal size and equal
   prefix form a group.  Only groups are joined on prefix shingles.
3. Links first: in each group, and for each shared shingle, members that look alike are
   compared with a few of them.  This ties large families of copies together by a few comparisons for
   each member.
4. Then the rest: groups that share a shingle but hold different components are paired,
   pairs whose sketches differ too much or that share too few prefix shingles are ruled
   out, and the members of what remains are compared.  Texts already in one component need no comparison.

Every link between different components is looked at, so the components are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.llm.shared import stored
from paceline.llm.shingles import shingle_sets
from paceline.operators.components import connected_components

#: Percent of the union that two sets must share.
SIMILAR = 80
#: A shingle in this many texts is frequent.  The number rises only if more than
#: ``MOST_FREQUENT`` shingles are.
FREQUENT, MOST_FREQUENT = 16, 4_000_000
#: Texts drawn from each list of a shingle, with which the others are compared first.
CENTRES = 5
#: Size of the filter that spares rows a shuffle, and of the number of blocks it is put together from, as powers of two.
FILTER_BITS, BLOCK = 27, 9
#: Characters of text, and shingles to count, that a task works on at a time.
PART, COUNTED = 1 << 18, 1 << 21
#: 64-bit numbers in the parity sketch of a set.
SKETCH = 16


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows with the sets of their texts, in parts of ``PART`` characters at most besides their first text."""
    for batch in batches:
        part = np.cumsum([len(t or "") for t in batch["text"]], dtype=np.int64) // PART
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in pairwise(cuts):
            rows = batch.iloc[a:b]
            yield rows, shingle_sets(rows["text"].tolist())


def frequent_shingles(docs: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Frequent shingles over all texts: the leading bits looked at, those bits, and a grade that grows with the count.

    Tasks send sorted numbers, counted within a batch, to slices of the hash range.
    """
    spark = docs.sparkSession
    slice_bits = min(int(np.log2(int(spark.conf.get("spark.sql.shuffle.partitions")))) + 3, 20)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def slices() -> pd.DataFrame:
            found = np.concatenate(held)
            held.clear()
            found.sort()
            first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            counts = np.diff(np.append(first, len(found)))
            found = found[first]
            cuts = np.searchsorted(found, np.arange(1 << slice_bits, dtype=np.uint64) << np.uint64(32)).tolist() + [len(found)]
            low, many = found.astype(np.uint32), counts > 1
            rows = []
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    again = many[a:b]
                    rows.append((k, low[a:b].tobytes(), low[a:b][again].tobytes(), (counts[a:b][again] - 1).astype(np.uint32).tobytes()))
            return pd.DataFrame(rows, columns=["slice", "once", "again", "more"])

        for _, sets in _sets(batches):
            held += [s >> np.uint64(32 - slice_bits) for s in sets]
            size += sum(map(len, sets))
            if size > COUNTED:
                yield slices()
                size = 0
        if size:
            yield slices()

    def summed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        def whole(c: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows[c]), np.uint32)

        found, where, counts = np.unique(whole("once"), return_inverse=True, return_counts=True)
        np.add.at(counts, np.searchsorted(found, whole("again")), whole("more"))
        common = counts >= FREQUENT
        return pd.DataFrame({"total": int(counts.sum()), "n": counts[common], "shingle": (key[0] << 32) + found[common].astype(np.int64)})

    counts = stored(docs.select("text").mapInPandas(counted, "slice long, once binary, again binary, more binary")
                    .groupBy("slice").applyInPandas(summed, "total long, n long, shingle long"), "frequent_shingles")
    grade = F.floor(8 * F.log2("n"))
    total, least = 0, float("inf")
    for row in counts.where("n is not null").groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():  # a few hundred at any size
        total += row["count"]
        if total > MOST_FREQUENT:
            break
        least = row["grade"]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            grades = np.log2(rows["n"].to_numpy(np.float64) + 1).astype(np.uint8)
            yield pd.DataFrame({"shingles": [rows["shingle"].to_numpy(np.uint64).tobytes()], "grades": [grades.tobytes()]})

    rows = counts.where(grade >= F.lit(least)).select("shingle", "n").mapInPandas(packed, "shingles binary, grades binary").collect()
    shingles, grades = np.frombuffer(b"".join(r.shingles for r in rows), np.uint64), np.frombuffer(b"".join(r.grades for r in rows), np.uint8)
    order = np.argsort(shingles)
    return slice_bits + 32, shingles[order], grades[order]


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bit for each slot of the hash range: whether an odd number of shingles fall into it.

    A shingle that only one of two sets has changes one bit, so two sketches differ in at most as
    many bits as the sets differ in shingles.
    """
    slots = np.bincount((shingles % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def prefixes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, text_class, prefix_group, prefix, parity) of each document.  Without words the last four are null."""
    bits, frequent, grades = frequent_shingles(docs)
    shared = docs.sparkSession.sparkContext.broadcast((np.append(frequent, np.uint64(0)), np.append(grades, np.uint8(0))))

    def number(raw: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, grades = shared.value
        for part, sets in _sets(batches):
            rows = []
            for found in sets:
                n = len(found)
                if not n:
                    rows.append((0, None, None, None, None))
                    continue
                first = found[:n - -(-n * SIMILAR // 100) + 1]
                if len(frequent) > 1:  # the last one stands for none
                    short = found >> np.uint64(64 - bits)
                    at = np.searchsorted(frequent[:-1], short)
                    grade = np.where(frequent[at] == short, grades[at], 0)
                    if grade.any():
                        first = found[np.argsort(grade, kind="stable")[:len(first)]]
                rows.append((n, number(found.tobytes()), number(first.tobytes() + n.to_bytes(8, "little")), first.view(np.int64), parity(found)))
            out = pd.DataFrame(rows, columns=["n_shingles", "text_class", "prefix_group", "prefix", "parity"], dtype=object)
            out.insert(0, "doc_id", part["doc_id"].astype(object).where(part["doc_id"].notna(), None).to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, n_shingles long, text_class long, prefix_group long, prefix array<long>, parity array<long>")


def probably_in(keys: DataFrame, column: str) -> Broadcast:
    """A test for a column of longs that passes all of ``keys`` and few others.

    The keys set bits of a filter of fixed size.  It only spares rows a shuffle before an exact join.
    Tasks fold the bits into blocks, so the driver gets at most ``1 << BLOCK`` rows of packed bits.
    """
    low = FILTER_BITS - BLOCK

    def folded(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << low, np.uint8)
        bits[rows["bit"].to_numpy(np.int64) & ((1 << low) - 1)] = 1
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bits = keys.select(F.expr(f"{column} & {(1 << FILTER_BITS) - 1}").alias("bit")).distinct()
    blocks = bits.groupBy(F.shiftright("bit", low).alias("block")).applyInPandas(folded, "block long, bits binary").collect()
    table = np.zeros((1 << BLOCK, 1 << (low - 5)), dtype=np.uint32)
    for block, packed in blocks:
        table[block] = np.frombuffer(packed, np.uint32)
    return keys.sparkSession.sparkContext.broadcast(table.ravel())


def passing(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (table[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 == 1


def _shared_shingles(groups: DataFrame) -> DataFrame:
    """(shingle, prefix_group, n_shingles, early, after) for prefix shingles that several groups have.

    ``after`` is how many shingles of the set come later in the common order.
    The smaller of two similar sets shares one of its early shingles with the other's prefix,
    since the two must share more of the smaller set than of the larger.
    """
    each = groups.select("prefix_group", F.explode("prefix").alias("shingle"))
    several = stored(each.groupBy("shingle").agg(F.min("prefix_group").alias("a"), F.max("prefix_group").alias("b"))
                     .where("a <> b").select("shingle"), "shared_shingles")
    test = probably_in(several, "shingle")

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sizes = rows["prefix"].map(len).to_numpy(np.int64)
            shingles = np.concatenate([np.empty(0, np.int64), *rows["prefix"]]).astype(np.int64)
            ok = passing(test.value, shingles)
            n = rows["n_shingles"].to_numpy(np.int64)
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            early = place <= np.repeat(n - -(-2 * SIMILAR * n // (100 + SIMILAR)), sizes)
            yield pd.DataFrame({"shingle": shingles[ok], "prefix_group": np.repeat(rows["prefix_group"].to_numpy(), sizes)[ok],
                                "n_shingles": np.repeat(n, sizes)[ok], "early": early[ok], "after": (np.repeat(n, sizes) - 1 - place)[ok]})

    rows = groups.select("prefix_group", "n_shingles", "prefix").mapInPandas(kept, "shingle long, prefix_group long, n_shingles long, early boolean, after int")
    return stored(rows.join(several, "shingle"), "shared_prefixes")


def _sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(text_class, shingles) of the given classes."""
    test = probably_in(classes, "text_class")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets in _sets(batches):
            raw = {s.tobytes() for s in sets if len(s)}
            keys = np.array([int.from_bytes(hashlib.blake2b(r, digest_size=8).digest(), "little", signed=True) for r in raw], dtype=np.int64)
            ok = passing(test.value, keys)
            yield pd.DataFrame({"text_class": keys[ok], "shingles": [r for r, k in zip(raw, ok) if k]})

    return stored(docs.select("text").mapInPandas(found, "text_class long, shingles binary")
                  .join(classes, "text_class", "left_semi").dropDuplicates(["text_class"]), "shingle_sets")


@F.pandas_udf(T.BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = np.sort(np.concatenate([x, y]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= SIMILAR * (len(both) - common))
    return pd.Series(out, dtype=bool)


def may_link(shared: str, n: str, m: str, besides: str) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that share some, and at most ``besides`` more, can reach the similarity."""
    return F.col(shared) + F.col(besides) >= F.ceil((F.col(n) + F.col(m)) * SIMILAR / (100 + SIMILAR) - 1e-6)


def near_by_parity(p: str, n: str, q: str, m: str) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with sketches ``p`` and ``q`` can be similar; true without a sketch."""
    differing = sum((F.bit_count(F.get(p, F.lit(i)).bitwiseXOR(F.get(q, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return F.coalesce((100 + SIMILAR) * differing <= (100 - SIMILAR) * (F.col(n) + F.col(m)), F.lit(True))


@F.pandas_udf(T.BinaryType())
def wide_parity(sets: pd.Series) -> pd.Series:
    """A parity sketch with about as many bits as the set has shingles, so that it tells long texts apart too."""
    out = []
    for s in sets:
        s = np.frombuffer(s, np.uint64)
        size = 1 << max(int(len(s) - 1).bit_length(), 6)
        slots = np.bincount((s & np.uint64(size - 1)).astype(np.int64), minlength=size)
        out.append(np.packbits((slots & 1).astype(np.uint8), bitorder="little").tobytes())
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.BooleanType())
def maybe_similar(n: pd.Series, p: pd.Series, m: pd.Series, q: pd.Series) -> pd.Series:
    """Whether sets of ``n`` and ``m`` shingles with wide sketches ``p`` and ``q`` can be similar."""
    out = []
    for size, a, other, b in zip(n, p, m, q):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        while len(a) != len(b):  # the upper half of the longer one is folded onto its lower half
            a, b = (a, b) if len(a) > len(b) else (b, a)
            a = a[:len(a) // 2] ^ a[len(a) // 2:]
        out.append((100 + SIMILAR) * int(np.bitwise_count(a ^ b).sum()) <= (100 - SIMILAR) * (size + other))
    return pd.Series(out, dtype=bool)


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (src, dst) of classes whose sets of shingles are similar.

    Sketches of the sets go to the pairs first; whole sets only to those that they leave open.
    """
    classes = lambda rows: rows.select(F.explode(F.array("src", "dst")).alias("text_class")).distinct()
    sets = _sets_of(docs, classes(pairs))
    sketches = stored(sets.select("text_class", (F.octet_length("shingles") / 8).cast("long").alias("n"), wide_parity("shingles").alias("sketch")), "set_sketches")
    near = stored(pairs.join(sketches.toDF("src", "n", "p"), "src").join(sketches.toDF("dst", "m", "q"), "dst")
                  .where(maybe_similar("n", "p", "m", "q")).select("src", "dst"), "near_pairs")
    sets = sets.join(classes(near), "text_class", "left_semi")
    a, b = sets.toDF("src", "a"), sets.toDF("dst", "b")
    return near.join(a, "src").join(b, "dst").where(similar("a", "b")).select("src", "dst")


def duplicate_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that similar texts lead to, the row's own included.
    Texts without words are linked with nothing.  Repeated rows stay and share a component;
    so do rows with one doc_id and different texts only if their texts are linked.
    """
    rows = stored(prefixes(docs), "prefixes")
    classes = stored(rows.where("n_shingles > 0").groupBy("text_class").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("prefix_group").alias("prefix_group"),
        F.first("parity").alias("parity")), "text_classes")
    groups = rows.where("n_shingles > 0").select("prefix_group", "n_shingles", "prefix").dropDuplicates(["prefix_group"])
    lists = _shared_shingles(groups)
    centre = classes.groupBy("prefix_group").agg(F.min("text_class").alias("src"))
    in_group = classes.join(centre, "prefix_group").select("src", F.col("text_class").alias("dst"))
    in_list = lists.join(centre, "prefix_group").select("shingle", "n_shingles", "src")
    drawn = [F.min(F.struct(F.xxhash64("src", F.lit(i)), F.col("src").alias("dst"), F.col("n_shingles").alias("m"))) for i in range(CENTRES)]
    centres = in_list.groupBy("shingle").agg(F.array_distinct(F.array(*drawn)).alias("c")).select("shingle", F.explode("c").alias("c"))
    across = in_list.join(centres.select("shingle", "c.dst", "c.m"), "shingle").groupBy("src", "dst", "n_shingles", "m") \
        .agg(F.count(F.lit(1)).alias("shared")).where(20 * F.col("shared") >= F.greatest("n_shingles", "m")).select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    pairs = stored(in_group.unionByName(across).where("src <> dst").distinct(), "first_pairs")
    links = stored(_links(pairs, docs), "first_links")
    known = connected_components(links).toDF("text_class", "component")
    placed = stored(classes.join(known, "text_class", "left").withColumn("component", F.coalesce("component", "text_class")), "first_components")

    links = links.unionByName(stored(_links(stored(_open_pairs(lists, placed), "open_pairs"), docs), "more_links"))
    named = connected_components(links).toDF("text_class", "component")
    final = stored(classes.join(named, "text_class", "left").select(
        "text_class", "least_id", F.coalesce("component", "text_class").alias("component")), "components")
    ids = final.join(final.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    return rows.join(ids.select("text_class", "component_id"), "text_class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _open_pairs(lists: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs of classes in different components that may be similar by what their groups share."""
    alone = F.when(F.count(F.lit(1)) == 1, F.first("parity"))  # several texts have no common sketch
    sketches = placed.groupBy("prefix_group", "component").agg(alone.alias("parity"))
    parts = sketches.select("prefix_group", "component")
    rows = lists.join(parts, "prefix_group").select("shingle", "prefix_group", "n_shingles", "component", "early", "after")
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("shingle")
    rows = stored(rows.join(mixed, "shingle", "left_semi").join(sketches, ["prefix_group", "component"])
                  .select("shingle", "prefix_group", "n_shingles", "component", "early", "after", "parity"), "mixed_lists")
    a = rows.where("early").drop("early").toDF("shingle", "g", "n", "c", "i", "p")
    b = rows.drop("early").toDF("shingle", "h", "m", "d", "j", "q")
    smaller = (F.col("n") < F.col("m")) | (F.col("n") == F.col("m")) & (F.col("c") < F.col("d"))
    near = (F.col("c") != F.col("d")) & smaller & (100 * F.least("n", "m") >= SIMILAR * F.greatest("n", "m")) & near_by_parity("p", "n", "q", "m")
    # All that two sets share up to their last shared prefix shingle is counted; the rest comes after it in both.
    shared = a.join(b, "shingle").where(near).groupBy("g", "n", "c", "h", "m", "d").agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.least("i", "j")).alias("besides"))
    open_groups = shared.where(may_link("shared", "n", "m", "besides")).select("g", "c", "h", "d")
    several = placed.groupBy("prefix_group").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    own = parts.join(several.select("prefix_group"), "prefix_group").toDF("g", "c")
    within = own.join(own.toDF("g", "d"), "g").where("c < d").select("g", "c", F.col("g").alias("h"), "d")
    members = placed.select("prefix_group", "component", "text_class")
    return (open_groups.unionByName(within).join(members.toDF("g", "c", "src"), ["g", "c"])
            .join(members.toDF("h", "d", "dst"), ["h", "d"]).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component left, the one with the smallest doc_id.

    Rows that share a doc_id go together; of those with one text, one stays.  Rows without a
    doc_id stay.
    """
    found = stored(duplicate_components(docs), "components")
    staying = found.where("doc_id = component_id").select("doc_id").distinct()
    gone = found.where("doc_id <> component_id").select("doc_id").distinct().join(staying, "doc_id", "left_anti")
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
