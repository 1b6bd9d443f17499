"""SimHash links, repeated stretches and conversation repairs against brute force, on rows made up here."""

import hashlib
import heapq
import random

import numpy as np
import pytest
import xxhash

from paceline.llm import simhash, turn_repair, word_runs

ODD = [None, "", " \n\t", "one", "Two words", "Ünï cödé x y z", "a " * 3000]


# ---------------------------------------------------------------- fingerprints

def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, near):
    """For each value the smallest index that links lead to."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if label[j] < label[i] and near(a, b):
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_components_match_brute_force(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=r.randint(1, 5))) for _ in range(200)]
    texts = [*ODD]
    for _ in range(40):
        w = r.choices(words, k=r.randint(3, 300))
        texts.append(" ".join(w))
        w[r.randrange(len(w))] = "other"
        texts += ["\n".join(w).upper(), " ".join([*w, "tail"])]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, print int, bucket string")
    expected = [plain_fingerprint(t) for t in texts]
    label = smallest_reachable(expected, lambda a, b: (a ^ b).bit_count() <= 2)
    assert len(set(label)) < len(set(expected))
    got = sorted((x.doc_id, x.print % 2**64, x.component_id) for x in simhash.simhash_components(docs).collect())
    assert got == sorted((i, expected[i], label[i]) for i in [*range(len(texts)), 8])


def test_crowded_signatures_lose_no_link(spark):
    r = np.random.default_rng(2)
    flips = lambda n: np.bitwise_xor.reduce(np.left_shift(np.uint64(1), r.integers(0, 30, (300, n), dtype=np.uint64)), axis=1)
    prints = sorted({int(p) for p in np.concatenate([flips(3), flips(6), flips(9) ^ np.uint64(1 << 63)])})
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = simhash.similar_prints(spark.createDataFrame(signed, "print long")).collect()
    assert all((x.src ^ x.dst) % 2**64 and ((x.src ^ x.dst) % 2**64).bit_count() <= 2 for x in links)
    label = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for x in links:
        parent[root(x.src % 2**64)] = root(x.dst % 2**64)
    groups = lambda key: sorted(sorted(p for p in prints if key(p) == k) for k in {key(p) for p in prints})
    assert groups(root) == groups(lambda p: label[prints.index(p)])
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ---------------------------------------------------------------- repeated stretches

def plain_runs(words):
    found = set()
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(24, 3 * p) and not any(
                    all(words[k] == words[k + q] for k in range(start, i + p - q)) for q in range(1, p)):
                found.add((start, i + p, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    r = random.Random(1)
    total = 0
    for _ in range(400):
        kinds, words = r.choice([1, 2, 3, 50]), []
        while len(words) < r.choice([30, 100, 300]):
            part = [r.randrange(kinds) for _ in range(r.randint(1, 20))]
            words += (part * 9)[:r.randint(1, 8 * len(part))] if r.random() < 0.6 else part
        expected = plain_runs(words)
        total += len(expected)
        assert word_runs.text_runs(np.array(words)) == expected
    assert total > 100


def test_stretches_of_odd_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, "go on. " + "la la li " * 10 + "end"])]
    got = word_runs.repeated_stretches(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, runs string"))
    assert got.columns == ["doc_id", "text", "runs", "repeats"]
    found = sorted(got.collect(), key=lambda x: x.doc_id)
    assert [len(x.repeats.runs) for x in found] == [0, 0, 0, 0, 0, 0, 0, 1, 1]
    assert [x.repeats.collapsed for x in found[:6]] == ["", "", "", "", "one", "Two words"]
    assert found[7].repeats.collapsed == "a" and tuple(found[7].repeats.strongest) == (0, 3000, 1)
    assert found[8].repeats.collapsed == "go on. la la li end" and tuple(found[8].repeats.strongest) == (2, 30, 3)


# ---------------------------------------------------------------- conversation repairs

def plain_repair(turns):
    """(cost, edits) by trying cheapest prefixes first; equal costs in the order of their letters."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, wanted))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, wanted))
                if (last, role) in follows:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role))


@pytest.mark.parametrize("most", [6, 130])
def test_edits_are_the_cheapest_and_first(most):
    r = random.Random(most)
    for _ in range(300 if most < 10 else 25):
        turns = [(r.choice("suuuaaat"), r.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for _ in range(r.randint(0, most))]
        assert turn_repair.repair_plan(turns) == plain_repair(turns)


def test_repair_report(spark):
    # Conversations made up for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "One"), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 4, "assistant", " \n"),
            (3, None, None, None), (3, None, "user", "Why?"), (None, 7, "assistant", "Here.")]
    turns = spark.createDataFrame([(*x, "extra") for x in rows], "conv_id long, turn int, role string, text string, audit string")
    ids = turns.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id long"))
    got = {x.conv_id: tuple(x)[1:] for x in turn_repair.repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 9, "KRDD", digest("user:One", "assistant:Two.")),
        3: (0, 1, 0, 0, 1, 5, "DKI", digest("user:Why?", "assistant:")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Here.")),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
    }
