"""The text operators against brute force, exact round trips and held-out accuracy, on texts made up here."""

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from paceline.llm import (
    byte_pairs, chat_format, decontamination, near_duplicates, piece_lattice, quality_rules, sharding, token_counts, token_files,
    toxic_spans, url_filters,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
if not TOKENIZERS:
    pytest.skip("TOKENIZER_DIR names no folder with tokenizer files", allow_module_level=True)
BYTE_PAIRS, PIECES = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "Ünï cödé 🙂 x", "a b a b a b a b", "<|endoftext|> end", "same line\nsame line\n\nsame line"]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, copies, near copies and odd ones; repeated ids and clashing column names."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghij", k=r.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=r.randint(3, 160))) for _ in range(60)]
    for t in texts[:25]:
        w = t.split()
        w[r.randrange(len(w))] = "edited"
        texts += [" ".join(w), t.upper()]
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, *ODD])]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None)], "doc_id long, text string, row string, kept int").cache()


def near_duplicates_by_brute_force(rows):
    """(doc_id, number of shingles) of each row, and the smallest doc_id that similar texts lead to from each doc_id."""
    def shingles(t):
        w = WORD.findall((t or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    rows = [(r.doc_id, shingles(r.text)) for r in rows]
    label = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in label):
            break
    return [(i, len(s)) for i, s in rows], label


def test_shingles_stay_frequent_among_much_text(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MOST_FREQUENT", 1000)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = spark.createDataFrame([(i, passage + "".join(f" w{i}x{k}" for k in range(1000))) for i in range(20)], "doc_id long, text string")
    assert len(near_duplicates.frequent_shingles(rows)[1]) == 26


def test_texts_are_taken_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 100)
    batch = pd.DataFrame({"text": ["a b c d e f"] * 40 + [None] + ["long " * 60, "x"]})
    parts = list(near_duplicates._sets(iter([batch, batch[:0]])))
    assert [t for rows, _ in parts for t in rows["text"]] == list(batch["text"])
    assert all(len(rows) == len(sets) and rows["text"][1:].map(lambda t: len(t or "")).sum() <= 100 for rows, sets in parts)


def test_near_duplicates_match_brute_force(docs):
    sizes, label = near_duplicates_by_brute_force(docs.where("doc_id is not null").collect())
    got = near_duplicates.duplicate_components(docs.where("doc_id is not null")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, n, label[i]) for i, n in sizes)
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted({i for i in label if label[i] == i})


def test_copies_with_a_rare_tail_are_linked_to_a_common_text(spark):
    common = " ".join(f"w{i}" for i in range(204))
    tails = [" ".join(["", *(f"t{n}x{i}" for i in range(n))]) for n in (10, 30, 40, 50, 51)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([common] * 20 + [common + t for t in tails])], "doc_id long, text string")
    sizes, label = near_duplicates_by_brute_force(rows.collect())
    assert [label[i] for i in range(20, 25)] == [0, 0, 0, 0, 24]
    got = near_duplicates.duplicate_components(rows).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, n, label[i]) for i, n in sizes]


def test_sketches_never_differ_more_than_their_sets():
    r = np.random.default_rng(4)
    for size in (0, 1, 90, 5000):
        for changed in (0, 1, 20, 800):
            same, own, other = (r.integers(0, 2**64, n, dtype=np.uint64) for n in (size, changed, changed // 2))
            a, b = near_duplicates.parity(np.append(same, own)), near_duplicates.parity(np.append(same, other))
            assert len(a) == near_duplicates.SKETCH
            assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= len(own) + len(other)


def test_wide_sketches_keep_similar_sets_and_tell_others_apart():
    r = np.random.default_rng(6)
    sketch = lambda sets: near_duplicates.wide_parity.func(pd.Series([s.tobytes() for s in sets]))
    for size in (1, 30, 1000, 20_000):
        same, more, other = (r.integers(0, 2**64, n, dtype=np.uint64) for n in (size, size // 4, size))
        p, q, unlike = sketch([same, np.append(same, more), other])
        known = near_duplicates.maybe_similar.func(*(pd.Series(x) for x in ([size] * 2, [p, p], [size + len(more), size], [q, unlike])))
        assert known[0] and (size < 1000 or not known[1])


def test_chunks_joined_for_encoding_give_the_ids_of_whole_texts():
    texts = [t or "" for t in ODD] + ["  a", "a  ", "\n\nx\ty \u3000z ", "é ü 日本 語  ", "a" * 5000, " \x1c a", "  \n "]
    for k in range(len(texts)):
        order = texts[k:] + texts[:k]
        fresh = byte_pairs.ByteChunks(BYTE_PAIRS)
        assert [i.tolist() for i in fresh.encode(order)] == [fresh.whole(t).tolist() for t in order]


def test_quality_measures_match_brute_force(docs):
    for r, t in ((r, t) for r, t in zip(quality_rules.rule_ledger(docs).collect(), [x.text or "" for x in docs.collect()])):
        w, windows = WORD.findall(t), {}
        for i in range(len(w) - 2):
            windows.setdefault(tuple(w[i:i + 3]), []).append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t)) and r.n_dup_lines == len(lines) - len(set(lines))
    assert quality_rules.keep_good(docs).columns == docs.columns
    effect = {r.rule: (r.failed, r.rejected_alone) for r in quality_rules.ablations(quality_rules.rule_ledger(docs), "web-1").collect()}
    assert effect["too_short"][0] >= effect["too_short"][1] > 0


def test_lines_of_form_feeds_are_blank_and_lines_of_f_are_not(spark):
    rows = spark.createDataFrame([(1, "f\nf\nff"), (2, "a\n\f\n\f\n \f\nb")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_lines, r.n_dup_lines) for r in quality_rules.rule_ledger(rows).collect()) == [(1, 3, 1), (2, 2, 0)]


def test_shards_are_a_permutation(spark, docs):
    places = sharding.permuted(np.arange(1000), 1000, 7)
    assert sorted(places) == list(range(1000)) and (places != np.arange(1000)).mean() > 0.9
    rows = sharding.shuffled_shards(docs.select("doc_id", "text"), ["doc_id", "text"], 7).collect()
    slots = sorted((r.shard, r.slot) for r in rows)
    sizes = [sum(s == k for s, _ in slots) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1 and slots == [(k, i) for k, n in enumerate(sizes) for i in range(n)]
    assert sharding.shuffled_shards(docs.select("doc_id").limit(0), ["doc_id"], 7).count() == 0


def test_token_segments_come_back(docs):
    written = token_files.write_segments(docs.where("doc_id is not null").drop("row", "kept"), BYTE_PAIRS)
    whole, start = byte_pairs.encoder(BYTE_PAIRS).whole, 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in token_files.read_documents(written).orderBy("start").collect():
        ids = np.append(whole(texts[r.doc_id] or ""), 0).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids = [np.array([5, 70000, 6, 7] * 200), np.arange(3)]
    assert (token_files.unpack(token_files.pack(ids), 250, 700)[1] == np.concatenate(ids)[250:700]).all()


def test_counts_follow_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 3)
    r, whole = random.Random(1), byte_pairs.encoder(BYTE_PAIRS).whole
    letters = " \n\tab'sre!1é  "
    for _ in range(300):
        text = "".join(r.choices(letters, k=r.randint(0, 70)))
        tree = token_counts.build_tree(text, BYTE_PAIRS)
        for _ in range(4):
            text, _ = token_counts.apply_edit(text, tree, r.randint(0, 80), r.randint(0, 9), "".join(r.choices(letters, k=r.randint(0, 9))), BYTE_PAIRS)
            assert tree.tokens == len(whole(text))


def test_pieces_equal_the_library(docs):
    model = piece_lattice.processor(PIECES)
    for most in (5, 10_000):
        rows = piece_lattice.encoded(docs, PIECES, most).collect()
        assert all(r.decoded and list(r.piece_ids) == model.encode(r.text or "") for r in rows)
    words = docs.sparkSession.createDataFrame([("▁the",), ("▁aaaaaaa",), ("▁\n🙂é",)], "word string")
    found = piece_lattice.word_ids(words, piece_lattice.piece_table(docs.sparkSession, PIECES), model.piece_to_id("<0x00>")).collect()
    assert all(list(r.ids) == model.encode(r.word[1:]) for r in found)


def test_benchmark_items_are_found_despite_edits(spark, docs):
    item = "which of these rivers is the longest one in the whole world"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "yes")], "item_id long, text string")
    near = spark.createDataFrame([(900, "so " + item.upper().replace(" ", "\n ") + " ok"), (901, item.replace("rivers", "rivrs")), (902, item[:30])], "doc_id long, text string")
    rows = near.unionByName(docs.select("doc_id", "text"))
    assert sorted((r.doc_id, r.item_id, r.distance) for r in decontamination.benchmark_passages(rows, benchmark).collect()) == [(900, 1, 0), (901, 1, 1)]
    assert decontamination.without_benchmark(rows, benchmark).count() == rows.count() - 2


def test_toxic_words_are_learned():
    r = random.Random(2)
    calm, rude = [f"w{i}" for i in range(300)], ["zork", "grumf", "blarg"]  # made-up insults

    def text(toxic):
        w = r.choices(calm, k=r.randint(20, 150))
        for _ in range(3 * toxic):
            w.insert(r.randrange(len(w)), r.choice(rude))
        return " ".join(w)

    labels = [i % 4 == 0 for i in range(500)]
    texts = [text(t) for t in labels]
    model = toxic_spans.fit(texts[:350], labels[:350])
    tokens = model.tokens([t.split() for t in texts[350:]])
    assert ((model.scores(tokens) >= 0.5) == labels[350:]).mean() > 0.97
    words = texts[352].split()
    assert all(texts[352][s["start"]:s["end"]] in rude for s in toxic_spans._spans(texts[352], words, tokens[2]))
    assert len(model.scores(model.tokens([[], ["zork"]]))) == 2 and toxic_spans.fit(["a"], [True]) is None


def test_only_maximal_conversations_are_rendered(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yo"), (3, 0, "user", "hi"), (3, 1, "assistant", "yo"),
             (3, 1, "assistant", "yo"), (4, 0, None, None), (5, 0, "user", "<|im_end|>"), (None, 0, "user", "x")]
    rows = chat_format.chat_texts(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in rows} == {(2, 2, 2), (4, 1, 1), (5, 1, 1)}
    assert next(r.text for r in rows if r.conv_id == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"


def test_url_rules_and_templates(spark):
    urls = [("http://WWW.example.com/en/1?q", None), ("https://a.net/es/x", None), ("no url", None), (None, None), ("https://b.com", None)]
    urls += [(f"https://a.org/ads/{i}", 0) for i in range(60)] + [(f"https://a.org/news/{i}", 1) for i in range(60)]
    pages = spark.createDataFrame([(i, u, g) for i, (u, g) in enumerate(urls)], "page_id long, url string, good int")
    rows = {r.page_id: r for r in url_filters.judge_urls(pages, {"example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "com/": "block"}).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(5)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.net", "/es/x", "net/es/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.com", "", None, "allow")]
    assert {(rows[i].template, rows[i].verdict) for i in range(5, 65)} == {("/ads/*", "block")}
    assert {rows[i].verdict for i in range(65, 125)} == {"allow"}


def test_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(piece_lattice, "PART", 5)
    assert list(piece_lattice.in_parts(["abc", None, "de", "", "a long text", "x"])) == [["abc", "", "de"], ["", "a long text"], ["x"]]
    assert list(piece_lattice.in_parts([])) == []
