"""The corpus pipeline and its stages on small tables made up here; benchmark search against plain edit distance."""

import os
import random

import pytest

import corpus_pipeline
from paceline.llm import decontamination


def sentences(r, n):
    words = ["".join(r.choices("abcdefghijklmnoprstu", k=r.randint(2, 8))) for _ in range(300)]
    return ". ".join(" ".join(r.choices(words, k=9)) for _ in range(n)) + "."


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs a tokenizer file")
def test_stages_keep_one_clean_document_of_each_kind(spark, work):
    r = random.Random(11)
    clean = [sentences(r, 12) for _ in range(60)]
    toxic = [sentences(r, 5) + " you vilescum rotfool nastyworm idiocrat. " + sentences(r, 5) for _ in range(30)]  # insults made up for the test
    copy = clean[0].replace("a", "a", 1) + " end"
    item = sentences(r, 2)
    leaked = sentences(r, 6) + " " + item + " " + sentences(r, 6)
    texts = [*clean, *toxic, copy, leaked, "too short", None, clean[1]]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    out = corpus_pipeline.run(spark, work)
    assert out.columns == [*docs.columns, "piece_ids", "n_pieces", "decoded"]
    rows = out.collect()
    assert sorted(x.doc_id for x in rows) == list(range(60))
    assert all(x.decoded and x.text == texts[x.doc_id] for x in rows)
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, work).count() == 0 and stage(spark, docs, work).columns == docs.columns, name


def distance_to_part(item, text):
    """Least edit distance of an item to any part of a text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(row[j - 1] + 1, last[j] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_benchmark_search_matches_edit_distance(spark, monkeypatch):
    r = random.Random(4)
    items = [(i, sentences(r, 1)[:r.randint(20, 60)].strip()) for i in range(12)] + [(90, "what is 7 x 8 ?"), (91, "Word")]
    texts = []
    for i in range(60):
        part = list(r.choice(items[:12])[1])
        for _ in range(r.randint(0, 5)):
            part[r.randrange(len(part))] = r.choice(["", "q", "zz"])
        texts.append(sentences(r, 1) + " " + "".join(part) + " " + sentences(r, 1))
    texts += ["So: what is  7 x 8 ? Easy.", "swordfish wordy", "a word, then", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = decontamination.normalised
    expected = set()
    for d, t in enumerate(texts[:60]):
        for i, item in items[:12]:
            distance = distance_to_part(plain(item), plain(t))
            if distance <= int(decontamination.ERRORS * len(plain(item))):
                expected.add((d, i, distance))
    expected |= {(60, 90, 0), (62, 91, 0)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.PASS_CHARS, 250):  # one pass, several passes
        monkeypatch.setattr(decontamination, "PASS_CHARS", size)
        assert {(x.doc_id, x.item_id, x.distance) for x in decontamination.benchmark_passages(docs, benchmark).collect()} == expected
        held = {d for d, _, _ in expected}
        assert {x.doc_id for x in decontamination.without_benchmark(docs, benchmark).collect()} == set(range(len(texts))) - held
