"""Sub-word pieces of texts by a SentencePiece model, and texts from pieces.

No piece of such a model runs past the end of a word, so a text's pieces are those
of its words.  Common words get them from a lattice held as a table: all their
substrings up to the longest piece are joined with the pieces, the matches are
edges, and a fold over the edges of each word finds its path.

The models at hand are byte-pair ones.  Their path is not the one with the best
total score but the result of merging neighbours, best piece first; so the fold
carries the cuts of a word and takes out one cut for each merge.  Rare and very long
words, which the table of common words leaves out to stay small, are encoded by the
model's own library; both ways give the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.chunk_ids import ChunkIds, in_a_row
from paceline.llm.shared import stored

SPACE = "▁"
#: A word with the spaces before it, or spaces at the end.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Most words in the lattice, and their greatest length.
WORDS, LONGEST = 300_000, 40
#: Other words that a task keeps with their ids; most of them do not come again.
REMEMBERED = 100_000
#: Characters encoded at a time, so that a task holds the ids of few texts.
PART = 1 << 20


@lru_cache(maxsize=2)
def processor(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """(piece, id, score) of the model's ordinary pieces; its size is that of the file."""
    model = processor(model_file)
    rows = [(model.id_to_piece(i), i, model.get_score(i)) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "id", "score"]))


def common_words(texts: DataFrame, most: int = WORDS) -> DataFrame:
    """The words that occur most often in ``text``, at most ``most`` of them."""
    counts = (texts.select(F.explode(F.split("text", " ")).alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n"))
              .where((F.col("n") > 1) & (F.col("w") != "") & (F.length("w") < LONGEST))
              .withColumn("grade", F.floor(8 * F.log2("n"))))
    counts = stored(counts, "word_counts")
    grades = counts.groupBy("grade").count().orderBy(F.desc("grade")).collect()  # a few hundred at any size
    total, least = 0, float("inf")
    for grade, n in grades:
        total += n
        if total > most:
            break
        least = grade
    return counts.where(F.col("grade") >= F.lit(least)).select(F.concat(F.lit(SPACE), "w").alias("word"))


#: The cuts of a word are bits, one for each place between characters and at both ends.
#: One merge: of the edges that span exactly one cut, the first by score and then by
#: place; its cut goes.  Edges are sorted that way.
MERGE = """
    aggregate(sequence(1, length(word)), shiftleft(2L, length(word)) - 1, (cuts, _) ->
        cuts & ~coalesce(get(filter(edges, e -> bit_count(cuts & e.inside) = 1 and (cuts & e.ends) = e.ends), 0).inside, 0L))"""

#: Ids between neighbouring cuts; a character that is no piece becomes its bytes.
IDS = """
    flatten(transform(filter(sequence(0, length(word) - 1), a -> getbit(cuts, a) = 1), a -> coalesce(
        get(filter(edges, e -> e.start = a and (cuts & e.ends) = e.ends and (cuts & e.inside) = 0), 0).ids,
        transform(sequence(1, octet_length(substring(word, a + 1, 1))), b ->
            cast(conv(hex(substring(encode(substring(word, a + 1, 1), 'UTF-8'), b, 1)), 16, 10) as int) + {first_byte}))))"""


def word_ids(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """(word, ids) of each different word, from the lattice of its substrings."""
    longest = pieces.agg(F.max(F.length("piece"))).scalar()
    starts = words.select("word", F.posexplode(F.split("word", "")).alias("start", "_"))
    substrings = starts.select("word", "start", F.explode(F.sequence(
        F.lit(1), F.least(longest, F.length("word") - F.col("start")))).alias("length")).select(
        "word", "start", (F.col("start") + F.col("length")).alias("end"), F.expr("substring(word, start + 1, length)").alias("piece"))
    ends = F.expr("shiftleft(1L, start) | shiftleft(1L, end)")
    inside = F.expr("shiftleft(1L, end) - shiftleft(2L, start)")
    edge = F.struct((-F.col("score")).alias("rank"), "start", ends.alias("ends"), inside.alias("inside"),
                    F.array(F.col("id").cast("int")).alias("ids"))
    edges = substrings.join(F.broadcast(pieces), "piece").groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    none = F.slice(F.array(F.lit(None)), 1, 0)
    lattice = words.join(edges, "word", "left").withColumn("edges", F.coalesce("edges", none))
    return lattice.withColumn("cuts", F.expr(MERGE)).select("word", F.expr(IDS.format(first_byte=first_byte)).alias("ids"))


def packed_words(words: DataFrame) -> tuple[str, np.ndarray, np.ndarray]:
    """(word, ids) rows as the words joined by spaces, their ids in a row, and where each word's ids end.

    Tasks pack the rows, so the driver holds a few megabytes, not an object for each word.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                ids, sizes = in_a_row(rows["ids"].tolist())
                yield pd.DataFrame({"words": [" ".join(rows["word"])], "ids": [ids.tobytes()], "sizes": [sizes.tobytes()]})

    rows = words.mapInPandas(packed, "words string, ids binary, sizes binary").collect()
    sizes = np.frombuffer(b"".join(r.sizes for r in rows), np.int64)
    return " ".join(r.words for r in rows), np.frombuffer(b"".join(r.ids for r in rows), np.uint32), np.cumsum(sizes)


class PieceCodec:
    """Encodes and decodes in a task; ``common`` is what ``packed_words`` returns."""

    def __init__(self, model_file: str, common):
        self.model = processor(model_file)
        words, ids, ends = common
        self.words = ChunkIds(self._rare, (words.split(" ") if words else [], ids, ends), REMEMBERED)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]

    def _rare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return in_a_row(self.model.encode([w[1:].replace(SPACE, " ") if len(w) > 1 else "" for w in words], num_threads=1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return list(self.words.of_texts(WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def in_parts(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """All texts in order, in lists that end once they hold ``PART`` characters; null becomes empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= PART:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=1)
def codec_of(model_file: str, common) -> PieceCodec:
    """The codec of this Python worker, from a broadcast table of common words."""
    return PieceCodec(model_file, common.value)


def encoded(docs: DataFrame, model_file: str, most: int = WORDS) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``decoded``: whether the ids give the text back.

    A null or empty text has no ids.  Columns of ``docs`` with these names are replaced;
    repeated rows stay.  Only a text with the character U+2581, which the model uses for
    spaces, does not come back.
    """
    spark = docs.sparkSession
    first_byte = processor(model_file).piece_to_id("<0x00>")
    table = word_ids(common_words(docs.select("text"), most), piece_table(spark, model_file), first_byte)
    common = spark.sparkContext.broadcast(packed_words(table))  # at most ``most`` words

    @F.pandas_udf("ids array<int>, n int, decoded boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model_file, common)
        for texts in chain.from_iterable(map(in_parts, batches)):
            found = codec.encode(texts)
            yield pd.DataFrame({"ids": [i.astype(np.int32) for i in found], "n": [len(i) for i in found],
                                "decoded": [codec.decode(i) == t for i, t in zip(found, texts)]})

    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("piece_ids", "n_pieces", "decoded")]
    done = docs.select(F.struct(*own).alias("row"), encode("text").alias("pieces"))
    return done.select("row.*", F.col("pieces.ids").alias("piece_ids"), F.col("pieces.n").alias("n_pieces"), F.col("pieces.decoded").alias("decoded"))
