"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so token labels are inferred first: word features (the
word itself, its beginning and ending) that are frequent in toxic and nearly absent
from clean documents are taken, most telling first, until each toxic document holds
several.  Tokens with such a feature in a toxic document are labelled toxic.  The
field learns weights for all features and for the change between clean and toxic
tokens; forward and backward passes give each token's probability.  A document's score
is a logistic function of its expected number of toxic tokens and its most likely one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most clean and toxic documents that the model is fitted on, and their greatest length.
SAMPLE, SAMPLE_CHARS = (2000, 1000), 5_000
#: Chains whose probabilities are computed at a time while fitting.
PART = 2000
#: Words in one chain; longer texts are several chains.
CHAIN = 64
#: Toxic features that each toxic document should hold.
COVER = 4
#: Rates in toxic over clean documents that a toxic feature needs.
RATIO = 15.0
#: A token is reported from this probability on.
SPAN = 0.5
REMEMBERED = 500_000


def features(word: str) -> list[str]:
    w = word.lower().strip(".,;:!?\"'()|")
    return [f"={w}"] + [f"^{w[:n]}" for n in (3, 4, 5, 6) if len(w) > n] + [f"{w[-3:]}$"] * (len(w) > 3)


class WordFeatures:
    """The features of numbered words, as numbers too."""

    def __init__(self, words: Iterable[str]):
        numbers: dict[str, int] = {}
        each = [[numbers.setdefault(f, len(numbers)) for f in features(w)] for w in words]
        self.names = list(numbers)
        self.sizes = np.array([len(e) for e in each], dtype=np.int64)
        self.flat = np.fromiter(chain.from_iterable(each), np.int64, int(self.sizes.sum()))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray) -> np.ndarray:
        """The different features of a document, given the numbers of its words."""
        words = np.unique(words)
        sizes = self.sizes[words]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[words] - (np.cumsum(sizes) - sizes), sizes)
        return np.unique(self.flat[at])


def _toxic_features(toxic: list[np.ndarray], counts: np.ndarray, others: np.ndarray, n_clean: int, names: list[str]) -> list[int]:
    """Features that mark toxic documents; ``counts`` and ``others``: toxic and clean documents with each feature."""
    good = (counts >= 3) & (counts / len(toxic) > RATIO * (others + 0.5) / (n_clean + 1))
    holders = defaultdict(list)
    for i, d in enumerate(toxic):
        for f in d[good[d]].tolist():
            holders[f].append(i)
    need, chosen = np.full(len(toxic), COVER), []
    gain = {f: len(h) for f, h in holders.items()}
    while gain:
        f = max(gain, key=lambda x: (gain[x], names[x]))
        now = int((need[holders[f]] > 0).sum())
        if now < gain[f]:  # gains only fall, so the largest is looked at again
            gain[f] = now
            if now < 3:
                del gain[f]
            continue
        chosen.append(f)
        need[holders[f]] -= 1
        del gain[f]
    return chosen


def marginals(emission: np.ndarray, used: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a toxic token by place, and expected changes between states.

    ``emission``: log weight of toxic over clean, one row for each chain; ``used``: places that hold a token.
    """
    n, length = emission.shape
    weight = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=2)
    step = np.exp(change)
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    ahead[0] = weight[:, 0]
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        ahead[t] = (ahead[t - 1] @ step) * weight[:, t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (back[t + 1] * weight[:, t + 1]) @ step.T
        back[t] = np.where(used[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    toxic = (both[..., 1] / both.sum(axis=2)).T * used
    pairs = ahead[:-1, :, :, None] * step * (weight[:, 1:].transpose(1, 0, 2) * back[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return toxic, (pairs * used[:, 1:].T[:, :, None, None]).sum(axis=(0, 1))


def _chains(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays laid out as chains: their values, the places used, and the document of each chain."""
    sizes = np.array([len(v) for v in values], dtype=np.int64)
    rows = -(-sizes // CHAIN)
    out, used = np.zeros((int(rows.sum()), CHAIN), dtype=values[0].dtype if values else float), np.zeros((int(rows.sum()), CHAIN), bool)
    first = (np.cumsum(rows) - rows) * CHAIN
    at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    if len(at):
        out.ravel()[at], used.ravel()[at] = np.concatenate(values), True
    return out, used, np.repeat(np.arange(len(values)), rows)


class ToxicModel:
    def __init__(self, weights: dict[str, float], change: np.ndarray, score: np.ndarray):
        self.weights, self.change, self.score = weights, change, score
        self.known: dict[str, float] = {}

    def __reduce__(self):
        return ToxicModel, (self.weights, self.change, self.score)

    def _emission(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {}
        get, base, known = self.weights.get, self.weights[""], self.known
        for w in set(words).difference(known):
            known[w] = base + sum(get(f, 0.0) for f in features(w))
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def tokens(self, words: list[list[str]]) -> list[np.ndarray]:
        """Probability of each token to be toxic."""
        emission, used, _ = _chains([self._emission(w) for w in words])
        if not len(emission):
            return [np.empty(0) for _ in words]
        flat = marginals(emission, used, self.change)[0][used]
        return np.split(flat, np.cumsum([len(w) for w in words])[:-1])

    def scores(self, tokens: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary(tokens) @ self.score, -30, 30)))


def summary(tokens: list[np.ndarray]) -> np.ndarray:
    """What a document's score is computed from: 1, expected toxic tokens, log odds of the likeliest."""
    top = np.clip([t.max(initial=0.0) for t in tokens], 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(tokens)), np.log1p([t.sum() for t in tokens]), np.log(top / (1 - top))], axis=1)


def fit(texts: list[str], toxic: list[bool], rounds: int = 40) -> ToxicModel | None:
    """Learns from whole-document labels; None without documents of both kinds."""
    y = np.array(toxic, dtype=bool)
    if not len(y) or y.all() or not y.any():
        return None
    numbers: dict[str, int] = {}
    ids = [np.array([numbers.setdefault(w, len(numbers)) for w in t.split()], dtype=np.int64) for t in texts]
    known = WordFeatures(numbers)
    counts, holders = np.zeros((2, len(known.names)), dtype=np.int64), []
    for d, t in zip(ids, y.astype(int)):
        found = known.of(d)
        counts[t, found] += 1
        if t:
            holders.append(found)
    telling = np.zeros(len(known.names), dtype=bool)
    telling[_toxic_features(holders, counts[1], counts[0], int((~y).sum()), known.names)] = True
    word_of = np.repeat(np.arange(len(numbers)), known.sizes)
    marked = np.zeros(len(numbers), dtype=bool)
    marked[word_of[telling[known.flat]]] = True
    labels, used, _ = _chains([marked[d] & t if len(d) else np.empty(0, bool) for d, t in zip(ids, y)])
    tokens, _, _ = _chains(ids)
    # Rows of (word, feature); feature 0 is one that all words have, rare ones are left out.
    usual = counts.sum(axis=0)[known.flat] >= 3
    flat = np.stack([np.append(np.arange(len(numbers)), word_of[usual]),
                     np.append(np.zeros(len(numbers), np.int64), known.flat[usual] + 1)], axis=1)
    names = ["", *known.names]
    weights, change = np.zeros(len(names)), np.zeros((2, 2))
    pairs = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            pairs[a, b] = ((labels[:, :-1] == a) & (labels[:, 1:] == b) & used[:, 1:]).sum()
    seen = np.bincount(tokens[labels & used], minlength=len(numbers))
    squares, change_squares = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    weights[0] = -3.0
    for _ in range(rounds):  # AdaGrad on the penalised likelihood
        emission = np.bincount(flat[:, 0], weights[flat[:, 1]], minlength=len(numbers))
        parts = [marginals(emission[tokens[i:i + PART]], used[i:i + PART], change) for i in range(0, len(tokens), PART)]
        expected, expected_pairs = np.concatenate([p[0] for p in parts]), sum(p[1] for p in parts)
        by_token = seen - np.bincount(tokens[used], expected[used], minlength=len(numbers))
        slope = np.bincount(flat[:, 1], by_token[flat[:, 0]], minlength=len(names)) - 0.1 * weights
        squares += slope**2
        weights += 0.7 * slope / np.sqrt(squares)
        slope = pairs - expected_pairs - 0.1 * change
        change_squares += slope**2
        change += 0.3 * slope / np.sqrt(change_squares)
    model = ToxicModel({f: w for f, w in zip(names, weights.tolist()) if abs(w) > 1e-3 or not f}, change, np.zeros(3))
    x = np.concatenate([summary(model.tokens([t.split() for t in texts[i:i + 200]])) for i in range(0, len(texts), 200)])
    for _ in range(25):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        model.score = model.score + np.linalg.solve(curve, x.T @ (y - p) - 0.05 * model.score)
    return model


def trained_model(docs: DataFrame, labels: DataFrame) -> ToxicModel | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), fitted on at most ``SAMPLE`` documents.

    They are those with the smallest hashes of their text, without very long ones; equal texts with one label count once.
    They are chosen by hash alone, so that only their texts are fetched.
    """
    key = F.xxhash64("text").alias("text_key")
    narrow = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", key).join(labels.where(F.col("toxic").isin(0, 1)), "doc_id")
    keys = narrow.groupBy("text_key", "toxic").agg(F.min("doc_id").alias("doc_id"))
    chosen = [keys.where(F.col("toxic") == label).orderBy("text_key").limit(SAMPLE[label]) for label in (0, 1)]
    found = docs.select("doc_id", "text", key).join(F.broadcast(chosen[0].unionByName(chosen[1])), ["doc_id", "text_key"])
    sample = sorted(found.dropDuplicates(["text_key", "toxic"]).collect(), key=lambda r: (r.toxic, r.text_key))
    return fit([r.text for r in sample], [r.toxic == 1 for r in sample])


@lru_cache(maxsize=1)
def _model(shared) -> ToxicModel | None:
    return shared.value


def _spans(text: str, words: list[str], probability: np.ndarray) -> list[dict]:
    out, at, place = [], 0, 0
    for k in np.flatnonzero(probability >= SPAN):
        for word in words[place:k + 1]:
            at = text.index(word, at) + len(word)
        place = k + 1
        out.append({"start": at - len(words[k]), "end": at, "probability": float(probability[k])})
    return out


def toxicity(model: ToxicModel | None, spark) -> Column:
    """``text`` -> struct of ``score`` and ``spans``, an array of (start, end, probability).

    Texts without words score as documents without toxic tokens do; without a model all scores are 0.
    Each row is judged alone, so repeated rows score alike.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start int, end int, probability double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        own = _model(shared)
        if own is None:
            return pd.DataFrame({"score": 0.0, "spans": [[] for _ in texts]})
        scores, spans = [], []
        for at in range(0, len(texts), 500):
            part = [t or "" for t in texts.iloc[at:at + 500]]
            words = [t.split() for t in part]
            tokens = own.tokens(words)
            scores.append(own.scores(tokens))
            spans += [_spans(*x) for x in zip(part, words, tokens)]
        return pd.DataFrame({"score": np.concatenate(scores) if scores else np.empty(0), "spans": spans})

    return judge("text")
