"""Language identification from subwords.

A text is the average of embeddings of its byte n-grams, hashed into a fixed
number of buckets; a linear layer with softmax turns the average into
language probabilities.  The model is trained by stochastic gradient descent on
a bounded sample of labelled documents.  Since averaging and the layer are
both linear, the trained model is one table of scores per bucket, and a prediction
adds up table rows.  Held-back documents of the sample set the softmax temperature.

Softmax is just as sure of a text in a language it never saw.  So the model also knows which subwords
occur in several documents of the sample, and rejects a text with more unfamiliar ones than
the held-back documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
NGRAMS = (2, 3, 4)
FAMILIAR = 1 << 22  # places of the table of familiar subwords, which are the longest ones
FAMILIAR_IN = 3  # documents of the sample that hold a familiar subword, at least
BLOCK = 1 << 20  # bytes whose n-grams are held at a time
LETTER = regex.compile(r"\p{L}")


def subwords(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Sizes and hashes of all byte n-grams of a text, lower-cased and framed by spaces, block by block."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    for start in range(0, len(data), BLOCK):
        for n in NGRAMS:
            block = data[start:start + BLOCK + n - 1]
            if len(block) < n:
                continue
            code = np.full(len(block) - n + 1, n, np.uint32)
            for at in range(n):
                code = (code ^ block[at:len(block) - n + 1 + at]) * np.uint32(0x01000193)
            yield n, code ^ (code >> np.uint32(15))


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language, with calibration."""

    languages: tuple[str, ...]
    scores: np.ndarray  # buckets x languages
    bias: np.ndarray
    familiar: np.ndarray  # whether a subword is
    temperature: float = 1.0
    most_unfamiliar: float = 1.0

    def raw_scores(self, text: str) -> tuple[np.ndarray, float]:
        """Scores by language, and the share of unfamiliar subwords."""
        total, count, longest, unfamiliar = np.zeros(len(self.languages)), 0, 0, 0
        for n, hashes in subwords(text):
            total += self.scores[hashes & np.uint32(BUCKETS - 1)].sum(0, dtype=np.float64)
            count += len(hashes)
            if n == NGRAMS[-1]:
                longest += len(hashes)
                unfamiliar += len(hashes) - np.count_nonzero(self.familiar[hashes & np.uint32(FAMILIAR - 1)])
        return total / max(count, 1) + self.bias, unfamiliar / max(longest, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the prediction is accepted."""
        if not text or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        scores, unfamiliar = self.raw_scores(text)
        probabilities = softmax(scores / self.temperature)
        best = int(probabilities.argmax())
        return self.languages[best], float(probabilities[best]), unfamiliar <= self.most_unfamiliar


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 2.0,
          kept_share: float = 0.999, seed: int = 7) -> LanguageModel:
    """Fit on four fifths of the rows and calibrate on the rest; with fewer than five rows, on these.

    The temperature is the one with the best likelihood.  Texts are rejected if a larger share of
    their subwords is unfamiliar than in ``kept_share`` of the rows held back, with a margin that shrinks as these grow.
    """
    languages = tuple(sorted(set(labels)))
    truth = np.array([languages.index(label) for label in labels])
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held = order[::5]
    fitted = np.setdiff1d(order, held) if len(texts) >= 5 else order
    features, holders = [], np.zeros(FAMILIAR, np.int32)
    used_to_fit = np.isin(np.arange(len(texts)), fitted)
    for text, fits in zip(texts, used_to_fit):
        counts, longest = np.zeros(BUCKETS, int), []
        for n, hashes in subwords(text):
            counts += np.bincount(hashes & np.uint32(BUCKETS - 1), minlength=BUCKETS)
            if n == NGRAMS[-1] and fits:
                longest.append(np.unique(hashes & np.uint32(FAMILIAR - 1)))
        if longest:
            holders[np.unique(np.concatenate(longest))] += 1
        used = np.flatnonzero(counts)
        features.append((used, (counts[used] / max(counts.sum(), 1)).astype(np.float32)))
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for row in random.permutation(fitted):
            used, weights = features[row]
            average = weights @ embeddings[used]
            error = softmax(average @ layer + bias)
            error[truth[row]] -= 1
            pull = layer @ error
            layer -= step * np.outer(average, error)
            bias -= np.float32(0.1) * step * error
            embeddings[used] -= step * np.outer(weights, pull) * len(used) ** 0.5
    familiar = holders >= min(FAMILIAR_IN, len(fitted))
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias.astype(np.float64), familiar)
    found = [model.raw_scores(texts[row]) for row in held]
    raw = np.array([scores for scores, _ in found])
    rows = np.arange(len(held))
    temperature = min((2.0 ** (power / 4) for power in range(-20, 13)),
                      key=lambda t: -np.log(softmax(raw / t)[rows, truth[held]] + 1e-12).sum())
    most = float(np.quantile([unfamiliar for _, unfamiliar in found], kept_share))
    most += (1 - most) * min(1.0, 3 / len(held))  # few rows don't show how unfamiliar a text can be
    return LanguageModel(languages, model.scores, model.bias, familiar, temperature, most)


def labelled_sample(docs: DataFrame, per_language: int, max_languages: int) -> DataFrame:
    """Up to ``per_language`` labelled documents of each of the most frequent languages."""
    labelled = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labelled.join(F.broadcast(languages), "lang", "left_semi")
              .withColumn("rank", rank).where(F.col("rank") <= per_language))
    return (docs.select("doc_id", "lang", "text").where("text is not null")
            .join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))


def fit_languages(docs: DataFrame, per_language: int = 400, max_languages: int = 200) -> LanguageModel | None:
    """Train on a sample of ``docs`` with a known ``lang``; None if there is none with letters.

    The sample is bounded by its two parameters, so the driver holds at most
    ``per_language * max_languages`` texts.
    """
    rows = [row for row in labelled_sample(docs, per_language, max_languages).collect() if LETTER.search(row.text)]
    rows.sort(key=lambda row: row.doc_id)
    return train([row.text for row in rows], [row.lang for row in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every document.

    Only the text is looked at.  A text that is NULL or has no letter, and every
    text without a model, is ``und`` with score 0 and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shared.value.predict(text) if shared.value else (UNKNOWN, 0.0, False) for text in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])

    names = ("lang_pred", "score", "accepted")
    found = docs.drop(*names).withColumn("_found", predict("text"))
    return found.select(*[c for c in docs.columns if c not in names], "_found.*")
