"""Toxic passages, found as maximum-scoring segments over word log-odds.

Each word, or else its longest known beginning, has the log-odds of standing in
a toxic rather than a clean document, under a Dirichlet prior taken from all
words together.  Words without evidence cost a little.  One pass over a text
then finds every maximal segment whose sum cannot be raised by growing or
cutting it.  How surprising a text's segments are, given how long it is and how
such scores behave in clean text, follows the extreme-value distribution of
maximal segments; a logistic curve turns that surprise into a probability.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.remembered import remembered
from orderlake.llm.tables import portions, read_table, saved

_WORD = re.compile(r"[^\W\d_]+")
STEMS = (6, 5, 4)  # lengths of word beginnings that are evidence of their own


def units(word: str) -> list[str]:
    """A word and its beginnings, the most specific first."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Scores of words and word beginnings, and how to read a segment's score."""

    evidence: dict[str, float]
    gap: float  # what a word without evidence costs
    decay: float  # how fast high segment scores get rare in clean text
    intercept: float = 0.0
    slope: float = 1.0


def segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) in linear time.

    ``scores`` has the places and scores of words with evidence, in text order;
    each word between them costs ``gap``.
    """
    found: list[list] = []  # first, last, sum before the segment, sum at its end
    total, before = 0.0, -1
    for place, score in scores:
        total -= gap * (place - before - 1)
        new = [place, place, total, total + score]
        total, before = total + score, place
        while found:
            # The nearest earlier segment that starts from a lower sum.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                break
            new = [found[j][0], new[1], found[j][2], new[3]]
            del found[j:]
        found.append(new)
    return [(first, last, end - start) for first, last, start, end in found]


class Scorer(dict):
    """Reads texts under a model; as a dictionary it remembers the evidence of words."""

    def __init__(self, model: ToxicityModel, held: int = 250_000):
        super().__init__()
        self.model, self.held = model, held

    def __missing__(self, word: str) -> float:
        known = self.model.evidence
        self[word] = score = next((known[u] for u in units(word) if u in known), 0.0)
        return score

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and the maximal toxic segments of a whole text."""
        if len(self) > self.held:
            self.clear()
        words = _WORD.findall(text.lower()) if text else []
        scores = list(map(self.__getitem__, words))
        return len(words), segments([(i, s) for i, s in enumerate(scores) if s], self.model.gap) if any(scores) else []

    def surprise(self, text: str | None) -> float:
        """Minus the log of how many such segments clean text of this length would have, summed over segments."""
        n, found = self.passages(text)
        return sum(max(0.0, self.model.decay * s - math.log1p(self.model.gap * n)) for _, _, s in found)

    def probability(self, text: str | None) -> float:
        x = self.model.intercept + self.model.slope * math.log1p(self.surprise(text))
        return 1 / (1 + math.exp(-x))


def word_evidence(counts: DataFrame, n_toxic: int, n_clean: int, prior: float, certainty: float) -> DataFrame:
    """The rows of ``unit, toxic, clean`` whose log-odds lie ``certainty`` deviations above zero, with these as ``sure``.

    ``n_toxic`` and ``n_clean`` are the sums of the counts.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    alpha = prior * (toxic + clean)  # the Dirichlet prior: all documents' frequencies, at a tenth of their weight
    odds = lambda n, total: F.log((n + alpha) / (total + prior * (n_toxic + n_clean) - n - alpha))
    delta = odds(toxic, n_toxic) - odds(clean, n_clean)
    deviation = F.sqrt(1 / (toxic + alpha) + 1 / (clean + alpha))
    # What is certain of the log-odds, so that rare words count for less.
    return counts.withColumn("sure", delta - deviation).where((delta > certainty * deviation) & (F.col("sure") > 0.5))


def decay_in_clean_text(rates: np.ndarray, scores: np.ndarray, gap: float) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of clean text."""
    low, high = 1e-6, 50.0
    for _ in range(100):
        middle = (low + high) / 2
        mean = (rates * np.exp(np.minimum(middle * scores, 700))).sum() + (1 - rates.sum()) * math.exp(-gap * middle)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit_logistic(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of P(toxic | x), with targets drawn in so that separable data stay finite."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    design, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        w += np.clip(np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * w), -2, 2)
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
          prior: float = 0.1, certainty: float = 3.0, gap: float = 0.5) -> ToxicityModel:
    """A model from the labelled documents of ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``sample`` labelled documents are read, those whose ids have the
    smallest hashes; of their words, all that are evidence are kept.  Rows
    without a label or an id teach nothing.  Without any toxic example every text
    gets the same low score.
    """
    picked = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, 1000):
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                # Once per document, so that a word repeated in one text isn't much evidence.
                seen[int(toxic > 0)].update({u for w in set(_WORD.findall((text or "").lower())) for u in units(w)})
            both = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"unit": pa.array(both, pa.string()), "toxic": pa.array([seen[1][u] for u in both], pa.int64()),
                                              "clean": pa.array([seen[0][u] for u in both], pa.int64())})

    counts = saved(known.mapInArrow(count, "unit string, toxic long, clean long").groupBy("unit")
                   .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxic_words")
    sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not sums[0]:
        return ToxicityModel({}, gap, 1.0, intercept=-5.0)
    strong = word_evidence(counts, *sums, prior, certainty).orderBy("unit").toPandas()
    evidence = dict(zip(strong["unit"], strong["sure"].tolist()))
    chosen = strong[~strong["unit"].str.endswith("*")]
    rates = (chosen["clean"].to_numpy(float) + 0.5) / (sums[1] + 0.5 * len(chosen) + 1)
    decay = decay_in_clean_text(rates, chosen["unit"].map(evidence).to_numpy(float), gap)
    model = ToxicityModel(evidence, gap, decay)

    run = uuid.uuid4()

    @F.arrow_udf("double")
    def surprise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = remembered(run, lambda: Scorer(model))
        for batch in batches:
            yield pa.array([scorer.surprise(t.as_py()) for t in batch], pa.float64())

    seen = known.select(surprise("text").alias("x"), "toxic").toPandas()
    model.intercept, model.slope = fit_logistic(np.log1p(seen["x"].to_numpy()), seen["toxic"].to_numpy() > 0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic; null and empty texts get the lowest."""
    run = uuid.uuid4()

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = remembered(run, lambda: Scorer(model))
        for batch in batches:
            yield pa.array([scorer.probability(t.as_py()) for t in batch], pa.float64())

    return docs.withColumn("toxicity", probability("text"))


def _held_out(doc_id):
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """The labels that may be learned from: two thirds of the documents, by a checksum of their ids."""
    return read_table(spark, base, "labels").where(~_held_out(F.col("doc_id")))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn(docs, training_labels(spark, base)))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
