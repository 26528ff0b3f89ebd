"""Document quality from supervised subword embeddings.

Every word and every character n-gram owns a learned vector in a hashed table;
n-grams are three characters long and include the word ends. A document is the average of the vectors of all its
words and n-grams, and a softmax layer over that average gives the label
probabilities. Vectors and layer are trained together by stochastic gradient
descent in numpy, on the caller's machine, from a bounded sample of labelled
documents; scoring runs on executors over every word of every document.

Average and output layer are linear, so scoring needs only one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.word_hashes import SPACES, bytes_of, mixed, word_hashes

REPEAT = np.uint64(1)


def features(text: str, buckets: int) -> np.ndarray:
    """Buckets of all words of a text and of the runs of three characters within and at the ends of its words.

    A word that repeats the one before it counts as one fixed word, whatever it is.
    """
    letters = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letters[(letters < 256) & SPACES[np.minimum(letters, 255)]] = 32
    a, b, c = (letters[i:len(letters) - 2 + i] for i in range(3))
    grams = (a | b << np.uint64(21) | c << np.uint64(42))[b != 32]
    words = word_hashes(bytes_of(text), ~SPACES)
    words[1:][words[1:] == words[:-1]] = REPEAT
    found = np.concatenate([words, mixed(grams + np.uint64(1))])
    return (found % np.uint64(buckets)).astype(np.int64)


def counted_features(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and how often each occurs."""
    return np.unique(features(text, buckets), return_counts=True)


@dataclass
class Model:
    """Outputs are linear in a text's features, so each bucket needs one number to score with."""

    margins: np.ndarray  # by bucket: output for label 1 minus output for label 0
    bias: float


def train(counted: list[tuple[np.ndarray, np.ndarray]], labels: list[int], buckets: int = 1 << 16, size: int = 8,
          epochs: int = 6, rate: float = 0.3, seed: int = 7) -> Model:
    """Fit vectors and softmax layer on the ``counted_features`` of texts with labels 0 and 1."""
    if not labels:
        return Model(np.zeros(buckets), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (buckets, size))
    layer, bias = random.normal(0, 0.1, (2, size)), np.zeros(2)
    rows = [(found, counts / max(counts.sum(), 1), label) for (found, counts), label in zip(counted, labels, strict=True)]
    steps, total = 0, max(1, epochs * len(rows))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            ids, weights, label = rows[i]
            step = rate * (1 - steps / total)
            steps += 1
            mean = weights @ vectors[ids]
            scores = layer @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            # Scaled by the number of distinct features: an average moves each vector only a little.
            vectors[ids] -= (step * len(ids)) * np.outer(weights, error @ layer)
            layer -= step * np.outer(error, mean)
            bias -= step * error
    return Model(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000,
        buckets: int = 1 << 16, seed: int = 7, **options) -> Model:
    """Train on the whole texts of at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    The texts are counted on executors; a document of any length sends no more than ``buckets`` counts. Rows whose
    label is null and documents without text are left out; with no rows left, every score is 0.5.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample_rows))

    @F.pandas_udf("found array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counted_features(t, buckets) for t in texts], columns=["found", "counts"])
    rows = (documents.select("doc_id", "text").where(F.length(F.trim("text")) > 0).join(chosen, "doc_id")
            .select("doc_id", "_label", counted("text").alias("_counted"))
            .orderBy("doc_id", "_label", F.hash("_counted")).limit(sample_rows).collect())  # an id can have several rows
    return train([(np.array(r["_counted"]["found"], np.int64), np.array(r["_counted"]["counts"], float)) for r in rows],
                 [r["_label"] for r in rows], buckets, seed=seed, **options)


def score_texts(model: Model, texts: Iterable[str | None]) -> list[float]:
    """Probability of label 1 for each text."""
    scores = []
    for text in texts:
        found = features(text or "", len(model.margins))
        logit = model.bias + (float(model.margins[found].mean()) if len(found) else 0.0)
        scores.append(float(1 / (1 + np.exp(-logit))))
    return scores


def quality_score(model: Model, text: Column | str = "text") -> Column:
    """Score in 0..1 of each text, higher for label 1; null and empty texts get the base rate."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, texts), dtype="float64")
    return score(text)
