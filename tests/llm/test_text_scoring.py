"""The language model and its baseline: exact baseline, a proper probability, no look ahead, and something learned."""

from __future__ import annotations

import os
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import attention_model, text_scoring
from bourse.llm.attention_model import BLOCK, CLASSES, END, Scorer, new_weights, train
from bourse.llm.text_scoring import score_texts


@pytest.fixture(scope="module")
def weights():
    random = np.random.default_rng(1)
    start = new_weights(random.random(CLASSES ** 2) * 9)
    return {n: w + random.normal(0, 0.2, w.shape).astype(np.float32) for n, w in start.items()}


def test_probabilities_of_the_next_symbol_add_up_to_one(weights):
    scorer, symbols = Scorer(weights), np.arange(CLASSES ** 2)
    read = np.concatenate([np.full(BLOCK, END), symbols[:2 * BLOCK]]).reshape(-1, BLOCK)
    for hidden in scorer.hidden(read):
        every = scorer.predicted(np.tile(hidden, (len(symbols), 1)), symbols)
        assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_texts_are_scored_for_themselves(weights):
    """Neighbours, their number and the size of a step change nothing."""
    random = np.random.default_rng(2)
    texts = [random.integers(2, 500, n) for n in (0, 1, 15, 16, 17, 300, 31, 32)]
    alone = [Scorer(weights).log_probabilities([t])[0] for t in texts]
    assert Scorer(weights).log_probabilities(texts, step=3) == pytest.approx(alone, rel=1e-4)


def test_model_learns_an_alternation():
    start = new_weights(np.ones(CLASSES ** 2))
    texts = [np.tile([5, 900, 77], 20) for _ in range(20)]
    learned = train(start, texts, 100_000)
    before, after = (Scorer(w).log_probabilities(texts[:1])[0] for w in (start, learned))
    assert after > before / 20


def test_baseline_equals_definition(spark):
    docs = [(i, " ".join(f"Wort{j % (i + 2)}" for j in range(i * 3))) for i in range(40)]
    docs += [(40, None), (41, ""), (42, " \t\n"), (43, "a\x0bb\x1cc Éa éa ÉA"), (44, "x" * 20_000), (44, "neu neu")]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string").repartition(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        found = score_texts(table, F.col("doc_id") % 5 != 0, file.read(), symbols_seen=20_000).collect()

    def tokens(text):
        return [bytes(w) for w in (text or "").encode().lower().split()] + ["end"]
    seen = Counter(w for i, t in docs if i % 5 for w in tokens(t))
    total = sum(seen.values())
    want = sorted((i, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), total,
                   pytest.approx(sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens(t)))) for i, t in docs)
    assert sorted(tuple(r)[:5] for r in found) == want
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)


def test_model_learns_from_every_training_text(spark, monkeypatch):
    """Each of them goes to one learner, and a learner passes over all it gets."""
    monkeypatch.setattr(text_scoring, "LEARNER_BYTES", 500)
    seen = spark.sparkContext.accumulator(0)

    def noted(weights, texts, symbols, seed):
        seen.add(sum(10 ** int(t[0]) for t in texts))
        return weights
    monkeypatch.setattr(text_scoring, "train", noted)
    texts = spark.createDataFrame([(i, bytearray(np.full(50, i, np.int16).tobytes())) for i in range(12)], "doc_id long, symbols binary")
    text_scoring.fit_together(texts, 2400, new_weights(np.ones(CLASSES ** 2)), rounds=2, symbols_seen=1)
    assert seen.value == int("1" * 12)


def test_first_pass_is_completed(monkeypatch):
    read = []
    real = attention_model.gradients
    monkeypatch.setattr(attention_model, "gradients", lambda w, before, own, wanted: read.append(own) or real(w, before, own, wanted))
    train(new_weights(np.ones(CLASSES ** 2)), [np.full(40, i) for i in range(2, 400)], symbols=1)
    assert set(range(2, 400)) <= set(np.unique(np.concatenate(read)))


def test_nothing_to_score(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True), file.read()).count() == 0
