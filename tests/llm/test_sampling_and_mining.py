"""Importance resampling and hard-negative mining against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from bourse.llm import queries
from bourse.llm.importance_resampling import GainPlanes, resample
from bourse.llm.multi_index import hard_negatives
from bourse.sources.tables import read_table


def drawn(docs, target, percent, least, buckets, longest_run=1):
    """The definition in plain Python: {doc_id: (n_features, weight, score, rank)}."""
    def features(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]
    found = {d: features(t) for d, t in docs}
    corpus = Counter(b for _, f in found.values() for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = {}
    for d, (_, f) in found.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((d for d in found if found[d][0] >= least), key=lambda d: (-rows[d][2], d))
    rank = {d: i + 1 for i, d in enumerate(order[:len(order) * percent // 100])}
    return {d: (*r, rank.get(d)) for d, r in rows.items()}


@pytest.mark.parametrize("longest_run", [1, 2])
def test_draw_equals_definition(spark, longest_run):
    random = np.random.default_rng(4)
    letters = ["ab", "Cd", "éf", "x9", "the", "THE", "İ", "q"]
    docs = [(i, " ".join(random.choice(letters, random.integers(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " ,;"), (303, docs[0][1]), (304, "ab " * 5000)]
    target = ["the ab x9", None, "THE q"]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string").repartition(3)
    found = resample(table, spark.createDataFrame([(t, ) for t in target], "text string"), percent=30, least_words=5,
                     longest_run=longest_run, buckets=500)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == drawn(docs, target, 30, 5, 500, longest_run)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_draw_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in read_table(spark, folder, "benchmark").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_like_documents(spark, folder).collect()}
    assert found == drawn(docs, target, 10, 20, 10_000)


def test_draw_from_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(nothing, nothing).count() == 0


def test_planes_sum_signed_gains():
    random = np.random.default_rng(5)
    gains = random.integers(-9000, 9000, 777)
    buckets = random.integers(0, 777, 5000)
    assert GainPlanes(gains).total(buckets) == gains[buckets].sum()


def mined(rows, anchors, positives=5, negatives=10):
    ids, labels, vectors = (np.array(c) for c in zip(*sorted(rows, key=lambda r: r[0]), strict=True))
    found = set()
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        best = [j for j in order if labels[j] == labels[i] and j != i][:positives]
        for p in best:
            inside = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found |= {(ids[i], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(inside[:negatives])}
    return found


def test_negatives_equal_brute_force(spark):
    """Clusters, many ties, equal vectors, a lone label and an odd number of components."""
    random = np.random.default_rng(6)
    centres = random.integers(-20, 20, (6, 7))
    rows = [(i, int(random.integers(0, 4)), (centres[i % 6] + random.integers(-3, 4, 7)).tolist()) for i in range(3000)]
    rows += [(3000 + i, 1, rows[0][2]) for i in range(40)] + [(9000, 77, [0] * 7), (9100, 78, rows[5][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, label int, vector array<long>, rank int").repartition(4)
    found = hard_negatives(table, table.where("id % 100 = 0"))
    assert {tuple(r) for r in found.collect()} == mined(rows, range(0, 10_000, 100))


def test_negatives_of_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = []
    for r in read_table(spark, folder, "embeddings").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
    found = queries.mined_negatives(spark, folder).collect()
    assert found and {tuple(r) for r in found} == mined(rows, range(0, rows[-1][0] + 1, 100))


def test_negatives_of_nothing(spark):
    nothing = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives(nothing, nothing).count() == 0
