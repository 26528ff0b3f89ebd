"""Similarity joins and searches against brute force; sharding and mixing against their laws."""

from __future__ import annotations

import numpy as np
import pytest

from bourse.llm import chosen_path_join
from bourse.llm.chosen_path_join import near_duplicates, shingles
from bourse.llm.external_shuffle import shard_of, shuffle_into_shards
from bourse.llm.lattice_neighbours import near_vectors
from bourse.llm.temperature_mixing import mix, weigh
from bourse.llm.vantage_search import nearest


def classes_of(ids, similar):
    """Smallest id reachable over similar pairs, and the number of direct partners."""
    label, links = {i: i for i in ids}, {i: sum(similar(i, j) for j in ids if j != i) for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            low = min(label[j] for j in ids if j == i or similar(i, j))
            changed |= low < label[i]
            label[i] = min(low, label[i])
    return label, links


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vocabulary = np.array([f"w{i}" for i in range(500)])
    texts = {}
    for group in range(12):
        base = random.choice(vocabulary, 120)
        for copy in range(5):
            words = base.copy()
            words[random.integers(0, 120, copy)] = "changed"
            texts[group * 10 + copy] = " ".join(words)
    texts |= {900: texts[0], 901: texts[0].upper() + ".", 902: None, 903: "", 904: "two words", 905: "Two, words!", 906: "???"}
    sets = {i: set(shingles(t).tolist()) for i, t in texts.items()}

    def similar(i, j):
        return bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    label, links = classes_of(list(texts), similar)
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, id int")
    found = near_duplicates(table, bucket_rows=4).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (label[i], links[i]) for i in texts}
    assert near_duplicates(table.limit(0)).count() == 0


def test_split_buckets_keep_the_recall(spark):
    rows = []
    for pair in range(3000):  # 40 shared shingles of 50: a similarity of exactly 0.8
        shared = " ".join(f"w{pair}x{i}" for i in range(44))
        rows += [(2 * pair + side, shared + "".join(f" {name}{pair}x{i}" for i in range(5))) for side, name in enumerate("ab")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    missed = near_duplicates(table, bucket_rows=1).where("doc_id % 2 = 1 and n_links = 0").count()
    assert missed <= 6  # 1.5 at a recall of 0.9995


def test_sets_alone_in_their_buckets_leave_early(spark, monkeypatch):
    written, save = {}, chosen_path_join.saved
    monkeypatch.setattr(chosen_path_join, "saved", lambda df, job: written.setdefault(job, save(df, job)))
    words = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(40)]
    rows = [*enumerate(words), (40, words[7] + " more")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), count=False).where("class_id <> doc_id")
    assert [tuple(r) for r in found.collect()] == [(40, 7)]
    assert {r.id for r in written["shared_buckets"].collect()} == {7, 40}


@pytest.fixture(scope="module")
def vectors():
    """Clusters, equal vectors, and vectors that take no part."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + random.normal(0, 0.08, 16)).tolist(), i % 30 % 3) for i in range(600)]
    rows += [(600 + i, rows[0][1], 0) for i in range(40)]
    return rows + [(700, None, 0), (701, [0.0] * 16, 0), (702, [float("nan")] + [1.0] * 15, 0), (703, [None] + [1.0] * 15, 0),
                   (704, rows[0][1], None), (705, [1.0, 2.0], 0)]


def test_near_vectors_equal_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    plain = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors if i < 700 and label is not None}
    labels = {i: label for i, _, label in vectors}
    ids = list(plain)
    cosine = np.stack([plain[i] for i in ids]) @ np.stack([plain[i] for i in ids]).T >= 0.93
    place = {i: n for n, i in enumerate(ids)}
    label, links = classes_of(ids, lambda i, j: labels[i] == labels[j] and cosine[place[i], place[j]])
    found = {r.vec_id: r for r in near_vectors(table, tables=24).collect()}
    assert len(found) == len(vectors)
    exact = sum(found[i].component_id == label[i] and found[i].n_links == links[i] for i in ids)
    assert exact >= 0.98 * len(ids)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(700, 706))


def test_nearest_equals_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    usable = [(i, np.array(v)) for i, v, _ in vectors if i < 700 or i == 704]
    ids, matrix = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    found: dict[int, list] = {}
    for r in nearest(table.where("vec_id % 20 = 0"), table, k=7, shard_rows=300, block_rows=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in [i for i in ids if i % 20 == 0]:
        scores = (matrix * matrix[ids == query]).sum(1)
        scores[ids == query] = -np.inf
        assert found[query] == ids[np.lexsort((ids, -scores.round(12)))][:7].tolist()
    assert 700 not in found


def test_repeated_rows_are_one_neighbour(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    table = spark.createDataFrame(rows + rows[4:] * 3, "vec_id long, embedding array<double>")
    found = nearest(table.where("vec_id = 8"), table, k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 7), (2, 6), (3, 5), (4, 4)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_shards_hold_every_row_once(spark):
    rows = [(i, "text " * (i % 50), "s") for i in range(2000)] + [(None, None, "s"), (5, "again", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    found = shuffle_into_shards(table, shards=8, bucket_bytes=4000).toPandas()
    assert sorted(map(repr, found[["text", "bucket"]].values.tolist())) == sorted(repr([t, b]) for _, t, b in rows)
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
        assert abs(np.corrcoef(part["slot"], part["doc_id"].fillna(0))[0, 1]) < 0.3
    grown = table.select(shard_of("doc_id", 8, 5).alias("old"), shard_of("doc_id", 9, 5).alias("new")).toPandas()
    moved = grown[grown["old"] != grown["new"]]
    assert set(moved["new"]) == {8} and 0.05 < len(moved) / len(grown) < 0.2
    assert shuffle_into_shards(table.limit(0)).count() == 0


def test_shards_spread_a_repeated_id_and_replace_their_columns(spark):
    table = spark.createDataFrame([(7, f"text {i}", "x", -1) for i in range(1000)], "doc_id long, text string, shard string, slot int")
    found = shuffle_into_shards(table, shards=2, bucket_bytes=1000)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    assert sorted(r.slot for r in found.collect()) == list(range(1000))


def test_mixture_meets_weights_and_limit(spark):
    rows = [(i, "a b c d", "large" if i % 10 < 7 else "small" if i % 10 < 9 else None) for i in range(3000)] + [(9000, "", "none")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(table, most_passes=2.0, block_tokens=500).toPandas()
    assert set(found["doc_id"]) == set(range(3000))  # every document with words, at least once
    uses = found.groupby("doc_id").size()
    assert uses.max() == 2 and not found.duplicated(["doc_id", "pass"]).any()
    shares = found.groupby(found["source"].fillna("-"))["tokens"].sum() / found["tokens"].sum()
    weights = found.groupby(found["source"].fillna("-"))["weight"].first()
    assert (shares - weights).abs().max() < 0.01
    assert found["at"].between(0, 1, inclusive="left").all()
    assert mix(table.limit(0)).count() == 0


def test_weights_meet_an_entropy(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10)], "name string, size long")
    for target, reached in ((0.9, 0.9), (5.0, np.log(3)), (0.1, None)):  # beyond the ends, the nearer end
        weights = np.array([r.weight for r in weigh(sizes, entropy=target).orderBy("name").collect()])
        if reached is None:
            assert weights == pytest.approx([100 / 120, 10 / 120, 10 / 120])
        else:
            assert -(weights * np.log(weights)).sum() == pytest.approx(reached)
        assert weights.sum() == pytest.approx(1) and weights[1] == weights[2]


def test_tokens_are_words_between_white_space(spark):
    texts = ["\nfoo\n", "\n\n", "a\tb  c ", None, ""]
    table = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id: r.tokens for r in mix(table).collect()} == {0: 1, 1: 0, 2: 3, 3: 0, 4: 0}
