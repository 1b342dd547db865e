"""Classifiers by held-out accuracy, searches against brute force."""

import os
import random

import numpy as np
import pytest
from corpus import documents, odd_documents
from pyspark.sql import functions as F

from hedonic.llm.labels import labelled_sample
from hedonic.llm.mtree import build_pages, search_pages, top_embeddings, top_k_by_tree
from hedonic.llm.onebit import nearest_by_codes, nearest_embeddings
from hedonic.llm.quality import PassageAttention, measure_passages, score_document_quality, score_quality
from hedonic.llm.toxicity import FactorizationMachine, score_document_toxicity, score_toxicity, text_buckets


@pytest.mark.parametrize("score, label, least", [(score_document_quality, "quality", 0.95), (score_document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, score, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = score(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = {v: [r.predicted == v for r in rows if r[label] == v] for v in (0, 1)}
    assert sum(map(sum, right.values())) / len(rows) >= least
    assert all(np.mean(hits) > 0.8 for hits in right.values())


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_classifiers_score_odd_rows(spark, score, label):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(4, 1), (6, 0), (7, 1), (None, 1), (5, None)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        rows = score(docs, known).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), labels).count() == 0


def test_pairs_of_terms_are_learned():
    """Made-up texts that are positive only if both words occur together."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(800):
        words = [f"w{rng.randrange(30)}" for _ in range(8)] + ["qrs"] * (i % 2) + ["xyz"] * (i // 2 % 2)
        texts.append(" ".join(words))
        labels.append(float(i % 4 == 3))
    model = FactorizationMachine.fit([text_buckets(t) for t in texts], np.array(labels))
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts, labels)]) > 0.98


def test_attention_gradients():
    rng = np.random.default_rng(0)
    passages, counts = measure_passages([b"One two two | three!! " * 60, b"", b"plain words here"])
    assert counts.tolist() == [5, 1, 1]
    model = PassageAttention()
    model.values["score"] = rng.normal(size=model.values["score"].shape)
    labels, importance = np.array([1.0, 0.0, 1.0]), np.full(3, 1 / 3)

    def loss():
        s = model.forward(passages, counts)["score"]
        return -(importance * (labels * np.log(s) + (1 - labels) * np.log(1 - s))).sum()

    for name, slope in model.slopes(passages, counts, labels, importance).items():
        value = model.values[name].reshape(-1)
        for i in rng.integers(0, len(value), 3):
            kept = value[i]
            value[i] = kept + 1e-5
            above = loss()
            value[i] = kept - 1e-5
            below = loss()
            value[i] = kept
            assert abs((above - below) / 2e-5 - slope.reshape(-1)[i]) < 1e-5


def embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)


def brute_force(ids, vectors, every, k):
    for at in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:k]
        yield int(ids[at]), ids[order].tolist(), scores[order]


def results(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_code_search_recall(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = results(nearest_embeddings(spark, folder).collect())
    hits = total = 0
    for query, ids, _ in brute_force(*embeddings(spark, folder), 20, 20):
        hits, total = hits + len({i for i, _ in found.pop(query)} & set(ids)), total + len(ids)
    assert not found and hits / total > 0.98


def test_tree_search_is_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    ids, vectors = embeddings(spark, folder)
    found = results(top_embeddings(spark, folder).collect())
    for query, best, scores in brute_force(ids, np.floor(vectors * 1024), 100, 10):
        assert found.pop(query) == list(zip(best, scores.astype(int).tolist()))
    assert not found


def test_tree_with_clusters_and_equal_vectors():
    rng = np.random.default_rng(8)
    centres = rng.integers(-900, 900, (12, 6))
    vectors = np.concatenate([centres[rng.integers(0, 12, 3000)] + rng.integers(-9, 9, (3000, 6)), np.tile(centres[0], (900, 1))])
    ids = rng.permutation(len(vectors))
    pages = {p["page"]: p | {"vectors": p["vectors"].reshape(-1, 6)} for p in build_pages(ids, vectors)}
    for at in range(0, len(ids), 97):
        scores = vectors @ vectors[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:10]
        found, found_scores = search_pages(pages, vectors[at], ids[at], 10)
        assert found.tolist() == ids[best].tolist() and found_scores.tolist() == scores[best].tolist()


def test_odd_vectors(spark):
    """Made-up vectors: nulls, empties, zeros, non-finite components, other lengths, repeats."""
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    rows += [(7, [None, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [0.5, 0.1]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 0.0) for r in rows], "vec_id long, embedding array<float>, score double")
    near = results(nearest_by_codes(vectors, every=100, k=5).collect())
    assert near == {0: [(1, 0.5), (9, 0.5)]}
    exact = results(top_k_by_tree(vectors, every=100, k=5).collect())
    assert exact == {0: [(1, 524288), (9, 524288), (4, 0)]}
    assert nearest_by_codes(vectors.limit(0), 1, 5).count() == top_k_by_tree(vectors.limit(0), 1, 5).count() == 0


def test_different_vectors_under_one_id(spark):
    """Made-up rows: an id's other vectors are found, also by a query under that id; exact repeats count once."""
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.25, 0.5]), (1, [0.75, 0.25]), (1, [0.75, 0.25])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search, scale in ((nearest_by_codes, 1), (top_k_by_tree, 1024**2)):
        found = sorted((r.rank, r.vec_id, r.score / scale) for r in search(vectors, 100, 5).collect())
        assert found == [(1, 1, 0.5), (1, 1, 0.75), (2, 1, 0.25), (2, 1, 0.25), (3, 0, 0.0), (3, 0, 0.0)]


def test_sample_has_one_text_per_labelled_id(spark):
    docs = documents(spark, [(1, f"text {i}", "s") for i in range(9)] + [(2, None, "s"), (2, "other", "s"), (3, None, "s"), (4, "no label", "s")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (3, 1)], "doc_id long, toxic int")
    found = labelled_sample(docs, labels, "toxic", F.lit(True), 10).collect()
    assert sorted(map(tuple, found)) == [("", 1), ("other", 0), ("text 8", 1)]


def test_every_telling_term_gets_weights():
    rng = np.random.default_rng(3)
    clean, toxic = np.arange(5_000), np.arange(10_000, 12_000)
    texts = [np.sort(rng.choice(clean, 80, replace=False)).astype(np.int32) for _ in range(900)]
    texts += [np.sort(rng.choice(toxic, 100, replace=False)).astype(np.int32) for _ in range(100)]
    labels = np.repeat([0.0, 1.0], [900, 100])
    model = FactorizationMachine.fit(texts, labels, steps=60)
    often = [t for t, n in zip(*np.unique(np.concatenate(texts[900:]), return_counts=True)) if n >= 3]
    weights = dict(zip(model.buckets.tolist(), model.weights))
    assert len(often) > 1_500 and all(weights[t] > 0 for t in often)
