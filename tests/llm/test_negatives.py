"""Hard negatives against a comparison of all pairs."""

import os

import numpy as np

from hedonic.llm import negatives


def plain_negatives(rows, every, positives=5, most=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows], np.float64)).astype(np.int64)
    expected = set()
    for at in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[at]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[at]]
        for p in [i for i in order if labels[i] == labels[at]][:positives]:
            hits = [i for i in order if labels[i] != labels[at] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            for rank, i in enumerate(hits[:most], 1):
                expected.add((int(ids[at]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])))
    return expected


def test_negatives_equal_all_pairs(spark, data_root, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_PER_SHARD", 700)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 30)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect() if r.label is not None]
    found = [tuple(r) for r in negatives.mine_hard_negatives(table, every=20).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, 20)


def test_scans_drop_rows_early():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (4000, 32)).astype(float)
    anchor = np.append(rng.integers(200, 300, 4), rng.integers(-2, 2, 28)).astype(float)
    seen = []

    def useful(low, high):
        seen.append(len(low))
        return high >= negatives.best(low, 5)

    rows, scores = negatives.Shard(vectors).scan(anchor, np.arange(4000), useful)
    exact = vectors @ anchor
    assert set(np.argsort(-exact)[:5]) <= set(rows) and scores.tolist() == exact[rows].tolist()
    assert seen[1] < 400


def test_odd_rows_and_ties(spark):
    """Made-up vectors: nulls, non-finite and missing parts, other lengths, repeats, equal scores."""
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 1, [1.0, 0.1]), (3, 2, [0.5, 0.0]), (4, 3, [0.5, 1.0]), (5, 2, [0.95, 0.0])]
    rows += [(6, None, [0.5, 0.0]), (7, 2, None), (8, 2, []), (9, 2, [None, 1.0]), (10, 2, [float("nan"), 1.0]), (11, 2, [0.5, 0.0, 0.0]), (None, 2, [0.5, 0.5])]
    rows += [(100, 9, [1.0, 0.0]), (200, 1, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label long, embedding array<float>, rank long")
    found = sorted(tuple(r) for r in negatives.mine_hard_negatives(table, every=100).collect())
    expected = [(0, p, rank, n, 65536, 32768) for p in (1, 2) for rank, n in ((1, 3), (2, 4))]
    assert found == expected
    assert negatives.mine_hard_negatives(table.limit(0), every=1).count() == 0
