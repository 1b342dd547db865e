"""Quality scores by attention over a document's passages.

Only whole documents have labels. Each passage is encoded, gated attention weighs the
passages, and the weighted sum is scored; the labels teach encoder, attention and score
at once, so one spoiled passage in a long document can count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.llm.labels import held_out, labelled_sample

PASSAGE_WORDS = 64
SLICE_BYTES = 1_000_000  # text that is measured at once; a longer text is a slice of its own

# Bounds and sizes of the fit.
FIT_DOCUMENTS = 6_000
ENCODED, ATTENTION = 16, 8

# Classes of bytes: white space, small and capital letters, digits, each other ASCII character, all else.
CLASS = np.full(256, 4)
CLASS[[9, 10, 11, 12, 13, 32]] = 0
CLASS[97:123], CLASS[65:91], CLASS[48:58] = 1, 2, 3
MARKS = [b for b in range(33, 127) if CLASS[b] == 4]
CLASS[MARKS] = np.arange(5, 5 + len(MARKS))
CLASSES = 5 + len(MARKS)
FEATURES = CLASSES + 4


def measure_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of ``PASSAGE_WORDS`` words, and how many passages each text has (at least one)."""
    joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kinds = CLASS[joined]
    inside = np.concatenate([[False], kinds > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_of = np.searchsorted(text_starts, starts, "right") - 1
    words = np.bincount(text_of, minlength=len(texts))[: len(texts)]
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    first_passage = np.cumsum(counts) - counts
    in_text = np.arange(len(starts)) - (np.cumsum(words) - words)[text_of]
    passage = first_passage[text_of] + in_text // PASSAGE_WORDS
    n = int(counts.sum())
    features = np.zeros((n, FEATURES), np.float32)
    if len(starts):
        lengths = ends - starts
        of_byte = np.repeat(passage, lengths)
        letters = joined[kinds > 0]
        shares = np.bincount(of_byte * CLASSES + CLASS[letters], minlength=n * CLASSES).reshape(n, CLASSES)
        size = np.maximum(1, np.bincount(passage, minlength=n))
        features[:, :CLASSES] = np.sqrt(shares / np.maximum(1, shares.sum(1, keepdims=True)))
        at = np.cumsum(lengths) - lengths
        place = (np.arange(len(letters)) - np.repeat(at, lengths)).astype(np.uint64)
        mixed = (letters.astype(np.uint64) + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD1B54A32D192ED03))
        mixed ^= mixed >> np.uint64(29)
        word = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), at)
        same = (word[1:] == word[:-1]) & (passage[1:] == passage[:-1])
        order = np.lexsort((word, passage))
        again = (word[order][1:] == word[order][:-1]) & (passage[order][1:] == passage[order][:-1])
        features[:, CLASSES] = np.bincount(passage[1:][same], minlength=n) / size
        features[:, CLASSES + 1] = np.bincount(passage[order][1:][again], minlength=n) / size
        features[:, CLASSES + 2] = np.bincount(passage, lengths, minlength=n) / size / 10
        features[:, CLASSES + 3] = np.log1p(size) / 4
    return features, counts


def measure_texts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``measure_passages`` over slices of the texts, in order."""
    held, size = [], 0
    for text in texts:
        held.append(text.encode())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield measure_passages(held)
            held, size = [], 0
    if held:
        yield measure_passages(held)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Encoder, gated attention and score; each text is a run of passages."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.centre, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.values = {
            "encode": normal(FEATURES, ENCODED), "encode_bias": np.zeros(ENCODED),
            "tanh": normal(ENCODED, ATTENTION), "gate": normal(ENCODED, ATTENTION), "attend": normal(ATTENTION),
            "score": np.zeros(ENCODED), "score_bias": np.zeros(1),
        }

    def forward(self, passages: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.values, np.cumsum(counts) - counts
        x = np.clip((passages - self.centre) / self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        t, g = np.tanh(h @ p["tanh"]), sigmoid(h @ p["gate"])
        raw = (t * g) @ p["attend"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        weight /= np.repeat(np.add.reduceat(weight, starts), counts)
        z = np.add.reduceat(h * weight[:, None], starts)
        return {"x": x, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": sigmoid(z @ p["score"] + p["score_bias"])}

    def slopes(self, passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss."""
        p, f, starts = self.values, self.forward(passages, counts), np.cumsum(counts) - counts
        wrong = (f["score"] - labels) * importance
        to_z = np.repeat(wrong, counts)[:, None] * p["score"]
        gain = (to_z * f["h"]).sum(1)
        to_raw = f["weight"] * (gain - np.repeat(np.add.reduceat(f["weight"] * gain, starts), counts))
        to_t = to_raw[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2)
        to_g = to_raw[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
        to_h = to_z * f["weight"][:, None] + to_t @ p["tanh"].T + to_g @ p["gate"].T
        to_x = to_h * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ to_x, "encode_bias": to_x.sum(0), "tanh": f["h"].T @ to_t, "gate": f["h"].T @ to_g,
            "attend": (f["t"] * f["g"]).T @ to_raw, "score": f["z"].T @ wrong, "score_bias": wrong.sum(keepdims=True),
        }

    def fit(self, passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02, shrink: float = 1e-4):
        """Adam over all given texts; both labels weigh the same."""
        if not len(labels):
            return self
        self.centre, self.scale = passages.mean(0), passages.std(0) + 0.01
        share = np.clip(labels.mean(), 1 / (len(labels) + 1), 1 - 1 / (len(labels) + 1))
        importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        first, second = ({k: np.zeros_like(v) for k, v in self.values.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for name, slope in self.slopes(passages, counts, labels, importance).items():
                value, m, s = self.values[name], first[name], second[name]
                slope = slope + shrink * value
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, texts: list[str]) -> np.ndarray:
        """How likely label 1 is for each whole text, 0 to 1."""
        return np.concatenate([np.empty(0), *(self.forward(*part)["score"] for part in measure_texts(texts))])


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> PassageAttention:
    """Fit on at most ``FIT_DOCUMENTS`` labelled documents; ``learn`` tells from doc_id which labels may be used."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(f.tobytes(), c) for t in batch["text"].to_pylist() for f, (c,) in [measure_passages([t.encode()])]]
            columns = [pa.array([f for f, _ in rows], pa.binary()), pa.array([c for _, c in rows], pa.int32()), batch["label"]]
            yield pa.record_batch(columns, names=["passages", "n_passages", "label"])

    sample = labelled_sample(docs, labels, "quality", learn, FIT_DOCUMENTS)
    found = sample.mapInArrow(measured, "passages binary, n_passages int, label int").toPandas().sort_values(["n_passages", "passages"])
    passages = np.frombuffer(b"".join(found["passages"]), np.float32).reshape(-1, FEATURES)
    return PassageAttention().fit(passages, found["n_passages"].to_numpy(), found["label"].to_numpy(np.float64))


def add_quality(docs: DataFrame, model: PassageAttention, score: str) -> DataFrame:
    """``docs`` with the column ``score``, computed from the whole text (null: empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score([t or "" for t in batch["text"].to_pylist()])
            yield pa.record_batch([*batch.columns, pa.array(found)], names=[*batch.schema.names, score])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) of every row.

    Labels of the held-out fold are never learned from. Null and empty texts are
    scored as one passage without words. Without any labels all scores are 0.5.
    Repeated rows each give a row; an empty table gives none; other columns are not read.
    """
    out = held_out(F.col("doc_id"), folds, fold)
    model = fit_quality(docs, labels, ~out)
    scored = add_quality(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, labels)
