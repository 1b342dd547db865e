"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight and a small vector; the products of the vectors of terms
that occur together add what single weights miss, such as an insult beside a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.llm.labels import held_out, labelled_sample

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
# Word beginnings are terms of their own, so that inflected forms of a word share what is learned.
STEM_LETTERS = (4, 5)

# Labelled documents that are read for the fit, at most.
FIT_DOCUMENTS = 10_000
# Every term gets weights whose share of documents differs between the classes at the 1% level (chi-square, one degree of freedom).
LEAST_SURPRISE = 6.635
# Documents whose terms are held as numbers at a time; all others take one byte a term.
FIT_BLOCK = 1_000
FACTORS = 8
REMEMBERED_WORDS = 500_000


def term_buckets(word: str) -> set[int]:
    """Hash buckets of a lower-case word and its beginnings."""
    stems = {f"{word[:n]}*" for n in STEM_LETTERS if len(word) >= n}
    return {crc32(term.encode()) % BUCKETS for term in {word} | stems}


def text_buckets(text: str) -> np.ndarray:
    return np.array(sorted(set().union(*map(term_buckets, set(WORD.findall(text.lower()))))), np.int32)


@dataclass
class FactorizationMachine:
    """Weights of the terms that tell the classes apart; all other terms count nothing."""

    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.05, shrink: float = 3e-5, positive_weight: float = 5.0):
        """Fit by Adam on all terms whose document shares differ between the classes.

        A miss costs ``positive_weight`` times as much as a false alarm, since label 1 is rare.
        """
        size = BUCKETS
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        flat = np.concatenate([*texts, np.empty(0, np.int32)])
        positive, total = labels.sum(), len(labels)
        in_all = np.bincount(flat, minlength=size).astype(np.float64)
        in_positive = np.bincount(flat[labels[rows] > 0], minlength=size)
        expected = in_all * positive / max(total, 1)
        surprise = (in_positive - expected) ** 2 / np.maximum(expected * (1 - in_all / max(total + 1, 1)), 1e-9) * (in_all >= 3)
        buckets = np.flatnonzero(surprise >= LEAST_SURPRISE)
        place = np.full(size, -1)
        place[buckets] = np.arange(len(buckets))
        x = np.zeros((total, len(buckets)), bool)
        kept = place[flat] >= 0
        x[rows[kept], place[flat[kept]]] = True
        base = float(np.log((positive + 1) / (total - positive + 1)))
        importance = np.where(labels > 0, positive_weight, 1.0) / max(total, 1)
        rng = np.random.default_rng(5)
        weights, factors, bias = np.zeros(len(buckets)), rng.normal(0, 0.01, (len(buckets), FACTORS)), np.array([base])
        values = [weights, factors, bias]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1 if total else 1):
            v = factors.astype(np.float32)
            by_row = np.column_stack([v, weights.astype(np.float32) - 0.5 * (v**2).sum(1)])
            by_term, wrong_sum = np.zeros((len(buckets), 1 + FACTORS), np.float32), 0.0
            for start in range(0, total, FIT_BLOCK):
                block = slice(start, start + FIT_BLOCK)
                here = x[block].astype(np.float32)
                found = here @ by_row
                sums, logits = found[:, :-1], bias[0] + found[:, -1] + 0.5 * (found[:, :-1] ** 2).sum(1)
                wrong = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[block]) * importance[block]).astype(np.float32)
                by_term += here.T @ np.column_stack([wrong, wrong[:, None] * sums])
                wrong_sum += float(wrong.sum())
            slopes = [by_term[:, 0] + shrink * weights, by_term[:, 1:] - v * by_term[:, :1] + shrink * factors, np.array([wrong_sum])]
            for value, slope, m, s in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return cls(buckets, weights, factors, float(bias[0]))

    def score(self, text: str) -> float:
        """How likely label 1 is for a whole text, 0 to 1."""
        if not hasattr(self, "place"):
            self.place = {int(b): i for i, b in enumerate(self.buckets)}
        known, terms = self.known, set()
        for word in set(WORD.findall(text.lower())):
            hits = known.get(word)
            if hits is None:
                hits = tuple(self.place[b] for b in term_buckets(word) if b in self.place)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[word] = hits
            terms.update(hits)
        own = sorted(terms)
        pairs = self.factors[own]
        logit = self.bias + self.weights[own].sum() + 0.5 * float((pairs.sum(0) ** 2 - (pairs**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> FactorizationMachine:
    """Fit on at most ``FIT_DOCUMENTS`` labelled documents; ``learn`` tells from doc_id which labels may be used."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_buckets(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.record_batch([found, batch["label"]], names=["terms", "label"])

    sample = labelled_sample(docs, labels, "toxic", learn, FIT_DOCUMENTS).mapInArrow(terms, "terms array<int>, label int")
    found = sample.toArrow()
    order = np.argsort([t.values.to_numpy().sum(dtype=np.int64) for t in found["terms"]], kind="stable") if len(found) else []
    texts = [found["terms"][int(i)].values.to_numpy() for i in order]
    return FactorizationMachine.fit(texts, found["label"].to_numpy()[order].astype(np.float64) if len(found) else np.empty(0))


def add_toxicity(docs: DataFrame, model: FactorizationMachine, score: str) -> DataFrame:
    """``docs`` with the column ``score``, computed from the whole text (null: empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(t or "") for t in batch["text"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, score])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) of every row.

    Labels of the held-out fold are never learned from. Null and empty texts get the
    score of a text without known terms. Without any labels all scores are 0.5.
    Repeated rows each give a row; an empty table gives none; other columns are not read.
    """
    out = held_out(F.col("doc_id"), folds, fold)
    model = fit_toxicity(docs, labels, ~out)
    scored = add_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, labels)
