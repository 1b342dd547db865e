"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents whose labels are kept for measuring: one fold by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """text and label (0 or 1) of at most ``most`` labelled documents, picked evenly by a hash of the id.

    ``learn`` tells from doc_id which labels may be used. Rows without an id or a
    label are left out; of several labels for one id the largest counts, and of several
    texts the last in string order. The picked ids are few enough to send to every
    task, so only their texts are shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learn)
    picked = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(picked), "doc_id")
    return found.groupBy("doc_id").agg(F.max("text").alias("text"), F.first("label").alias("label")).select("text", "label")
