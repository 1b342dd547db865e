"""A training corpus from raw documents, stage by stage.

Toxic and low-quality documents go, one document of each group of near duplicates
stays, sources are mixed to their target weights, and the result is packed into
training sequences. Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm import quality, toxicity
from hedonic.llm.labels import held_out
from hedonic.llm.mixing import mix_documents
from hedonic.llm.packing import pack_documents
from hedonic.llm.simhash import one_per_group
from hedonic.session import fresh_work_path


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, ~held_out(F.col("doc_id"), 5, 0))
    score = free_name(docs, "toxicity")
    return toxicity.add_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels, ~held_out(F.col("doc_id"), 4, 2))
    score = free_name(docs, "quality")
    return quality.add_quality(docs, model, score).where(F.col(score) >= 0.7).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints (three-word shingles) differ in two bits or fewer."""
    return one_per_group(docs, shingle=3, most_bits=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; stages are kept in a new folder of the shared work path."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
