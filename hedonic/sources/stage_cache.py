"""Saved feature stages keyed by their inputs and options.

A stage is saved under a folder whose name is a hash of the input files'
identity (path, size, modification time) and of the options that shaped it,
so a saved table is only ever served to a run with the same inputs and
options: a trial run limited to a few rows and a full run never share one.
Only committed saves (those with Spark's ``_SUCCESS`` marker) are reused.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.session import work_path


def files_signature(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the listing (path, size, modification time) of the given files or folders.

    Listing goes through the ``binaryFile`` source with only metadata columns
    selected, so file contents are never read and any Hadoop file system works.
    """
    listing = []
    for p in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p).select(
            "path", "length", F.col("modificationTime").cast("long").alias("mtime"))
        listing += sorted((r["path"], r["length"], r["mtime"]) for r in files.collect())
    return hashlib.sha256(json.dumps(listing).encode()).hexdigest()[:20]


def stage_key(signature: str, options: dict) -> str:
    payload = json.dumps({"inputs": signature, "options": options}, sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]


def is_committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(f"{path}/_SUCCESS").select("length").collect()
        return True
    except AnalysisException:
        return False


def reuse_or_build(spark: SparkSession, stage: str, inputs: list[str], options: dict,
                   build: Callable[[], DataFrame], root: str | None = None) -> tuple[DataFrame, bool]:
    """Return the saved stage for these inputs and options, building and saving it if absent.

    Returns ``(frame, reused)``. The frame is always read back from the saved
    Parquet, so its content does not depend on whether it was reused.
    """
    key = stage_key(files_signature(spark, inputs), options)
    path = f"{root or work_path(spark, 'stages')}/{stage}/{key}"
    reused = is_committed(spark, path)
    if not reused:
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), reused
