"""File sources and sinks: CSV and JSON tables, and spreadsheet workbooks as cell tables.

Workbooks (``.xlsx``) are zip archives of XML parts. A folder of them is read
with the ``binaryFile`` source and each file is unpacked on an executor with
the standard library (``zipfile`` + ``xml.etree``) into long rows
``(workbook, sheet, row_no, col_name, cell)``: the first row of a sheet holds
the headers, data rows count from 1. The driver never opens a workbook.
"""

from __future__ import annotations

import io
import json
import os
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.session import broadcast_if_small
from hedonic.sources.tables import SCHEMAS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


# ---------------------------------------------------------------- CSV and JSON

def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, index_column: bool = False) -> DataFrame:
    """Read CSV files with a header row and quoted fields, using a declared schema.

    With ``index_column`` the files start with an unnamed position column,
    which is read and dropped.
    """
    fields = ([T.StructField("_index", T.LongType(), True)] if index_column else []) + list(schema.fields)
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
          .schema(T.StructType(fields)).csv(path))
    return df.drop("_index") if index_column else df


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read JSON lines (or whole JSON documents with ``multiline``) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet, CSV (with header) or JSON lines, replacing ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


# Stands for an unquoted empty field while reading, so that a quoted one stays an empty text.
_NO_VALUE = "\x01"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, trial_rows: int | None = None) -> DataFrame:
    """Read a folder of CSV files whose columns are found by their header, in whatever order each file has them.

    Columns that ``schema`` doesn't name, such as a nameless running number, are dropped.
    Text keeps its blanks, quotes and line breaks; null (no value) and '' (quoted) stay apart. A
    file without one of the columns, and a value that doesn't fit its type, are errors.
    ``trial_rows`` limits the rows for a trial run.
    """
    raw = spark.read.options(quote='"', escape='"', multiLine=True, nullValue=_NO_VALUE, emptyValue="", maxColumns=20_480).csv(path)
    cells = raw.select(F.col("_metadata.file_path").alias("file"), F.array(*raw.columns).alias("cells"))
    names = schema.names
    is_header = F.lit(True)
    for name in names:
        is_header = is_header & F.coalesce(F.array_contains("cells", name), F.lit(False))
    headers = cells.where(is_header).select("file", F.struct(*[F.array_position("cells", name).cast("int").alias(name) for name in names]).alias("place"))
    rows = cells.where(~is_header).join(broadcast_if_small(headers), "file", "left")
    lost = F.raise_error(F.concat(F.lit("columns missing in the header of "), F.col("file")))
    place = F.when(F.col("place").isNull(), lost).otherwise(F.col("place"))
    found = rows.select("cells", place.alias("place")).select(
        *[F.element_at("cells", F.col("place")[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])
    return found if trial_rows is None else found.limit(trial_rows)


def read_json_documents(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """``file`` (its name) and ``document``: one JSON document per file or, with ``lines``, per line."""
    text = spark.read.text(path, wholetext=not lines).where(F.trim("value") != "")
    return text.select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"), F.col("value").alias("document"))


def _leaves(value, path: str = "") -> Iterator[tuple]:
    """(path, kind, number, text) of every string, number, boolean and null inside a JSON value."""
    if isinstance(value, dict | list):
        for key, part in value.items() if isinstance(value, dict) else enumerate(value):
            yield from _leaves(part, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}")
    elif value is None:
        yield path, "null", None, None
    elif isinstance(value, bool):
        yield path, "boolean", None, str(value).lower()
    elif isinstance(value, str):
        yield path, "string", None, value
    else:
        yield path, "number", float(value), None


def json_leaves(documents: DataFrame) -> DataFrame:
    """One row per leaf of each ``document``, whatever keys it has: the other columns, path, kind, number, text.

    ``path`` is the leaf's JSON Pointer. Keys that differ only in case stay apart.
    """
    kept = [f for f in documents.schema.fields if f.name != "document"]

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *leaf) for i, text in enumerate(batch["document"].to_pylist()) for leaf in _leaves(json.loads(text))]
            at, *leaves = zip(*found) if found else [()] * 5
            own = batch.select([f.name for f in kept]).take(pa.array(at, pa.int64()))
            kinds = (pa.string(), pa.string(), pa.float64(), pa.string())
            yield pa.record_batch([*own.columns, *map(pa.array, leaves, kinds)], names=[*own.schema.names, "path", "kind", "number", "text"])

    leaf = "path string, kind string, number double, text string"
    return documents.mapInArrow(flatten, T.StructType([*kept, *T.StructType.fromDDL(leaf).fields]))


# ---------------------------------------------------------------- workbooks

def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def workbook_rows(name: str, content: bytes) -> list[tuple]:
    """Cells of every sheet of one workbook as ``(workbook, sheet, row_no, col_name, cell)``."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for sheet in book.find("m:sheets", _NS):
            target = targets[sheet.get(_REL)].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(z.read(part))
            grid: dict[int, dict[int, str]] = {}
            for row in data.iter(f"{{{_NS['m']}}}row"):
                r = int(row.get("r")) - 1
                for c in row.findall("m:c", _NS):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        if v is None:
                            continue
                        text = shared[int(v.text)] if kind == "s" else (v.text or "")
                    grid.setdefault(r, {})[_col_index(c.get("r"))] = text
            if not grid:
                continue
            first = min(grid)
            headers = grid[first]
            for r in sorted(grid):
                if r == first:
                    continue
                for ci, header in headers.items():
                    if grid[r].get(ci):
                        out.append((name, sheet.get("name"), r - first, header, grid[r][ci]))
    return out


def read_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """All ``.xlsx`` workbooks under ``path`` as a cell table: one row per data cell that isn't empty.

    ``sheets`` and ``columns`` name those to read, by default all.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                rows += workbook_rows(os.path.basename(unquote(p)), bytes(content))
            yield pd.DataFrame(rows, columns=["workbook", "sheet", "row_no", "col_name", "cell"])

    cells = files.select("path", "content").mapInPandas(unpack, SCHEMAS["workbook_cells"])
    for column, wanted in (("sheet", sheets), ("col_name", columns)):
        cells = cells if wanted is None else cells.where(F.col(column).isin(wanted))
    return cells
