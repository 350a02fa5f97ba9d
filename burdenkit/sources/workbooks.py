"""Reading spreadsheet workbooks (.xlsx) as ordered cell grids.

A workbook is a zip of XML parts. Each file is decoded on an executor with
``zipfile`` and ``xml.etree`` inside ``mapInPandas``, giving one row per sheet
row: (path, row_idx, cells), where ``row_idx`` is the 0-based row position and
``cells`` the row's values as text (empty cells NULL).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import ship_package

GRID_SCHEMA = "path string, row_idx int, cells array<string>, problem string"


def _column_index(ref: str) -> int:
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(element) -> str:
    """A text with its formatted pieces joined; pronunciation hints are no part of it."""
    return "".join(t.text or "" for t in [*element.findall("{*}t"), *element.findall("{*}r/{*}t")])


def _first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the first worksheet in the workbook's own order."""
    links = {link.get("Id"): link for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet"):
        link = links[next(v for k, v in sheet.items() if k.endswith("}id"))]
        if link.get("Type").endswith("/worksheet"):
            return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
    raise ValueError("the workbook has no worksheet")


def workbook_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(row index, cells) of the first worksheet's rows that have a value, all equally long."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("{*}si")]
        sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    found: dict[int, dict[int, str]] = {}
    at = -1
    for row in sheet.findall("{*}sheetData/{*}row"):
        at = int(row.get("r")) - 1 if row.get("r") else at + 1
        column = -1
        for cell in row.findall("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            value, inline = cell.findtext("{*}v"), cell.find("{*}is")
            if inline is not None:
                value = _text(inline)
            elif value and cell.get("t") == "s":
                value = shared[int(value)]
            if value:
                found.setdefault(at, {})[column] = value
    width = max((max(cells) + 1 for cells in found.values()), default=0)
    return [(i, [cells.get(c) for c in range(width)]) for i, cells in found.items()]


def _decode(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = [(path, i, cells, None) for i, cells in workbook_rows(bytes(content))]
            except Exception as error:  # damaged workbook: report it and go on
                rows = [(path, None, None, f"{type(error).__name__}: {error}")]
            yield pd.DataFrame(rows, columns=["path", "row_idx", "cells", "problem"])


def decode_workbooks(listing: DataFrame) -> DataFrame:
    """(path, row_idx, cells, problem) of all .xlsx files of a listing with path and content.

    A file that can't be opened as a workbook gives one row with only its path and problem.
    """
    ship_package(listing.sparkSession)
    books = listing.where(F.col("path").endswith(".xlsx")).select("path", "content")
    return books.repartition("path").mapInPandas(_decode, GRID_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable workbook of a folder as (source_file, row_idx, cells)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    # names come percent-encoded; a plus sign stands for itself
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    named = files.select(file_name.alias("path"), "content")
    return decode_workbooks(named).where("problem IS NULL").select(F.col("path").alias("source_file"), "row_idx", "cells")


def index_rows(grid: DataFrame, kept: str | None = None) -> DataFrame:
    """Number each file's rows from 0 again, after keeping rows where ``kept`` holds.

    The window holds one sheet, which is small whatever the number of files.
    """
    from pyspark.sql import Window

    rows = grid.where(F.expr(kept)) if kept else grid
    w = Window.partitionBy("source_file").orderBy("row_idx")
    return rows.withColumn("row_idx", (F.row_number().over(w) - 1).cast("int"))
