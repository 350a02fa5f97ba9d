"""Unpacking zipped feed extracts and parsing their CSV lines.

The archive listing has the shape of Spark's ``binaryFile`` source (path,
modificationTime, length, content). Decompression and CSV splitting need
Python, so each partition of archives is handled by ``mapInPandas``; the
parsed rows come back as a DataFrame with a status per line, which the
caller splits into the feed table and a quarantine.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burdenkit.functions.codebooks import FEED_COLUMNS
from burdenkit.session import ship_package

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_ROWS_PER_FRAME = 5_000
_INT_FIELDS = {n for n, t in FEED_COLUMNS if t in ("int", "bigint")}
# Largest magnitude each integer type holds.
_INT_LIMITS = {"int": 2**31, "bigint": 2**63}
_FIELD_TYPES = dict(FEED_COLUMNS)
_DEC_FIELDS = {n for n, t in FEED_COLUMNS if t == "double"}
_NAMES = [n for n, _ in FEED_COLUMNS]

PARSED_SCHEMA = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("source_time", T.TimestampType()),
     T.StructField("line_number", T.IntegerType()),
     T.StructField("status", T.StringType()), T.StructField("raw_line", T.StringType())]
    + [T.StructField(n, T.StringType()) for n in _NAMES])


def _check(fields: list[str]) -> str | None:
    """Why a split line is rejected, or None when it is valid."""
    if len(fields) != len(_NAMES):
        return f"expected {len(_NAMES)} fields, found {len(fields)}"
    for name, value in zip(_NAMES, fields):
        if value == "":
            continue
        if name in _INT_FIELDS:
            if not _INT.fullmatch(value):
                return f"{name} is not an integer"
            limit = _INT_LIMITS[_FIELD_TYPES[name]]
            if not -limit <= int(value) < limit:
                return f"{name} is out of range"
        if name in _DEC_FIELDS and not _DEC.fullmatch(value):
            return f"{name} is not a decimal"
    return None


def _member_lines(content: bytes):
    """The lines of an archive's first file, unpacked as they are read."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        members = [m for m in zf.namelist() if not m.endswith("/")]
        with zf.open(members[0]) as member:
            yield from io.TextIOWrapper(member, encoding="utf-8", newline="\n")


def _archive_lines(path: str, time, content: bytes):
    try:
        for _ in _member_lines(content):  # damage may show only at the end, and then no line counts
            pass
    except Exception as exc:  # damaged archive: report it and go on
        yield [path, time, None, "damaged_archive", f"{type(exc).__name__}: {exc}"] + [None] * len(_NAMES)
        return
    for number, line in enumerate(_member_lines(content), start=1):
        line = line.removesuffix("\n").removesuffix("\r")
        if number == 1 or line == "":
            continue
        fields = next(csv.reader([line]), [])
        problem = _check(fields)
        if problem is None:
            yield [path, time, number, "ok", None] + [v if v != "" else None for v in fields]
        else:
            yield [path, time, number, problem, line] + [None] * len(_NAMES)


def _parse_partition(batches):
    # a footnote may be longer than the csv module's default limit
    csv.field_size_limit(2**31 - 1)
    for pdf in batches:
        lines = itertools.chain.from_iterable(
            _archive_lines(*row) for row in zip(pdf["path"], pdf["modificationTime"], pdf["content"]))
        for rows in itertools.batched(lines, _ROWS_PER_FRAME):
            yield pd.DataFrame(list(rows), columns=PARSED_SCHEMA.fieldNames())


def parse_archives(listing: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Every line of every archive with a status: 'ok', a reason, or 'damaged_archive'.

    A listing stored as a small table sits in few partitions although each row
    carries a whole archive, so archives are first spread over tasks by path.
    """
    ship_package(listing.sparkSession)
    zips = listing.where(F.col("path").endswith(suffix)).select("path", "modificationTime", "content")
    return zips.repartition(F.col("path")).mapInPandas(_parse_partition, PARSED_SCHEMA)


def typed_feed_rows(parsed: DataFrame, origin: tuple[str, ...] = ("source_path", "line_number")) -> DataFrame:
    """Valid lines cast to the declared feed schema, with their origin."""
    types = dict(FEED_COLUMNS)
    return parsed.where(F.col("status") == "ok").select(
        *origin,
        *[F.col(n).cast(types[n]).alias(n) if types[n] != "string" else F.col(n) for n in _NAMES])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines and damaged archives with path, line number, reason and text."""
    return parsed.where(F.col("status") != "ok").select(
        "source_path", "line_number", F.col("status").alias("reason"), "raw_line")
