"""Reading the archive's own text files: one ``STATION_YEAR_KIND.dat`` per station, year and kind of report.

Fields are parted by ``;``. One that holds a ``;``, a double quote or a line
break stands in double quotes, with inner quotes doubled. The first record
names the columns, in any order.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightwx.sources.archive import scan_reports

LINES = "file_name string, line_no bigint, ttime string, content string"
FIELDS = ("ttime", "content")
_RECORDS = 50_000  # handed to Spark at a time


def _choice(names: Iterable[str] | None) -> str:
    """A file-name pattern for one of ``names``, or any name."""
    if names is None:
        return "*"
    return "{" + ",".join("".join(c if c.isalnum() else "?" for c in str(n)) for n in names) + "}"


def _parsed(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in files:
        for path, content in zip(batch.column("path"), batch.column("content")):
            name = path.as_py().rsplit("/", 1)[-1]
            records = csv.reader(io.StringIO(content.as_py().decode("utf-8-sig"), newline=""), delimiter=";")
            header = next(records, None)
            if header is None:
                continue
            missing = set(FIELDS).difference(header)
            if missing:
                raise ValueError(f"{name} has no column {', '.join(sorted(missing))}")
            places = [header.index(f) for f in FIELDS]
            rows: list[list[str | None]] = []
            first = 1
            for record in records:
                if record:  # a blank line is no record
                    rows.append([(record[p] or None) if p < len(record) else None for p in places])
                if len(rows) == _RECORDS:
                    yield _lines(name, first, rows)
                    first, rows = first + len(rows), []
            yield _lines(name, first, rows)


def _lines(name: str, first: int, rows: list[list[str | None]]) -> pa.RecordBatch:
    values = [pa.array([r[k] for r in rows], pa.string()) for k in range(len(FIELDS))]
    numbers = pa.array(range(first, first + len(rows)), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), numbers, *values], ["file_name", "line_no", *FIELDS])


def read_dat(
    spark: SparkSession, source: str, kind: str, stations: Iterable[str] | None = None, years: Iterable[int] | None = None
) -> DataFrame:
    """Archive lines of one ``kind`` (METAR or TAF) from the ``.dat`` files in ``source`` and its subfolders.

    Only files of the chosen stations and years are opened; absent ones are no
    error. ``line_no`` counts a file's records from 1. Text stays as it is, but
    an empty field is NULL. A file is read by one task, since a quoted line
    break may stand anywhere in it; a station's year is a few megabytes.
    """
    stations = None if stations is None else list(stations)
    years = None if years is None else [int(y) for y in years]
    if stations == [] or years == []:
        return spark.createDataFrame([], LINES)
    pattern = f"{_choice(stations)}_{_choice(years)}_{kind}.dat"
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(source)
    return files.select("path", "content").mapInArrow(_parsed, LINES)


def import_archive(
    spark: SparkSession,
    source: str,
    archive: str,
    stations: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Store the ``.dat`` files in ``source`` as the raw tables of the folder ``archive``; return their lines.

    Every job that takes an archive folder can start from the stored tables. A
    repeated import replaces them.
    """
    stations = None if stations is None else list(stations)
    years = None if years is None else list(years)
    tables = []
    for kind, name in (("METAR", "metar_raw"), ("TAF", "taf_raw")):
        read_dat(spark, source, kind, stations, years).write.mode("overwrite").parquet(f"{archive}/{name}.parquet")
        tables.append(spark.read.schema(LINES).parquet(f"{archive}/{name}.parquet"))
    return scan_reports(*tables)
