"""Reading the input tables and the raw archive lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.functions.text import file_kind, file_station, file_year

TABLE_NAMES = ("metar_raw", "taf_raw", "stations", "sectors", "vfr_rules", "ifr_rules")


class ArchiveTables:
    """The input tables of one archive folder, each read lazily from ``{folder}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Take ``df`` in place of the folder's table ``name``."""
        self._frames[name] = df

    def spread(self, name: str) -> DataFrame:
        """Archive lines of ``name`` spread over at least the session's default parallelism.

        A large archive arrives in many files and row groups and is read by
        many tasks already; then this changes nothing. A table stored as a
        few large row groups would be decoded by a few tasks, so it is first
        hash-partitioned on (file_name, line_no), an even and deterministic
        spread.
        """
        df = self.table(name)
        want = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= want:
            return df
        return df.repartition(want, "file_name", "line_no")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)


def _file_filter(stations: Iterable[str] | None, years: Iterable[int] | None, kind: str):
    """A predicate on file_name alone, so the parquet scan can skip row groups."""
    cond = F.lit(True)
    if stations is not None:
        stations = list(stations)
        if years is not None:
            names = [f"{s}_{int(y)}_{kind}.dat" for s in stations for y in years]
            return F.col("file_name").isin(names)
        cond = F.lit(False)
        for s in stations:
            cond = cond | F.col("file_name").startswith(f"{s}_")
    if years is not None:
        ycond = F.lit(False)
        for y in years:
            ycond = ycond | F.col("file_name").contains(f"_{int(y)}_")
        cond = cond & ycond
    return cond


def scan_reports(
    metar_raw: DataFrame,
    taf_raw: DataFrame,
    stations: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Raw archive lines of both kinds with station, year and file order from each file name.

    Nothing is dropped or trimmed; chosen stations and years filter on the file
    name, which reaches the parquet scan as a pushed filter.
    """
    stations = None if stations is None else list(stations)
    years = None if years is None else list(years)
    parts = []
    for raw, kind in ((metar_raw, "METAR"), (taf_raw, "TAF")):
        lines = raw.filter(_file_filter(stations, years, kind)).select(
            file_kind(F.col("file_name")).alias("kind"),
            file_station(F.col("file_name")).alias("icao"),
            file_year(F.col("file_name")).alias("year"),
            "file_name",
            F.col("line_no").cast("bigint").alias("seq"),
            "ttime",
            "content",
        )
        if stations is not None:
            lines = lines.filter(F.col("icao").isin(stations))
        if years is not None:
            lines = lines.filter(F.col("year").isin(years))
        parts.append(lines)
    return parts[0].unionByName(parts[1])
