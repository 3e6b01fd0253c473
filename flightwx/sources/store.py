"""Writing results: station-partitioned tables, reports whole and per sector, and reading them back.

Writes never append to an existing result: a rerun replaces what an earlier
(possibly interrupted) run left, and station tables replace only the station
partitions being written (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightwx.session import path_exists


def write_station_table(df: DataFrame, path: str, partition_col: str = "icao") -> None:
    """Write ``df`` partitioned by station, replacing only the partitions present in ``df``.

    Rows are dealt by station and month before the write: few files per station,
    and several tasks share a station with a long history.
    """
    (
        df.repartition(partition_col, F.date_trunc("month", "time"))
        .sortWithinPartitions(partition_col, "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_station_table(spark: SparkSession, path: str, columns: list[str], schema: StructType | None = None) -> DataFrame:
    """A station-partitioned table read back with the original column order.

    With ``schema`` a table without any row can be read too.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)


def replace_parts(rows: DataFrame, parts: DataFrame, path: str, keys: tuple[str, str] = ("icao", "month")) -> None:
    """Make the parts listed in ``parts`` hold exactly ``rows`` in the table at ``path``, partitioned by ``keys``.

    Other parts stay as they are, and repeating the call changes nothing. A
    listed part without rows keeps one row of NULLs, which ``read_parts``
    leaves out.
    """
    listed = parts.select(*keys).distinct().join(rows, [*keys], "left")
    order = [c for c in (*keys, "time") if c in listed.columns]
    (
        listed.repartition(*keys)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_parts(spark: SparkSession, path: str, schema: StructType, filled: str = "time", keys: tuple[str, str] = ("icao", "month")) -> DataFrame:
    """The table that ``replace_parts`` keeps at ``path``: the columns of ``schema`` and ``keys``; empty before the first call.

    ``filled`` names a column that every row has.
    """
    stored = StructType([*schema, *(StructField(k, StringType()) for k in keys if k not in schema.names)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path).filter(F.col(filled).isNotNull()).select(*stored.names)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing any earlier run) and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sector_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with one folder per sector and return it read back from storage.

    Rows are dealt by sector first. Otherwise each task would write a file for
    each sector, and the number of files would grow with the product of both.
    Spark splits a sector that is too large for one task.
    """
    df.hint("rebalance", "sector").write.mode("overwrite").partitionBy("sector").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """A CSV copy with a header line; small reports go to one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_per_sector_csv(df: DataFrame, path: str) -> None:
    """One folder per sector (``sector=<name>``), each file with a header line."""
    df.repartition("sector").write.mode("overwrite").option("header", True).partitionBy("sector").csv(path)


def rows_per_sector(spark: SparkSession, split_path: str, schema: str) -> DataFrame:
    """Row counts per sector of a per-sector CSV copy, read back from storage."""
    back = spark.read.option("header", True).schema(schema).csv(split_path)
    return back.groupBy("sector").agg(F.count(F.lit(1)).alias("row_count"))
