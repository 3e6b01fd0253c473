"""Reading, storing and numbering tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.session import run_folder

CHUNK_ROWS = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, so a lost executor costs no recomputation."""
    path = f"{run_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, group: list[str], spread: list[Column], name: str) -> DataFrame:
    """``df`` with column ``name``: numbers from 0 without gaps within each ``group``.

    ``df`` must give the same rows each time it is read. A group is numbered in
    chunks of about ``CHUNK_ROWS`` rows, dealt by a hash of ``spread``, and only
    the chunks' sizes are summed up, so a very large group needs no large task.
    """
    chunks = max(1, df.count() // CHUNK_ROWS)
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*spread), F.lit(chunks)))
    keys = [*group, "_chunk"]
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        sizes = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    else:
        raise ValueError("name at least one group column")
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*spread)) - 1
    return dealt.withColumn("_in", within).join(sizes, keys).withColumn(name, F.col("_before") + F.col("_in")).drop("_chunk", "_in", "_before")


def broadcast_ids(ids: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``ids`` (a column or two of numbers), to be broadcast if there are at most ``limit`` rows, else joined by shuffle."""
    return F.broadcast(ids) if ids.limit(limit + 1).count() <= limit else ids


def join_by_class(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``classes``, whose column ``n`` tells how many rows have each ``key``.

    Keys of very many rows are broadcast, so no task gets them all; there are
    at most 100,000 such keys. Both tables must give the same rows each time
    they are read, and every row must have a class.
    """
    total = classes.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > max(10_000, total // 100_000)
    hot = F.broadcast(classes.where(often).drop("n"))
    rare = rows.join(hot.select(key), key, "left_anti").join(classes.where(~often).drop("n"), key)
    return rows.join(hot, key).unionByName(rare)
