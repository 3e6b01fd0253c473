"""Per-station time-series helpers that never gather one station in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_time(df: DataFrame, key: str, t: str, out: str = "next_time") -> DataFrame:
    """Add, per ``key``, the next later ``t`` of the series (NULL for the last).

    The ordered window runs per (key, day), so a station with years of
    10-minute reports spreads over thousands of tasks. Each day's successor
    across midnight comes from a compact per-day table (one row per station
    and day), whose own window is bounded by the archive's number of days.
    Gaps of any length are bridged exactly.
    """
    bucketed = df.withColumn("_day", F.to_date(F.col(t)))
    in_day = bucketed.withColumn(
        "_lead", F.lead(t).over(Window.partitionBy(key, "_day").orderBy(t))
    )
    firsts = bucketed.groupBy(key, "_day").agg(F.min(t).alias("_first"))
    next_first = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_day"))
    ).select(key, "_day", "_next_first")
    return (
        in_day.join(next_first, [key, "_day"], "left")
        .withColumn(out, F.coalesce("_lead", "_next_first"))
        .drop("_day", "_lead", "_next_first")
    )
