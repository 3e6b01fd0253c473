"""Structured Streaming ingest of archive lines as they arrive, into a table that later lines correct.

Each micro-batch is decoded once. Its lines join a log, partitioned by station
and month, and only those months of the current table are written anew whose
rows it changes. Everything is written under the batch's id or as an overwrite,
so a query stopped at any point and restarted from its checkpoint neither loses
nor repeats a line, and repairs a half-written month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightwx.functions.text import file_station
from flightwx.operators import daylight, decode, forecast
from flightwx.operators.weather import FORECAST_VALUES
from flightwx.plans.stages import OBSERVATION_TABLE_COLUMNS
from flightwx.session import is_file, path_exists, stored_once
from flightwx.sources.store import read_parts, replace_parts

RAW_SCHEMA = "file_name string, line_no bigint, ttime string, content string"
ORDER = "year int, seq bigint, file_name string"  # a line's place in file order
OBSERVATION_LOG = f"icao string, time timestamp_ntz, temp int, vis int, rvr int, ceil int, base int, metar_msg string, {ORDER}"
OBSERVATION_TABLE = "icao string, time timestamp_ntz, temp int, vis int, rvr int, ceil int, base int, time_of_day int, metar_msg string"
FORECAST_TABLE = f"icao string, time timestamp_ntz, {', '.join(f'{c} int' for c in FORECAST_VALUES)}, taf_msg string"
FORECAST_LOG = f"icao string, time timestamp_ntz, content string, {ORDER}"


def _month(time: Column | str) -> Column:
    return F.date_format(time, "yyyy-MM")


def raw_line_stream(
    spark: SparkSession, source: str, pattern: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw archive lines from Parquet files named like ``pattern`` arriving in the folder ``source``.

    ``source`` may also be one file. Files are taken oldest first, so lines
    arrive in the order their files were written.
    """
    if is_file(spark, source):
        source, pattern = source.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _log(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Every decoded line with the ``batch`` that brought it and its ``month``."""
    own = StructType.fromDDL(f"{schema}, batch bigint, month string")
    return spark.read.schema(own).parquet(f"{out}/decoded") if path_exists(spark, f"{out}/decoded") else spark.createDataFrame([], own)


def _append(lines: DataFrame, batch_id: int, out: str) -> None:
    """Add the batch's decoded lines to the log; a replayed batch replaces its own."""
    dealt = lines.filter("icao IS NOT NULL").withColumn("month", _month("time")).repartition("icao", "month")
    dealt.write.mode("overwrite").partitionBy("icao", "month").parquet(f"{out}/decoded/batch={batch_id}")


def _store_rejects(batch: DataFrame, batch_id: int, out: str) -> None:
    reasons = decode.decode_rejects(batch).select("kind", "file_name", "seq", "ttime", "content", "reason")
    reasons.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")


def update_observations(batch: DataFrame, batch_id: int, out: str, calendar: DataFrame, stations: int) -> DataFrame:
    """Bring the observation table in ``out`` up to date with the lines of ``batch``; return the changed (icao, month)."""
    spark = batch.sparkSession
    _store_rejects(batch, batch_id, out)
    _append(decode.decode_observations(batch).select(*StructType.fromDDL(OBSERVATION_LOG).names), batch_id, out)
    log = _log(spark, out, OBSERVATION_LOG)
    months = log.filter(F.col("batch") == batch_id).select("icao", "month").distinct()
    lines = log.join(months, ["icao", "month"], "left_semi")
    latest = decode.latest_in_file_order(lines, ["icao", "time"], decode.OBSERVATION_COLUMNS[2:])
    rows = daylight.with_time_of_day(latest, calendar, station_count=stations).select(*OBSERVATION_TABLE_COLUMNS)
    replace_parts(rows.withColumn("month", _month("time")), months, f"{out}/table")
    return months


def months_held(lines: DataFrame) -> DataFrame:
    """Each line of ``carried_forecasts`` once for every month that it has ticks in."""
    last = F.timestamp_add("MINUTE", F.col("n") * forecast.GRID_STEP_MINUTES, F.col("time"))
    return lines.withColumn("month", F.explode(F.array_distinct(F.array(_month("time"), _month(last)))))


def forecast_months_changed(now: DataFrame, before: DataFrame) -> DataFrame:
    """The (icao, month) in which ``carried_forecasts`` hold for any tick otherwise than before."""
    changed = now.exceptAll(before).union(before.exceptAll(now))
    return months_held(changed).select("icao", "month").distinct()


def update_forecasts(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Bring the forecast table in ``out`` up to date with the lines of ``batch``; return the changed (icao, month).

    Only months in which any tick has another forecast than before are written.

    A line changes more than its own ticks: the forecast before it ends sooner,
    or goes on longer if it was the station's last. So the issues and how long
    each holds are compared before and after; only then is anything decoded.
    """
    spark = batch.sparkSession
    _store_rejects(batch, batch_id, out)
    lines = decode.readable_lines(batch).withColumn("icao", file_station(F.col("file_name")))
    _append(lines.select(*StructType.fromDDL(FORECAST_LOG).names), batch_id, out)
    log = _log(spark, out, FORECAST_LOG)
    log = log.join(log.filter(F.col("batch") == batch_id).select("icao").distinct(), "icao", "left_semi")

    def held(known: DataFrame) -> DataFrame:
        return forecast.carried_forecasts(decode.latest_in_file_order(known, ["icao", "time"], ["content"]))

    now, before = held(log), held(log.filter(F.col("batch") < batch_id))
    months = stored_once(spark, f"{out}/months/batch={batch_id}", lambda: forecast_months_changed(now, before))
    affected = months_held(now).join(months, ["icao", "month"], "left_semi").drop("month").distinct()
    ticks = forecast.worst_case_of_carried(forecast.with_resolved_groups(affected)).withColumn("month", _month("time"))
    replace_parts(ticks.join(months, ["icao", "month"], "left_semi"), months, f"{out}/table")
    return months


def observation_table(spark: SparkSession, out: str) -> DataFrame:
    """The current observation table in ``out``, with the ``month`` that its files are kept by."""
    return read_parts(spark, f"{out}/table", StructType.fromDDL(OBSERVATION_TABLE))


def forecast_table(spark: SparkSession, out: str) -> DataFrame:
    """The current 10-minute forecast table in ``out``, with the ``month`` that its files are kept by."""
    return read_parts(spark, f"{out}/table", StructType.fromDDL(FORECAST_TABLE))


def _run(stream: DataFrame, out: str, update: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_observation_stream(
    spark: SparkSession,
    source: str,
    stations: DataFrame,
    out: str,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest observation lines arriving in ``source`` into ``out`` and return the current table.

    Stopping and rerunning with the same ``out`` resumes from the checkpoint.
    """
    calendar = stored_once(spark, f"{out}/calendar", lambda: daylight.twilight_calendar(stations))
    n = stations.count()
    _run(raw_line_stream(spark, source, pattern, max_files_per_trigger), out, lambda b, i: update_observations(b, i, out, calendar, n))
    return observation_table(spark, out).drop("month")


def ingest_forecast_stream(
    spark: SparkSession, source: str, out: str, pattern: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest forecast lines arriving in ``source`` into ``out`` and return the current 10-minute forecast table."""
    _run(raw_line_stream(spark, source, pattern, max_files_per_trigger), out, lambda b, i: update_forecasts(b, i, out))
    return forecast_table(spark, out).drop("month")
