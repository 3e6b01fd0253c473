"""Day, sunset and night.

twilight_calendar lists every minute of 2018 at which the sun crosses -6
degrees at each station. time_of_day tags observations from that calendar
with an interval join; time_of_day_solar tags them from the sun's altitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.solar import J2000_TO_2018, TWILIGHT_ALTITUDE, altitude_deg, days_since_j2000, is_light
from flightwx.session import BROADCAST_MAX_ROWS, broadcast_if_small

DAY, SUNSET, NIGHT = 0, 1, 2

CALENDAR_YEAR = 2018
MINUTES_PER_DAY = 1440
# The calendar scans the year in steps of an hour, and again in ever finer ones
# each step in which the sun is fast enough to reach the twilight altitude.
STEPS_MINUTES = (60, 15, 5, 1)
DEGREES_PER_MINUTE = 0.26  # a little more than the sun's altitude can change
CALENDAR_DAYS = 365


def _n_at_minute(minute):
    """Days since J2000.0 at ``minute`` minutes after 2018-01-01 00:00 UTC."""
    return F.lit(J2000_TO_2018) + minute.cast("double") / F.lit(float(MINUTES_PER_DAY))


def twilight_calendar(stations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Minutes of 2018 at which light (altitude >= -6 degrees) begins (twil 1) or ends (twil 0).

    Each station-day is its own row before the scan, so the work spreads
    evenly over tasks; no cross join is needed.
    """
    days = stations.select(
        "icao", "lat", "lon", F.explode(F.sequence(F.lit(0), F.lit(CALENDAR_DAYS - 1))).alias("day")
    )
    n_parts = partitions or stations.sparkSession.sparkContext.defaultParallelism
    days = days.repartition(n_parts, "icao", "day")
    lat, lon = F.col("lat"), F.col("lon")
    found, length = days.select("icao", "lat", "lon", (F.col("day") * MINUTES_PER_DAY).alias("m0")), MINUTES_PER_DAY
    for step in STEPS_MINUTES:
        parts = F.explode(F.sequence(F.lit(0), F.lit(length - step), F.lit(step)))
        found = found.withColumn("_part", parts).select("icao", "lat", "lon", (F.col("m0") + F.col("_part")).alias("m0"))
        if step > 1:
            # One function over both ends: written out for every step, the generated method is too long for the JVM to compile.
            ends = F.array(_n_at_minute(F.col("m0")), _n_at_minute(F.col("m0") + step))
            away = F.aggregate(ends, F.lit(0.0), lambda total, n: total + F.abs(altitude_deg(n, lat, lon) - TWILIGHT_ALTITUDE))
            found = found.filter(away <= DEGREES_PER_MINUTE * step)
        length = step
    fine = found.select("icao", "lat", "lon", (F.col("m0") + 1).alias("minute"))
    light_now = is_light(_n_at_minute(F.col("minute")), lat, lon)
    light_before = is_light(_n_at_minute(F.col("minute") - 1), lat, lon)
    start = F.lit(f"{CALENDAR_YEAR}-01-01 00:00:00").cast("timestamp_ntz")
    return fine.filter(light_now != light_before).select(
        "icao",
        F.timestamp_add("MINUTE", F.col("minute"), start).alias("time"),
        light_now.cast("int").alias("twil"),
    )


def calendar_intervals(calendar: DataFrame) -> DataFrame:
    """Intervals between consecutive transitions, wrapped round the year, split by calendar day.

    One row per station, day of 2018 and interval touching it: a few rows per
    station-day, bounded by the number of stations, whatever the archive size.
    """
    shifted = calendar.select("icao", "time", "twil", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_y"))
    events = shifted.select("icao", F.timestamp_add("YEAR", F.col("_y"), F.col("time")).alias("time"), "twil")
    year_start = F.lit(f"{CALENDAR_YEAR}-01-01").cast("date")
    year_end = F.lit(f"{CALENDAR_YEAR}-12-31").cast("date")
    spans = events.withColumn("next", F.lead("time").over(Window.partitionBy("icao").orderBy("time"))).filter(
        F.col("next").isNotNull()
        & (F.col("next") > year_start.cast("timestamp_ntz"))
        & (F.col("time") < F.date_add(year_end, 1).cast("timestamp_ntz"))
    )
    first_day = F.greatest(F.col("time").cast("date"), year_start)
    last_day = F.least(F.col("next").cast("date"), year_end)
    return spans.select(
        "icao",
        F.explode(F.sequence(first_day, last_day)).alias("day"),
        F.col("time").alias("prev_time"),
        F.col("twil").alias("prev_twil"),
        "next",
    )


def calendar_moment(time):
    """The time moved to 2018, with 29 February read as 1 March."""
    leap = (F.month(time) == 2) & (F.dayofmonth(time) == 29)
    day = F.date_add(F.add_months(time, (F.lit(CALENDAR_YEAR) - F.year(time)) * 12), leap.cast("int"))
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


# The sun crosses a fixed altitude at most twice a day, so at most three
# transition intervals touch any calendar day of a station.
INTERVALS_PER_STATION_DAY = 3


def with_time_of_day(obs: DataFrame, calendar: DataFrame, station_count: int | None = None) -> DataFrame:
    """Add ``time_of_day`` from the twilight calendar: 2 night, 1 sunset, 0 day, NULL without a calendar.

    An interval (as-of) join: each observation meets only the few intervals of
    its station and calendar day, so no per-station sort of the archive. The
    interval table is one year per station whatever the archive's size; with
    ``station_count`` its size is bounded without computing it, and it is
    broadcast when that bound is small enough.
    """
    intervals = calendar_intervals(calendar)
    if station_count is None:
        intervals = broadcast_if_small(intervals)
    elif station_count * (CALENDAR_DAYS + 1) * INTERVALS_PER_STATION_DAY <= BROADCAST_MAX_ROWS:
        intervals = F.broadcast(intervals)
    keyed = obs.withColumn("_m", calendar_moment(F.col("time"))).withColumn("_day", F.col("_m").cast("date"))
    joined = keyed.join(
        intervals.withColumnRenamed("icao", "_cal_icao").withColumnRenamed("day", "_cal_day"),
        (F.col("icao") == F.col("_cal_icao"))
        & (F.col("_day") == F.col("_cal_day"))
        & (F.col("prev_time") <= F.col("_m"))
        & (F.col("_m") < F.col("next")),
        "left",
    )
    m = F.col("_m")
    tod = (
        F.when(F.col("prev_time").isNull(), F.lit(None).cast("int"))
        .when((F.col("prev_twil") == 0) | (F.col("prev_time") == m), NIGHT)
        .when(F.timestamp_add("MINUTE", F.lit(30), m) >= F.col("next"), NIGHT)
        .when(F.timestamp_add("MINUTE", F.lit(60), m) >= F.col("next"), SUNSET)
        .otherwise(DAY)
    )
    return joined.withColumn("time_of_day", tod).drop(
        "_m", "_day", "_cal_icao", "_cal_day", "prev_time", "prev_twil", "next"
    )


def with_solar_time_of_day(
    df: DataFrame, stations: DataFrame, icao_col: str = "icao", time_col: str = "time", out: str = "time_of_day"
) -> DataFrame:
    """Add ``out`` from the sun's altitude now and 30 and 60 minutes later; NULL without a position."""
    pos = broadcast_if_small(
        stations.select(F.col("icao").alias("_pos_icao"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    )
    joined = df.join(pos, F.col(icao_col) == F.col("_pos_icao"), "left")
    n = days_since_j2000(F.col(time_col))
    lat, lon = F.col("_lat"), F.col("_lon")
    # One function over three moments: written out three times, the generated method is too long for the JVM to compile.
    moments = F.array(n, n + F.lit(30.0 / MINUTES_PER_DAY), n + F.lit(60.0 / MINUTES_PER_DAY))
    joined = joined.withColumn("_light", F.transform(moments, lambda m: is_light(m, lat, lon)))
    now, in30, in60 = (F.get("_light", F.lit(k)) for k in range(3))
    tod = (
        F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("int"))
        .when(~now, NIGHT)
        .when(in60, DAY)
        .when(in30, SUNSET)
        .otherwise(NIGHT)
    )
    return joined.withColumn(out, tod).drop("_pos_icao", "_lat", "_lon", "_light")
