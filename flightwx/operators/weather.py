"""The weather table: observations beside the forecast for the same station and tick.

Observations are reduced to one row per (station, time), tagged day, sunset or
night, and left-joined to the worst-case forecast row of the same station and
exact time. Everything downstream (sector decisions, alternates, criteria)
reads this one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.operators.forecast import HORIZONS
from flightwx.operators.series import with_next_time

GRID_STEP_MINUTES = 10

FORECAST_VALUES = [f"taf{h}h_{m}" for h in HORIZONS for m in ("vis", "ceil", "base")]

WEATHER_COLUMNS = [
    "icao",
    "time",
    "temp",
    "metar_vis",
    "metar_rvr",
    "metar_ceil",
    "metar_base",
    *FORECAST_VALUES,
    "time_of_day",
    "metar_msg",
    "taf_msg",
]

# Visual minima: (visibility m, ceiling ft) per tier.
VFR_TIERS = {"vfr_3000": (3000, 300), "vfr_2000": (2000, 400), "vfr_500": (500, 500)}
NIGHT_MIN_VIS, NIGHT_MIN_CEIL = 3000, 1200
FLAG_NAMES = ("vfr_3000", "vfr_2000", "vfr_500", "vfr_night", "vfr_night_few_cloud")


def observed_weather(observations: DataFrame) -> DataFrame:
    """Observations under the weather table's names, without forecasts."""
    return observations.select(
        "icao",
        "time",
        "temp",
        F.col("vis").alias("metar_vis"),
        F.col("rvr").alias("metar_rvr"),
        F.col("ceil").alias("metar_ceil"),
        F.col("base").alias("metar_base"),
        "time_of_day",
        "metar_msg",
    )


def weather_join(observations: DataFrame, worst_case: DataFrame, hourly: bool = False) -> DataFrame:
    """Each observation (with time_of_day) beside the worst-case forecast of the same station and time.

    ``worst_case`` has a row per 10-minute tick, or per span of ticks from
    ``time`` to ``until`` within one day. Both sides are dealt by station and
    day, so that a forecast's text, the same for hours, is sent next to itself
    and packs well, and no station's history is in one task. ``hourly`` deals them
    by hour too, for spans within one hour: quicker where the texts are dropped,
    as each observation is held against the one or two spans of its hour.
    """
    obs = observed_weather(observations).withColumn("_day", F.to_date("time"))
    until = F.col("until" if "until" in worst_case.columns else "time")
    taf = worst_case.select(
        F.col("icao").alias("_icao"),
        F.to_date("time").alias("_taf_day"),
        F.col("time").alias("_from"),
        until.alias("_until"),
        *FORECAST_VALUES,
        "taf_msg",
    )
    on_tick = F.timestamp_diff("SECOND", F.col("_from"), F.col("time")) % (GRID_STEP_MINUTES * 60) == 0
    same = (F.col("icao") == F.col("_icao")) & (F.col("_day") == F.col("_taf_day"))
    if hourly:
        same = same & (F.hour("time") == F.hour("_from"))
    return obs.join(taf, same & F.col("time").between(F.col("_from"), F.col("_until")) & on_tick, "left").select(*WEATHER_COLUMNS)


def vfr_tests(vis: Column, ceil: Column, base: Column) -> dict[str, Column]:
    """The five visual-flight station tests, with SQL three-valued logic for missing values."""
    tests = {name: (vis >= v) & (ceil >= c) for name, (v, c) in VFR_TIERS.items()}
    night = (vis >= NIGHT_MIN_VIS) & (ceil >= NIGHT_MIN_CEIL)
    tests["vfr_night"] = night
    tests["vfr_night_few_cloud"] = night & (base < NIGHT_MIN_CEIL)
    return tests


def station_vfr_flags(weather: DataFrame, keep_measures: bool = False) -> DataFrame:
    """Visual minima per station and time, for the observation and for the 0-hour forecast.

    Rows without observed vis, ceiling or base are dropped; forecast flags may
    be NULL, and a table without forecasts gives none. ``keep_measures`` also keeps the observed vis, ceiling, base and
    message, for decisions and audits that need the evidence.
    """
    extra = ["metar_vis", "metar_ceil", "metar_base", "metar_msg"] if keep_measures else []
    complete = weather.dropna(subset=["metar_vis", "metar_ceil", "metar_base"])
    obs = vfr_tests(F.col("metar_vis"), F.col("metar_ceil"), F.col("metar_base"))
    taf = vfr_tests(F.col("taf0h_vis"), F.col("taf0h_ceil"), F.col("taf0h_base")) if "taf0h_vis" in weather.columns else {}
    return complete.select(
        "icao",
        "time",
        *[obs[n].alias(n) for n in FLAG_NAMES],
        *[test.alias(f"taf_{n}") for n, test in taf.items()],
        "time_of_day",
        *extra,
    )


def _ceil_to_grid(t: Column) -> Column:
    """``t`` rounded up to a multiple of 10 minutes of clock time."""
    step = GRID_STEP_MINUTES * 60
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, t)
    floor = F.timestamp_add("SECOND", secs - F.pmod(secs, F.lit(step)), epoch)
    return F.when(floor == t, t).otherwise(F.timestamp_add("MINUTE", F.lit(GRID_STEP_MINUTES), floor))


def resample_asof(observations: DataFrame) -> DataFrame:
    """Each station's observations on a 10-minute clock grid, each tick taking the latest report at or before it.

    Every observation covers the ticks from its time (rounded up) to just
    before the next observation; the last one covers ticks up to its own time.
    Gaps of any length are filled. The successor is found per station and day,
    so no task holds a whole station's history.
    """
    chained = with_next_time(observations.select("icao", "time", "vis", "ceil", "base", "metar_msg"), "icao", "time", "_next")
    start = _ceil_to_grid(F.col("time"))
    last_tick = F.coalesce(F.timestamp_add("SECOND", F.lit(-1), F.col("_next")), F.col("time"))
    n = F.floor(F.timestamp_diff("SECOND", start, last_tick) / F.lit(GRID_STEP_MINUTES * 60)).cast("int")
    spans = chained.withColumn("_start", start).withColumn("_n", n).filter(F.col("_n") >= 0)
    return spans.select(
        "icao",
        F.explode(F.sequence(F.lit(0), F.col("_n"))).alias("_k"),
        F.col("time").alias("obs_time"),
        "_start",
        "vis",
        "ceil",
        "base",
        "metar_msg",
    ).select(
        "icao",
        F.timestamp_add("MINUTE", F.col("_k") * GRID_STEP_MINUTES, F.col("_start")).alias("time"),
        "obs_time",
        "vis",
        "ceil",
        "base",
        "metar_msg",
    )
