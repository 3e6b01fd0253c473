"""Sector visual-flight decisions: every route station must meet a tier at once.

Station flags are fanned out to the sectors that name the station (a
broadcast of the small role table), then reduced per (sector, time) with
partial aggregation, so a hub station shared by many sectors never
concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.operators.labels import lookup_vfr_label
from flightwx.operators.weather import NIGHT_MIN_CEIL, NIGHT_MIN_VIS, station_vfr_flags
from flightwx.session import broadcast_if_small
from flightwx.sources.config import ROUTE, SCENE

DAY = 0
SECTOR_VFR_COLUMNS = [
    "sector",
    "time",
    "month",
    "hour",
    "night",
    "vfr_3000",
    "vfr_2000",
    "vfr_500",
    "vfr_night",
    "vfr_night_few_cloud",
    "vfr_label",
    "vfr_ok",
]


def _role(roles: DataFrame, role: str) -> DataFrame:
    return broadcast_if_small(roles.filter(F.col("role") == role).select("sector", "icao", "n_stations"))


def _tiers(prefix: str = "") -> dict[str, Column]:
    """Cumulative tiers: meeting a stricter tier also meets the looser ones."""
    t3, t2, t5 = (F.col(f"{prefix}vfr_{n}") for n in ("3000", "2000", "500"))
    return {"3000": t3, "2000": t3 | t2, "500": t3 | t2 | t5}


def _route_rows(flags: DataFrame, roles: DataFrame) -> DataFrame:
    return flags.join(_role(roles, ROUTE), "icao")


def _with_month_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.month("time")).withColumn("hour", F.hour("time"))


def _seen(*conditions: Column) -> Column:
    """One bit for each condition that holds, so that a sector and time takes one number for all of them."""
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def _had(i: int) -> Column:
    """Whether any of a group's rows had condition ``i`` of ``_seen``."""
    return F.col("_seen").bitwiseAND(1 << i) != 0


def _decisions(rows: DataFrame, *conditions: Column) -> DataFrame:
    """The sectors and times at which every route station reports and night is known.

    The first four ``conditions`` tell that a station misses a tier, the fifth that it has few clouds at night.
    """
    agg = rows.groupBy("sector", "time").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("n_stations").alias("_n"),
        (F.min("time_of_day") != DAY).alias("night"),
        F.bit_or(_seen(*conditions)).alias("_seen"),
    )
    kept = agg.filter((F.col("_rows") == F.col("_n")) & F.col("night").isNotNull())
    met = {name: ~_had(i) for i, name in enumerate(("vfr_3000", "vfr_2000", "vfr_500", "vfr_night"))}
    return kept.withColumns(met | {"vfr_night_few_cloud": _had(4)})


def sector_vfr(flags: DataFrame, roles: DataFrame, rules: DataFrame) -> DataFrame:
    """Per sector and time, the tiers met by every route station in observation and 0-hour forecast.

    Kept only when every route station reports, night is known and at least
    one station has all five forecast flags. NULL forecast flags do not veto.
    """
    obs, taf = _tiers(), _tiers("taf_")
    all_taf_known = F.col("taf_vfr_3000").isNotNull()
    for n in ("2000", "500", "night", "night_few_cloud"):
        all_taf_known = all_taf_known & F.col(f"taf_vfr_{n}").isNotNull()
    decisions = _decisions(
        _route_rows(flags, roles),
        *(~obs[n] | ~taf[n] for n in obs),
        ~F.col("vfr_night") | ~F.col("taf_vfr_night"),
        F.col("vfr_night_few_cloud") | F.col("taf_vfr_night_few_cloud"),
        all_taf_known,
    )
    return _labelled(decisions.filter(_had(5)), rules)


def sector_vfr_observed(flags: DataFrame, roles: DataFrame, rules: DataFrame) -> DataFrame:
    """As ``sector_vfr`` from observations alone; no forecast is needed."""
    missed = (~tier for tier in _tiers().values())
    decisions = _decisions(_route_rows(flags, roles), *missed, ~F.col("vfr_night"), F.col("vfr_night_few_cloud"))
    return _labelled(decisions, rules)


def _labelled(decisions: DataFrame, rules: DataFrame, scheme: str = "VFR0") -> DataFrame:
    labelled = lookup_vfr_label(_with_month_hour(decisions), rules, scheme, night_key=F.col("night").cast("int"))
    return labelled.select(*SECTOR_VFR_COLUMNS)


def sector_vfr_three_state(weather: DataFrame, roles: DataFrame, rules: DataFrame) -> DataFrame:
    """Observation-only decision keeping day (0), sunset (1) and night (2) apart.

    Night tiers differ: ``vfr_night`` needs vis and cloud base at night
    minima at every station, ``vfr_night_few_cloud`` vis and ceiling. The
    sector takes the darkest station's time of day.
    """
    flags = station_vfr_flags(weather, keep_measures=True)
    vis_ok = F.col("metar_vis") >= NIGHT_MIN_VIS
    obs = _tiers()
    agg = _route_rows(flags, roles).groupBy("sector", "time").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("n_stations").alias("_n"),
        F.bool_and(obs["3000"]).alias("vfr_3000"),
        F.bool_and(obs["2000"]).alias("vfr_2000"),
        F.bool_and(obs["500"]).alias("vfr_500"),
        F.bool_and(vis_ok & (F.col("metar_base") >= NIGHT_MIN_CEIL)).alias("vfr_night"),
        F.bool_and(vis_ok & (F.col("metar_ceil") >= NIGHT_MIN_CEIL)).alias("vfr_night_few_cloud"),
        F.max("time_of_day").alias("time_of_day"),
    )
    kept = _with_month_hour(
        agg.filter((F.col("_rows") == F.col("_n")) & F.col("time_of_day").isNotNull())
    )
    labelled = lookup_vfr_label(kept, rules, "VFR0_3STATE", night_key=F.col("time_of_day"))
    return labelled.select(
        "sector",
        "time",
        "month",
        "hour",
        "vfr_3000",
        "vfr_2000",
        "vfr_500",
        "vfr_night",
        "vfr_night_few_cloud",
        "vfr_label",
        "vfr_ok",
        "time_of_day",
    )


def onscene_vfr(flags: DataFrame, roles: DataFrame, observed: DataFrame, rules: DataFrame) -> DataFrame:
    """The VFR label at each sector's scene station, with night from the sector's observed decision."""
    obs = _tiers()
    scene = flags.join(_role(roles, SCENE), "icao").select(
        "sector",
        "time",
        obs["3000"].alias("vfr_3000"),
        obs["2000"].alias("vfr_2000"),
        obs["500"].alias("vfr_500"),
        "vfr_night",
        "vfr_night_few_cloud",
    )
    joined = scene.join(observed.select("sector", "time", "month", "hour", "night"), ["sector", "time"])
    labelled = lookup_vfr_label(joined, rules, "VFR0", night_key=F.col("night").cast("int"))
    return labelled.select("sector", "time", "month", "hour", "night", "vfr_label", "vfr_ok")
