"""Instrument-flight criteria: alternates, icing limits, cloud break and approach.

Each criterion compares weather at a station that plays a role for a sector
(destination, departure, scene, approach, alternates). Role weather is
gathered in one pass: the weather table meets the broadcast role table and is
reduced per (sector, time) to one column per role and measure, instead of one
join per role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.operators.forecast import HORIZONS
from flightwx.session import broadcast_if_small
from flightwx.sources.config import ALTERNATE, APPROACH, DEP_IFR, DEST_IFR, SCENE

# Alternate minima: RVR and forecast visibility (m, after the day/night factor), ceilings (ft).
ALT_MIN_RVR, ALT_MIN_VIS, ALT_MIN_CEIL = 900, 900, 400
# Icing limits, degrees C.
ICING_7C, ICING_2C = 7, 2
# Landing minima at destination and departure (m).
IFR_MIN_RVR, IFR_MIN_VIS = 500, 500
# Visibility needed below the cloud break at the scene (m).
CLOUD_BREAK_VIS = 3000
# Forecast visibility factor by day and by night.
DAY_FACTOR, NIGHT_FACTOR = 1.5, 2.0
# Scene labels that count as flyable on scene.
ONSCENE_OK = ("DAY_HEMS_VFR", "NIGHT_HEMS_VFR")

ALTERNATE_ANSWERS = ("alt_min", "t7", "alt_min7", "t2", "alt_min2")
CRITERIA = (
    "ifr_limit",
    "alternate",
    "t7",
    "alternate7",
    "t2",
    "alternate2",
    "cld_break",
    "cld_break_apch",
    "onscene_vfr",
    "apch_min",
)
CRITERIA_COLUMNS = ["sector", "time", "month", "hour", "vfr_label", "night", *CRITERIA]


def forecast_at(measure: str, horizon: Column) -> Column:
    """The worst-case forecast ``measure`` for a flight of ``horizon`` hours (NULL outside 0..5)."""
    return F.get(F.array(*[F.col(f"taf{h}h_{measure}") for h in HORIZONS]), horizon)


def _seen(answers: tuple[str, ...]) -> Column:
    """One number for several answers, with two bits each: one if it is true, the other if it is unknown."""
    parts = (F.when(F.col(c), 1 << 2 * i).when(F.col(c).isNull(), 2 << 2 * i).otherwise(0) for i, c in enumerate(answers))
    return sum(parts, F.lit(0))


def _any3(seen: Column, i: int) -> Column:
    """Three-valued OR of answer ``i`` over a group: true if any is true, NULL if none is but one is unknown, else false."""
    return F.when(seen.bitwiseAND(1 << 2 * i) != 0, True).when(seen.bitwiseAND(2 << 2 * i) != 0, F.lit(None)).otherwise(False)


def station_alternate_flags(weather: DataFrame, dims: DataFrame, roles: DataFrame) -> DataFrame:
    """Each IFR sector's distinct alternates tested against alternate minima and icing limits.

    The forecast horizon is the sector's alternate horizon; forecast
    visibility counts 1.5 times by day and twice at sunset or night.
    """
    alts = roles.filter(F.col("role") == ALTERNATE).join(dims.select("sector", "alt_h"), "sector")
    rows = weather.join(broadcast_if_small(alts.select("sector", "icao", "alt_h")), "icao")
    f = F.when(F.coalesce(F.col("time_of_day"), F.lit(0)) != 0, NIGHT_FACTOR).otherwise(DAY_FACTOR)
    alt_min = (
        (F.col("metar_rvr") >= ALT_MIN_RVR)
        & (F.col("metar_ceil") >= ALT_MIN_CEIL)
        & (forecast_at("vis", F.col("alt_h")) * f >= ALT_MIN_VIS)
        & (forecast_at("ceil", F.col("alt_h")) >= ALT_MIN_CEIL)
    )
    t7 = F.col("temp") >= ICING_7C
    t2 = F.col("temp") >= ICING_2C
    return rows.select(
        "sector",
        "icao",
        "time",
        "time_of_day",
        alt_min.alias("alt_min"),
        t7.alias("t7"),
        (t7 & alt_min).alias("alt_min7"),
        t2.alias("t2"),
        (t2 & alt_min).alias("alt_min2"),
    )


def sector_alternates(alt_flags: DataFrame, roles: DataFrame) -> DataFrame:
    """Per IFR sector and time, whether any alternate meets minima, with and without each icing limit.

    Kept only when every distinct alternate reports and all five answers and
    night are known. The answers are gathered in one number, which keeps the
    table of sectors and times that each task holds small.
    """
    n_alts = broadcast_if_small(
        roles.filter(F.col("role") == ALTERNATE).select("sector", "n_stations").distinct()
    )
    agg = alt_flags.groupBy("sector", "time").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("time_of_day") != 0).alias("night"),
        F.bit_or(_seen(ALTERNATE_ANSWERS)).alias("_seen"),
    )
    reported = agg.join(n_alts, "sector").filter(F.col("n") == F.col("n_stations"))
    kept = reported.select("*", *[_any3(F.col("_seen"), i).alias(c) for i, c in enumerate(ALTERNATE_ANSWERS)]).dropna(
        subset=["night", *ALTERNATE_ANSWERS]
    )
    return kept.select(
        "sector",
        "time",
        F.month("time").alias("month"),
        F.hour("time").alias("hour"),
        "n",
        "night",
        *ALTERNATE_ANSWERS,
    )


ROLE_FIELDS = ("temp", "vis", "rvr", "ceil", "taf_vis")


def role_weather(weather: DataFrame, dims: DataFrame, roles: DataFrame) -> DataFrame:
    """Per IFR sector and time, the weather of its destination, departure, scene and approach stations.

    One column per role and measure (``dest_ifr_rvr`` and so on); forecast
    visibility is taken at the sector's destination horizon. A role whose
    station has no report at that time gives NULLs. Each role has at most one
    row per (sector, time), so per-column maxima pick it with a hash
    aggregate and map-side partial combine.
    """
    wanted = roles.filter(F.col("role").isin(DEST_IFR, DEP_IFR, SCENE, APPROACH)).join(
        dims.filter(F.col("ifr")).select("sector", "dest_h"), "sector"
    )
    rows = weather.join(broadcast_if_small(wanted.select("sector", "role", "icao", "dest_h")), "icao")
    values = {
        "temp": F.col("temp"),
        "vis": F.col("metar_vis"),
        "rvr": F.col("metar_rvr"),
        "ceil": F.col("metar_ceil"),
        "taf_vis": forecast_at("vis", F.col("dest_h")),
    }
    return rows.groupBy("sector", "time").agg(
        *[
            F.max(F.when(F.col("role") == r, v)).alias(f"{r}_{name}")
            for r in (DEST_IFR, DEP_IFR, SCENE, APPROACH)
            for name, v in values.items()
        ],
        *[F.max(F.when(F.col("role") == r, True)).alias(f"{r}_reported") for r in (DEST_IFR, DEP_IFR)],
    )


def ifr_criteria(
    weather: DataFrame,
    dims: DataFrame,
    roles: DataFrame,
    sector_vfr: DataFrame,
    sector_vfr_observed: DataFrame,
    alternates: DataFrame,
    onscene: DataFrame,
) -> DataFrame:
    """The ten instrument-flight criteria per IFR sector and time.

    The sector's VFR decision comes from ``sector_vfr``, or from
    ``sector_vfr_observed`` for sectors that do not use forecasts. All inputs
    meet on (sector, time), and the destination and departure must both have a report then; rows missing a value a criterion needs are dropped.
    """
    conf = dims.filter(F.col("ifr")).select(
        "sector", "use_taf", "cld_ceiling", "cloud_break_min_ft", "apch", "apch_vis_m", "apch_ceiling_ft"
    )
    conf = broadcast_if_small(conf)
    with_taf = sector_vfr.join(conf.filter(F.col("use_taf")).select("sector"), "sector", "left_semi")
    without_taf = sector_vfr_observed.join(conf.filter(~F.col("use_taf")).select("sector"), "sector", "left_semi")
    decisions = with_taf.unionByName(without_taf).select("sector", "time", "month", "hour", "vfr_label", "night")
    alts = alternates.select(
        "sector",
        "time",
        F.col("alt_min").alias("alternate"),
        F.col("alt_min7").alias("alternate7"),
        F.col("alt_min2").alias("alternate2"),
        F.col("t7").alias("_alt_t7"),
        F.col("t2").alias("_alt_t2"),
    )
    scene_label = onscene.select("sector", "time", F.col("vfr_label").alias("_scene_label"))
    reported = role_weather(weather, dims, roles).filter(F.col(f"{DEST_IFR}_reported") & F.col(f"{DEP_IFR}_reported"))
    joined = (
        decisions.join(reported, ["sector", "time"])
        .join(alts, ["sector", "time"])
        .join(scene_label, ["sector", "time"])
        .join(conf, "sector")
    )
    dest, dep, scene, apch = ({f: F.col(f"{r}_{f}") for f in ROLE_FIELDS} for r in (DEST_IFR, DEP_IFR, SCENE, APPROACH))
    f = F.when(F.col("night"), NIGHT_FACTOR).otherwise(DAY_FACTOR)
    rvr_ok = (dest["rvr"] >= IFR_MIN_RVR) & (dep["rvr"] >= IFR_MIN_RVR)
    taf_ok = (dest["taf_vis"] * f >= IFR_MIN_VIS) & ((dep["taf_vis"] * f >= IFR_MIN_VIS) | dep["taf_vis"].isNull())
    ifr_limit = F.when(F.col("use_taf"), rvr_ok & taf_ok).otherwise(rvr_ok)
    t7 = (dest["temp"] >= ICING_7C) & (dep["temp"] >= ICING_7C) & F.col("_alt_t7")
    t2 = (dest["temp"] >= ICING_2C) & (dep["temp"] >= ICING_2C) & F.col("_alt_t2")
    cld_break = (scene["ceil"] >= F.col("cld_ceiling")) & (scene["vis"] >= CLOUD_BREAK_VIS)
    cld_break_apch = scene["ceil"] >= F.col("cloud_break_min_ft")
    onscene_vfr = F.col("_scene_label").isin(*ONSCENE_OK)
    apch_min = F.when(
        F.col("apch"), (apch["vis"] >= F.col("apch_vis_m")) & (apch["ceil"] >= F.col("apch_ceiling_ft"))
    ).otherwise(False)
    criteria = joined.select(
        "sector",
        "time",
        "month",
        "hour",
        "vfr_label",
        "night",
        ifr_limit.alias("ifr_limit"),
        "alternate",
        t7.alias("t7"),
        "alternate7",
        t2.alias("t2"),
        "alternate2",
        cld_break.alias("cld_break"),
        cld_break_apch.alias("cld_break_apch"),
        onscene_vfr.alias("onscene_vfr"),
        apch_min.alias("apch_min"),
        scene["vis"].alias("_scene_vis"),
        scene["ceil"].alias("_scene_ceil"),
        (~F.col("apch") | (apch["vis"].isNotNull() & apch["ceil"].isNotNull())).alias("_apch_known"),
    )
    return criteria.filter(
        F.col("ifr_limit").isNotNull()
        & F.col("t7").isNotNull()
        & F.col("t2").isNotNull()
        & F.col("_scene_vis").isNotNull()
        & F.col("_scene_ceil").isNotNull()
        & F.col("onscene_vfr").isNotNull()
        & F.coalesce(F.col("_apch_known"), F.lit(False))
    ).select(*CRITERIA_COLUMNS)


def non_ifr_criteria(sector_vfr: DataFrame, dims: DataFrame) -> DataFrame:
    """Sectors without instrument flight: their forecast-based VFR rows with every criterion false."""
    plain = broadcast_if_small(dims.filter(~F.col("ifr")).select("sector"))
    rows = sector_vfr.join(plain, "sector", "left_semi")
    return rows.select(
        "sector", "time", "month", "hour", "vfr_label", "night", *[F.lit(False).alias(c) for c in CRITERIA]
    )


def all_criteria(criteria: DataFrame, non_ifr: DataFrame) -> DataFrame:
    return criteria.unionByName(non_ifr)
