"""Rule cascades: a terminal and a scene station classified by the first rule that holds.

These classifiers pair each sector's terminal (VFR destination) with its
scene station at the same time, tag day, sunset or night from the sun's
altitude at the terminal, and name the first visual or instrument rule that
fails. All of it is column expressions on one row per sector and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.operators.daylight import DAY, NIGHT, SUNSET, with_solar_time_of_day
from flightwx.operators.ifr import ALT_MIN_CEIL, ALT_MIN_RVR, ALT_MIN_VIS, DAY_FACTOR, ICING_7C, NIGHT_FACTOR
from flightwx.session import broadcast_if_small
from flightwx.sources.config import ALTERNATE

PAIR_COLUMNS = [
    "sector",
    "time",
    "term",
    "term_temp",
    "term_vis",
    "term_rvr",
    "term_ceil",
    "term_base",
    "term_taf_vis",
    "scene",
    "scene_vis",
    "scene_ceil",
    "scene_base",
]

# Cascade classes (spelled as the rule sheets spell them).
NIGHT_HEMS_VFR = "NIGHT HEMS VFR"
NIGHT_FEW_CLOUD = "NIGHT VFR HEMS FEW CLOUD"
NIGHT_BELOW_VFR = "NIGHT BELOW VFR"
DAY_HEMS_VFR = "DAY HEMS VFR"
DAY_BELOW_VFR = "DAY BELOW VFR"
SUNDOWN_HEMS_VFR = "SUNDOWN HEMS VFR"
SUNDOWN_BELOW_VFR = "SUNDOWN BELOW VFR"
RETURN_NIGHT_IFR = "DAY HEMS VFR RETURN NIGHT IFR"

# Flight outcomes, in the order they are tested.
OUTCOMES = ("VFR", "IFR", "NO FLY ICING", "NO FLY")

NIGHT_VIS, NIGHT_CEIL = 3000, 1200
DAY_TIERS = ((3000, 300), (2000, 400), (500, 500))
IFR_MIN = 500


def sector_pair_weather(weather: DataFrame, dims: DataFrame) -> DataFrame:
    """Each sector's terminal observation (with its 3-hour worst forecast visibility) beside its scene's.

    Rows with any missing terminal or scene value are dropped.
    """
    conf = broadcast_if_small(dims.select("sector", F.col("dest_vfr").alias("term"), "scene"))
    term = weather.join(conf.select("sector", F.col("term").alias("icao")), "icao").select(
        "sector",
        "time",
        F.col("icao").alias("term"),
        F.col("temp").alias("term_temp"),
        F.col("metar_vis").alias("term_vis"),
        F.col("metar_rvr").alias("term_rvr"),
        F.col("metar_ceil").alias("term_ceil"),
        F.col("metar_base").alias("term_base"),
        F.col("taf3h_vis").alias("term_taf_vis"),
    )
    scene = weather.join(conf.select("sector", F.col("scene").alias("icao")), "icao").select(
        "sector",
        "time",
        F.col("icao").alias("scene"),
        F.col("metar_vis").alias("scene_vis"),
        F.col("metar_ceil").alias("scene_ceil"),
        F.col("metar_base").alias("scene_base"),
    )
    return term.join(scene, ["sector", "time"]).dropna().select(*PAIR_COLUMNS)


def alternate_weather(weather: DataFrame, roles: DataFrame) -> DataFrame:
    """Complete weather rows (temp, rvr, ceiling, 3-hour forecast vis) of every alternate of an IFR sector."""
    alts = broadcast_if_small(roles.filter(F.col("role") == ALTERNATE).select("icao").distinct())
    rows = weather.join(alts, "icao", "left_semi").select(
        "icao",
        "time",
        "temp",
        F.col("metar_rvr").alias("rvr"),
        F.col("metar_ceil").alias("ceil"),
        F.col("taf3h_vis").alias("taf_vis"),
    )
    return rows.dropna(subset=["temp", "rvr", "ceil", "taf_vis"])


def with_terminal_daylight(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``tod``: day (0), sunset (1) or night (2) from the sun at the terminal."""
    return with_solar_time_of_day(pairs, stations, icao_col="term", out="tod")


def cascade_vfr(pairs: DataFrame) -> DataFrame:
    """First matching visual class per sector and time; expects ``tod`` at the terminal (NULL is day)."""
    tv, sv = F.col("term_vis"), F.col("scene_vis")
    tc, sc = F.col("term_ceil"), F.col("scene_ceil")
    tb, sb = F.col("term_base"), F.col("scene_base")
    taf = F.col("term_taf_vis")
    tod = F.coalesce(F.col("tod"), F.lit(DAY))
    night_ok = (tv >= NIGHT_VIS) & (sv >= NIGHT_VIS) & (taf >= NIGHT_VIS) & (tc >= NIGHT_CEIL) & (sc >= NIGHT_CEIL)
    few_cloud = (tb < NIGHT_CEIL) | (sb < NIGHT_CEIL)
    (v1, c1), (v2, c2), (v3, c3) = DAY_TIERS
    tier = (
        ((tv >= v1) & (sv >= v1) & (taf >= v1) & (tc >= c1) & (sc >= c1))
        | ((tv >= v2) & (sv >= v2) & (tc >= c2) & (sc >= c2))
        | ((tv >= v3) & (sv >= v3) & (tc >= c3) & (sc >= c3))
    )
    sundown_ok = (tv >= NIGHT_VIS) & (taf >= NIGHT_VIS) & (tb >= NIGHT_CEIL)
    vfr_class = (
        F.when(tod == NIGHT, F.when(night_ok, F.when(few_cloud, NIGHT_FEW_CLOUD).otherwise(NIGHT_HEMS_VFR)).otherwise(NIGHT_BELOW_VFR))
        .when(tier & (tod == SUNSET), F.when(sundown_ok, SUNDOWN_HEMS_VFR).otherwise(SUNDOWN_BELOW_VFR))
        .when(tier, DAY_HEMS_VFR)
        .otherwise(DAY_BELOW_VFR)
    )
    return pairs.select("sector", "time", vfr_class.alias("vfr_class"))


def cascade_vfr_simple(pairs: DataFrame) -> DataFrame:
    """Day or night VFR or no VFR from observations alone; expects ``scene_tod`` (NULL is day)."""
    tv, sv = F.col("term_vis"), F.col("scene_vis")
    tc, sc = F.col("term_ceil"), F.col("scene_ceil")
    night = F.coalesce(F.col("scene_tod"), F.lit(DAY)) != DAY
    night_ok = (tv >= NIGHT_VIS) & (sv >= NIGHT_VIS) & (F.col("term_base") >= NIGHT_CEIL) & (F.col("scene_base") >= NIGHT_CEIL)
    (v1, _), (v2, c2), (v3, c3) = DAY_TIERS
    day_ok = (
        ((tv >= v1) & (sv >= v1))
        | ((tv >= v2) & (sv >= v2) & (tc >= c2) & (sc >= c2))
        | ((tv >= v3) & (sv >= v3) & (tc >= c3) & (sc >= c3))
    )
    vfr_class = (
        F.when(night, F.when(night_ok, "NIGHT HEMS VFR").otherwise("NIGHT NO VFR"))
        .when(day_ok, "DAY HEMS VFR")
        .otherwise("DAY NO VFR")
    )
    return pairs.select("sector", "time", vfr_class.alias("vfr_class"))


def first_usable_alternate(pairs: DataFrame, roles: DataFrame, alt_weather: DataFrame, dims: DataFrame) -> DataFrame:
    """Per IFR sector and time, the first alternate in list order that meets minima without icing.

    Expects ``pairs`` with the terminal's ``tod``. Forecast visibility counts
    1.5 times by day and twice otherwise, truncated to whole metres.
    ``iced``: no alternate is usable but one meets minima below the icing limit.
    """
    ifr = broadcast_if_small(dims.filter(F.col("ifr")).select("sector"))
    alts = broadcast_if_small(roles.filter(F.col("role") == ALTERNATE).select("sector", "pos", "icao"))
    f = F.when(F.col("tod") == DAY, DAY_FACTOR).otherwise(NIGHT_FACTOR)
    base = pairs.join(ifr, "sector", "left_semi").select("sector", "time", f.alias("_f"))
    cand = base.join(alts, "sector", "left").join(alt_weather, ["icao", "time"], "left")
    meets = (
        (F.col("rvr") >= ALT_MIN_RVR)
        & (F.col("ceil") >= ALT_MIN_CEIL)
        & ((F.col("taf_vis") * F.col("_f")).cast("int") >= ALT_MIN_VIS)
    )
    usable = meets & (F.col("temp") >= ICING_7C)
    iced = meets & (F.col("temp") < ICING_7C)
    agg = cand.groupBy("sector", "time").agg(
        F.min_by(F.col("icao"), F.when(F.coalesce(usable, F.lit(False)), F.col("pos"))).alias("alt"),
        F.coalesce(F.bool_or(iced), F.lit(False)).alias("_iced"),
    )
    return agg.select("sector", "time", "alt", (F.col("alt").isNull() & F.col("_iced")).alias("iced"))


def cascade_ifr(pairs: DataFrame, vfr: DataFrame, first_alt: DataFrame, dims: DataFrame) -> DataFrame:
    """First instrument-flight rule that holds per IFR sector and time, naming why a flight fails.

    Expects ``pairs`` with the terminal's ``tod``.
    """
    conf = broadcast_if_small(dims.filter(F.col("ifr")).select("sector", "cld_ceiling"))
    rows = pairs.join(conf, "sector").join(vfr, ["sector", "time"]).join(first_alt, ["sector", "time"], "left")
    day = F.col("tod") == DAY
    prefix = F.when(day, "DAY").otherwise("NIGHT")
    f = F.when(day, DAY_FACTOR).otherwise(NIGHT_FACTOR)
    sundown_below = F.col("vfr_class") == SUNDOWN_BELOW_VFR
    below = (F.col("term_rvr") < IFR_MIN) | ((F.col("term_taf_vis") * f).cast("int") < IFR_MIN)
    no_break = ((F.col("scene_vis") < NIGHT_VIS) | (F.col("scene_ceil") < F.col("cld_ceiling"))) & ~sundown_below

    def named(s: str) -> Column:
        return F.concat(prefix, F.lit(s))

    ifr_class = (
        F.when(F.coalesce(below, F.lit(False)), named(" BELOW IFR"))
        .when(F.coalesce(no_break, F.lit(False)), named(" IFR NO CLOUD BREAK"))
        .when(F.col("term_temp") < ICING_7C, named(" IFR ICING"))
        .when(F.col("alt").isNull() & F.coalesce(F.col("iced"), F.lit(False)), named(" IFR ICING"))
        .when(F.col("alt").isNull(), named(" IFR NO ALTERNATE"))
        .when(sundown_below, F.lit(RETURN_NIGHT_IFR))
        .otherwise(named(" HEMS IFR"))
    )
    return rows.select("sector", "time", ifr_class.alias("ifr_class"))


def flight_outcomes(vfr: DataFrame, ifr: DataFrame) -> DataFrame:
    """One outcome per sector and time: VFR, IFR, NO FLY ICING or NO FLY, plus ``can_fly``."""
    rows = vfr.join(ifr, ["sector", "time"], "left")
    vc, ic = F.col("vfr_class"), F.col("ifr_class")
    outcome = (
        F.when(vc.isin(DAY_HEMS_VFR, SUNDOWN_HEMS_VFR, NIGHT_HEMS_VFR), "VFR")
        .when(ic.endswith("HEMS IFR") | (ic == RETURN_NIGHT_IFR), "IFR")
        .when(ic.endswith("IFR ICING"), "NO FLY ICING")
        .otherwise("NO FLY")
    )
    return rows.select(
        "sector", "time", "vfr_class", "ifr_class", outcome.alias("outcome"), outcome.isin("VFR", "IFR").alias("can_fly")
    )
