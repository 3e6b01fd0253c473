"""Sector, station and decision-table configuration.

These tables are small and hand-edited (a few rows per helicopter base and a
fixed set of rules), so they are cleaned once here and then joined to the
weather tables by broadcast. Everything stays a DataFrame so that a sheet with
thousands of sectors still plans the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.functions.text import station_code, station_list, trimmed
from flightwx.session import broadcast_if_small

# Station roles a sector names, in the order they are listed.
ROUTE, SCENE, DEP_VFR, DEST_VFR = "route", "scene", "dep_vfr", "dest_vfr"
DEP_IFR, DEST_IFR, ALTERNATE, APPROACH = "dep_ifr", "dest_ifr", "alternate", "approach"

# Flag columns that can key a decision table, VFR keys first.
VFR_KEYS = ("vfr_3000", "vfr_2000", "vfr_500", "vfr_night", "vfr_night_few_cloud")
IFR_FLAGS = (
    "ifr_limit",
    "t7",
    "t2",
    "alternate",
    "alternate7",
    "alternate2",
    "cld_break",
    "cld_break_apch",
    "onscene_vfr",
    "apch_min",
)

RULE_COLUMNS = ("scheme", *VFR_KEYS, "night", "vfr_label", *IFR_FLAGS, "label", "ok")


def _int_or_null(c: str) -> Column:
    return F.col(c).try_cast("int")


def clean_sectors(sectors: DataFrame) -> DataFrame:
    """Typed, cleaned sector configuration, one row per sector.

    Station lists become arrays (trimmed, upper-cased, blanks dropped, order
    and repeats kept). IFR settings are blanked for sectors without IFR, and
    approach settings for sectors without an approach, so stale values left
    in the sheet can never leak into a decision.
    """
    ifr = F.coalesce(_int_or_null("ifr_boolean") == 1, F.lit(False))
    apch = ifr & F.coalesce(_int_or_null("sect_apch_boolean") == 1, F.lit(False))

    def if_ifr(c: Column) -> Column:
        return F.when(ifr, c)

    def if_apch(c: Column) -> Column:
        return F.when(apch, c)

    route = station_list(F.col("vfr_wx"))
    return sectors.select(
        trimmed(F.col("Sector_no")).alias("sector"),
        route.alias("route"),
        F.size(route).alias("n_route"),
        station_code(F.col("sect_wx")).alias("scene"),
        station_code(F.col("dep_vfr")).alias("dep_vfr"),
        station_code(F.col("dest_vfr")).alias("dest_vfr"),
        ifr.alias("ifr"),
        if_ifr(station_code(F.col("dep_ifr"))).alias("dep_ifr"),
        if_ifr(station_code(F.col("dest_ifr"))).alias("dest_ifr"),
        if_ifr(station_list(F.col("alt_ifr"))).alias("alternates"),
        if_ifr(_int_or_null("taf_ifr_dest_h")).alias("dest_h"),
        if_ifr(_int_or_null("taf_ifr_alt_h")).alias("alt_h"),
        if_ifr(_int_or_null("cld_ceiling")).alias("cld_ceiling"),
        if_ifr(_int_or_null("cloud_break_min_ft")).alias("cloud_break_min_ft"),
        apch.alias("apch"),
        if_apch(station_code(F.col("sect_apch_wx"))).alias("apch_wx"),
        if_apch(_int_or_null("sect_apch_wx_vis_m")).alias("apch_vis_m"),
        if_apch(_int_or_null("sect_apch_wx_ceiling_ft")).alias("apch_ceiling_ft"),
        F.coalesce(F.col("use_taf").cast("boolean"), F.lit(True)).alias("use_taf"),
    )


def load_dimensions(sectors: DataFrame, stations: DataFrame) -> DataFrame:
    """``clean_sectors`` plus lat and lon of each sector's first route station (NULL if unknown)."""
    cleaned = clean_sectors(sectors)
    pos = stations.select(
        station_code(F.col("icao")).alias("_first"), F.col("lat").cast("double"), F.col("lon").cast("double")
    )
    return cleaned.withColumn("_first", F.get(F.col("route"), 0)).join(broadcast_if_small(pos), "_first", "left").drop(
        "_first"
    )


def sector_stations(sectors: DataFrame) -> DataFrame:
    """One row per sector, role and station.

    Lists keep each station's first position only; ``pos`` counts kept
    entries from 0 and ``n_stations`` is the role's number of distinct
    stations. IFR roles exist only for IFR sectors and the approach role only
    for sectors with an approach.
    """
    dims = clean_sectors(sectors)

    def single(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.array(F.col(c))).otherwise(F.array().cast("array<string>"))

    roles = F.array(
        F.struct(F.lit(ROUTE).alias("role"), F.col("route").alias("list")),
        F.struct(F.lit(SCENE).alias("role"), single("scene").alias("list")),
        F.struct(F.lit(DEP_VFR).alias("role"), single("dep_vfr").alias("list")),
        F.struct(F.lit(DEST_VFR).alias("role"), single("dest_vfr").alias("list")),
        F.struct(F.lit(DEP_IFR).alias("role"), single("dep_ifr").alias("list")),
        F.struct(F.lit(DEST_IFR).alias("role"), single("dest_ifr").alias("list")),
        F.struct(
            F.lit(ALTERNATE).alias("role"),
            F.coalesce(F.col("alternates"), F.array().cast("array<string>")).alias("list"),
        ),
        F.struct(F.lit(APPROACH).alias("role"), single("apch_wx").alias("list")),
    )
    per_role = dims.select("sector", F.explode(roles).alias("r")).select(
        "sector", F.col("r.role").alias("role"), F.array_distinct(F.col("r.list")).alias("list")
    )
    return per_role.select(
        "sector",
        "role",
        F.posexplode("list").alias("pos", "icao"),
        F.size("list").alias("n_stations"),
    ).select("sector", "role", F.col("pos").cast("int"), "icao", F.col("n_stations").cast("int"))


def required_stations(sectors: DataFrame) -> DataFrame:
    """Distinct stations named as scene, route or VFR departure, with how many sectors name each."""
    roles = sector_stations(sectors).filter(F.col("role").isin(SCENE, ROUTE, DEP_VFR))
    return roles.groupBy("icao").agg(F.count_distinct("sector").alias("n_sectors"))


def one_way_sectors(sectors: DataFrame) -> DataFrame:
    """Sectors whose VFR departure and destination differ (a missing one counts as differing)."""
    same = trimmed(F.col("dep_vfr")) == trimmed(F.col("dest_vfr"))
    return sectors.filter(~F.coalesce(same, F.lit(False))).select(
        F.col("Sector_no").alias("sector"), "dep_vfr", "dest_vfr"
    )


def load_decision_tables(vfr_rules: DataFrame, ifr_rules: DataFrame, check: bool = True) -> DataFrame:
    """All label tables as one typed rule set, without the informative count column.

    VFR rows key on the five VFR flags and night; IFR rows key on the VFR
    label, the flags their scenario uses and night. With ``check`` a key that
    is listed twice with different labels raises ``ValueError``; a missing label
    differs from any other, and a repeated label is no conflict even if ``ok``
    differs. The rule tables are configuration-sized, so the check is one small
    aggregation.
    """
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    vfr = vfr_rules.select(
        F.col("scheme").cast("string").alias("scheme"),
        *[_int_or_null(c).alias(c) for c in VFR_KEYS],
        _int_or_null("night").alias("night"),
        null_str.alias("vfr_label"),
        *[null_int.alias(c) for c in IFR_FLAGS],
        F.col("vfr_label").cast("string").alias("label"),
        _int_or_null("vfr_ok").alias("ok"),
    )
    ifr = ifr_rules.select(
        F.col("scenario").cast("string").alias("scheme"),
        *[null_int.alias(c) for c in VFR_KEYS],
        _int_or_null("night").alias("night"),
        F.col("vfr_label").cast("string").alias("vfr_label"),
        *[_int_or_null(c).alias(c) for c in IFR_FLAGS],
        F.col("label").cast("string").alias("label"),
        _int_or_null("hems_ok").alias("ok"),
    )
    rules = vfr.unionByName(ifr)
    if check:
        keys = [c for c in RULE_COLUMNS if c not in ("label", "ok")]
        conflicts = (
            rules.groupBy(*keys)
            .agg(F.count_distinct(F.struct("label")).alias("labels"))
            .filter(F.col("labels") > 1)
            .limit(1)
            .count()
        )
        if conflicts:
            raise ValueError("a decision-table key is listed twice with different labels")
    return rules


def unique_rules(rules: DataFrame, keys: list[str]) -> DataFrame:
    """One rule per key (a repeated key keeps its smallest label), so a lookup never multiplies rows."""
    return rules.groupBy(*keys).agg(F.min(F.struct("label", "ok")).alias("_r")).select(
        *keys, F.col("_r.label").alias("label"), F.col("_r.ok").alias("ok")
    )
