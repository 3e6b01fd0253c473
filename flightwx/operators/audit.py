"""Review material: labelled decisions beside their evidence, and reproducible samples of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.session import broadcast_if_small
from flightwx.sources.config import ALTERNATE, ROUTE

VFR_SAMPLE_TIMES = 1000
IFR_SAMPLE_ROWS = 500

SAMPLE_COLUMNS = ["kind", "sector", "time", "scenario", "icao", "label", "tod_text"]


def vfr_audit(decisions: DataFrame, station_flags: DataFrame, roles: DataFrame, daylight: str = "night") -> DataFrame:
    """Each labelled sector decision beside every route station's measures and raw observation.

    ``station_flags`` must carry the measures (``station_vfr_flags(..., keep_measures=True)``);
    ``daylight`` names the decisions' column for night or the time of day.
    """
    route = broadcast_if_small(roles.filter(F.col("role") == ROUTE).select("sector", "icao"))
    evidence = station_flags.join(route, "icao").select(
        "sector",
        "time",
        "icao",
        F.col("metar_vis").alias("vis"),
        F.col("metar_ceil").alias("ceil"),
        F.col("metar_base").alias("base"),
        "metar_msg",
    )
    labelled = decisions.filter(F.col("vfr_label").isNotNull()).select(
        "sector", "time", daylight, "vfr_3000", "vfr_2000", "vfr_500", "vfr_night", "vfr_night_few_cloud", "vfr_label"
    )
    return (
        labelled.join(evidence, ["sector", "time"])
        .select(
            "sector",
            "time",
            "icao",
            "vis",
            "ceil",
            "base",
            "metar_msg",
            daylight,
            "vfr_3000",
            "vfr_2000",
            "vfr_500",
            "vfr_night",
            "vfr_night_few_cloud",
            "vfr_label",
        )
        .distinct()
    )


def three_state_audit(decisions: DataFrame, station_flags: DataFrame, roles: DataFrame) -> DataFrame:
    """As ``vfr_audit`` for decisions that keep day, sunset and night apart, named in ``tod_text``."""
    rows = vfr_audit(decisions, station_flags, roles, daylight="time_of_day")
    names = F.element_at(F.array(*(F.lit(n) for n in ("DAY", "SUNSET", "NIGHT"))), F.col("time_of_day") + 1)
    return rows.withColumn("time_of_day", names).withColumnRenamed("time_of_day", "tod_text")


def ifr_audit(labelled: DataFrame, weather: DataFrame, roles: DataFrame) -> DataFrame:
    """IFR0 and IFR3 labels of IFR sectors, with the criteria they rest on, beside the first two alternates' raw reports."""
    alts = roles.filter((F.col("role") == ALTERNATE) & (F.col("pos") < 2)).groupBy("sector").agg(
        F.max(F.when(F.col("pos") == 0, F.col("icao"))).alias("alt1"),
        F.max(F.when(F.col("pos") == 1, F.col("icao"))).alias("alt2"),
    )
    rows = labelled.filter(F.col("scenario").isin("IFR0", "IFR3")).join(broadcast_if_small(alts), "sector")
    msgs = weather.select("icao", "time", "metar_msg", "taf_msg")
    for k in ("alt1", "alt2"):
        m = msgs.select(
            F.col("icao").alias(k), "time", F.col("metar_msg").alias(f"{k}_metar"), F.col("taf_msg").alias(f"{k}_taf")
        )
        rows = rows.join(m, [k, "time"], "left")
    return rows.select(
        "scenario",
        "sector",
        "time",
        "label",
        "ifr_limit",
        "t7",
        "alternate7",
        "cld_break",
        "cld_break_apch",
        "onscene_vfr",
        "apch_min",
        "night",
        "alt1",
        "alt1_metar",
        "alt1_taf",
        "alt2",
        "alt2_metar",
        "alt2_taf",
    )


def _tod_text(night):
    return F.when(night, "night").otherwise("day")


def _sample_key(seed: int, *cols):
    """A pseudo-random but reproducible order: a hash of the seed and the row's key."""
    return F.xxhash64(F.lit(seed), *cols)


def audit_sample_vfr(audit: DataFrame, seed: int, n_times: int = VFR_SAMPLE_TIMES) -> DataFrame:
    """Per sector, the audit rows of ``sampled_times`` in the form all samples share."""
    return vfr_review(sampled_times(audit, seed, n_times))


def vfr_review(audit: DataFrame) -> DataFrame:
    """Rows of ``vfr_audit`` in the form all samples share."""
    return audit.select(
        F.lit("vfr").alias("kind"),
        "sector",
        "time",
        F.lit(None).cast("string").alias("scenario"),
        "icao",
        F.col("vfr_label").alias("label"),
        _tod_text(F.col("night")).alias("tod_text"),
    )


def sampled_times(audit: DataFrame, seed: int, n_times: int = VFR_SAMPLE_TIMES) -> DataFrame:
    """Per sector, every row of up to ``n_times`` times chosen by a seeded hash.

    ``audit`` may also hold the decisions alone, so that evidence is gathered
    for the chosen times only.

    All rows of a time share its rank, so nothing has to be joined. Spark
    applies the limit partially before the shuffle, so even a sector holding
    most rows sends only the rows of its first ``n_times`` times per task.
    """
    order = _sample_key(seed, F.col("sector"), F.col("time"))
    rank = F.dense_rank().over(Window.partitionBy("sector").orderBy(order, "time"))
    return audit.withColumn("_r", rank).filter(F.col("_r") <= n_times).drop("_r")


def sampled_rows(labelled: DataFrame, seed: int, n_rows: int = IFR_SAMPLE_ROWS) -> DataFrame:
    """Per sector and scenario, up to ``n_rows`` labelled rows chosen by a seeded hash."""
    order = _sample_key(seed, F.col("sector"), F.col("scenario"), F.col("time"))
    rank = F.row_number().over(Window.partitionBy("sector", "scenario").orderBy(order, "time"))
    return labelled.withColumn("_r", rank).filter(F.col("_r") <= n_rows).drop("_r")


def ifr_review(audit: DataFrame) -> DataFrame:
    """Rows of ``ifr_audit`` in the form all samples share; the station is the first alternate."""
    return audit.select(
        F.lit("ifr").alias("kind"),
        "sector",
        "time",
        "scenario",
        F.col("alt1").alias("icao"),
        "label",
        _tod_text(F.col("night")).alias("tod_text"),
    )
