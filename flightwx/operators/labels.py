"""Decision-table lookups: flag combinations to labels.

A decision table is configuration: a fixed set of rows, a few hundred per
scenario. Lookups are broadcast left joins on exact key equality, so a NULL
or unlisted key leaves the label NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.session import broadcast_if_small
from flightwx.sources.config import VFR_KEYS, unique_rules

# The instrument-flight scenarios and the flags each keys on (besides vfr_label and night).
IFR_SCENARIOS = {
    "IFR0": ("ifr_limit", "t7", "alternate7", "cld_break"),
    "IFR3": ("ifr_limit", "t7", "alternate7", "cld_break_apch", "onscene_vfr", "apch_min"),
    "IFR3.1": ("ifr_limit", "t2", "alternate2", "cld_break_apch", "onscene_vfr", "apch_min"),
    "IFR3.2": ("ifr_limit", "alternate", "cld_break_apch", "onscene_vfr", "apch_min"),
}


def as_int(c: Column) -> Column:
    return c.cast("int")


def lookup_vfr_label(df: DataFrame, rules: DataFrame, scheme: str, night_key: Column) -> DataFrame:
    """Add ``vfr_label`` and ``vfr_ok`` from the ``scheme`` rows by the five flags (0/1) and ``night_key``."""
    table = unique_rules(rules.filter(F.col("scheme") == scheme), [*VFR_KEYS, "night"])
    table = table.select(
        *[F.col(k).alias(f"_r_{k}") for k in VFR_KEYS],
        F.col("night").alias("_r_night"),
        F.col("label").alias("vfr_label"),
        F.col("ok").alias("vfr_ok"),
    )
    keyed = df.select("*", *[as_int(F.col(k)).alias(f"_k_{k}") for k in VFR_KEYS], night_key.alias("_k_night"))
    cond = [F.col(f"_k_{k}") == F.col(f"_r_{k}") for k in (*VFR_KEYS, "night")]
    joined = keyed.join(broadcast_if_small(table), cond, "left")
    return joined.drop(*[f"_k_{k}" for k in (*VFR_KEYS, "night")], *[f"_r_{k}" for k in (*VFR_KEYS, "night")])


def apply_decision_table(criteria: DataFrame, rules: DataFrame, scenarios=tuple(IFR_SCENARIOS)) -> DataFrame:
    """Label every criteria row under each IFR scenario.

    A rule matches when its vfr_label, night and all flags its scenario keys on
    equal the row's; other flags don't count. A NULL on either side is no
    match, so an unlisted or incomplete key gives a NULL label. Every row
    appears once per scenario.
    """
    table = rules.filter(F.col("scheme").isin(list(scenarios))).withColumn("_key", _scenario_key(F.col("scheme"), scenarios))
    table = unique_rules(table.filter(F.col("_key").isNotNull()), ["scheme", "_key"])
    table = table.select(F.col("scheme").alias("scenario"), "_key", "label", F.col("ok").alias("hems_ok"))
    rows = criteria.select("*", F.explode(F.array(*[F.lit(s) for s in scenarios])).alias("scenario"))
    rows = rows.withColumn("_key", _scenario_key(F.col("scenario"), scenarios))
    joined = rows.join(broadcast_if_small(table), ["scenario", "_key"], "left")
    return joined.select(*criteria.columns, "scenario", "label", "hems_ok")


def _scenario_key(scenario: Column, scenarios: tuple[str, ...]) -> Column:
    """vfr_label, night and the scenario's flags in one text, NULL if any of them is."""
    key = F.lit(None).cast("string")
    for name in scenarios:
        parts = [F.col("vfr_label"), *(as_int(F.col(f)).cast("string") for f in ("night", *IFR_SCENARIOS[name]))]
        key = F.when(scenario == name, F.concat(*[x for p in parts for x in (p, F.lit("|"))])).otherwise(key)
    return key
