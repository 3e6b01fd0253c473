"""Sector decisions, IFR lookups and cascades on small made-up weather tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from flightwx.operators import cascade, ifr, labels, reports, sectors, weather
from flightwx.sources import config

T1, T2, T3, T4 = (datetime(2018, 6, 1, h, 20) for h in (10, 11, 12, 13))

SECTOR_SCHEMA = (
    "Sector_no string, vfr_wx string, sect_wx string, dep_vfr string, dest_vfr string, ifr_boolean int, "
    "dep_ifr string, dest_ifr string, alt_ifr string, taf_ifr_dest_h int, taf_ifr_alt_h int, cld_ceiling int, "
    "cloud_break_min_ft int, sect_apch_boolean int, sect_apch_wx string, sect_apch_wx_vis_m int, "
    "sect_apch_wx_ceiling_ft int, use_taf boolean"
)
VFR_RULES = "scheme string, vfr_3000 int, vfr_2000 int, vfr_500 int, vfr_night int, vfr_night_few_cloud int, night int, n bigint, vfr_label string, vfr_ok int"
IFR_RULES = (
    "scenario string, vfr_label string, ifr_limit int, t7 int, t2 int, alternate int, alternate7 int, alternate2 int, "
    "cld_break int, cld_break_apch int, onscene_vfr int, apch_min int, night int, n bigint, label string, hems_ok int"
)


def wx(spark, rows):
    """Weather rows from (icao, time, temp, vis, rvr, ceil, base, taf_vis, taf_ceil, taf_base, tod)."""
    out = []
    for icao, t, temp, vis, rvr, ceil, base, tv, tc, tb, tod in rows:
        taf = [tv, tc, tb] * 6
        out.append((icao, t, temp, vis, rvr, ceil, base, *taf, tod, f"{icao} METAR", f"{icao} TAF"))
    cols = ", ".join(
        f"{c} {'timestamp_ntz' if c == 'time' else 'string' if c in ('icao', 'metar_msg', 'taf_msg') else 'int'}"
        for c in weather.WEATHER_COLUMNS
    )
    return spark.createDataFrame(out, cols)


def test_sector_vfr_needs_every_route_station(spark):
    sect = spark.createDataFrame(
        [("H1_1", "qa1 ; QA2;", "QA1", "QA1", "QA1", 0, None, None, None, None, None, None, None, None, None, None, None, True)],
        SECTOR_SCHEMA,
    )
    roles = config.sector_stations(sect)
    assert sorted((r.role, r.pos, r.icao, r.n_stations) for r in roles.filter("role = 'route'").collect()) == [
        ("route", 0, "QA1", 2),
        ("route", 1, "QA2", 2),
    ]
    w = wx(
        spark,
        [
            ("QA1", T1, 10, 9999, 2001, 9999, 9999, None, None, None, 0),
            ("QA2", T1, 10, 2500, 2001, 450, 450, 9999, 9999, 9999, 1),
            ("QA1", T2, 10, 9999, 2001, 9999, 9999, 9999, 9999, 9999, 0),
            ("QA1", T3, 10, 9999, 2001, 9999, 9999, None, None, None, 1),
            ("QA2", T3, 10, 9999, 2001, 1500, 800, None, None, None, 2),
        ],
    )
    rules = config.load_decision_tables(
        spark.createDataFrame([("VFR0", 0, 1, 1, 0, 0, 0, 5, "DAY_HEMS_VFR", 1)], VFR_RULES),
        spark.createDataFrame([], IFR_RULES),
    )
    flags = weather.station_vfr_flags(w)
    taf_based = {r.time: r for r in sectors.sector_vfr(flags, roles, rules).collect()}
    observed = {r.time: r for r in sectors.sector_vfr_observed(flags, roles, rules).collect()}
    assert set(taf_based) == {T1}
    assert set(observed) == {T1, T3}
    r = taf_based[T1]
    assert (r.vfr_3000, r.vfr_2000, r.vfr_500, r.night, r.vfr_label, r.vfr_ok) == (False, True, True, False, "DAY_HEMS_VFR", 1)
    night = observed[T3]
    assert night.night is True and night.vfr_night is True and night.vfr_night_few_cloud is True
    assert night.vfr_label is None


def test_decision_table_lookup_and_conflicts(spark):
    vfr = spark.createDataFrame([], VFR_RULES)
    ifr_rules = spark.createDataFrame(
        [
            ("IFR0", "DAY_BELOW_VFR", 1, 1, None, None, 1, None, 1, None, None, None, 0, 3, "DAY_HEMS_IFR", 1),
            ("IFR0", "DAY_BELOW_VFR", 0, 1, None, None, 1, None, 1, None, None, None, 0, 3, "DAY_BELOW_IFR", 0),
        ],
        IFR_RULES,
    )
    rules = config.load_decision_tables(vfr, ifr_rules)
    crit = spark.createDataFrame(
        [
            ("S", T1, "DAY_BELOW_VFR", False, True, True, True, True, True, True, True, False, False, False),
            ("S", T2, "DAY_BELOW_VFR", False, False, True, True, True, True, True, True, False, False, False),
            ("S", T3, None, False, True, True, True, True, True, True, True, False, False, False),
        ],
        "sector string, time timestamp_ntz, vfr_label string, night boolean, "
        + ", ".join(f"{c} boolean" for c in ifr.CRITERIA),
    )
    got = {r.time: (r.label, r.hems_ok) for r in labels.apply_decision_table(crit, rules, ("IFR0",)).collect()}
    assert got == {T1: ("DAY_HEMS_IFR", 1), T2: ("DAY_BELOW_IFR", 0), T3: (None, None)}
    clash = ifr_rules.union(
        spark.createDataFrame([("IFR0", "DAY_BELOW_VFR", 1, 1, None, None, 1, None, 1, None, None, None, 0, 3, "DAY_BELOW_IFR", 0)], IFR_RULES)
    )
    try:
        config.load_decision_tables(vfr, clash)
    except ValueError:
        pass
    else:
        raise AssertionError("a key listed with two labels must fail")


def test_cascade_classes(spark):
    pairs = spark.createDataFrame(
        [
            ("S", T1, 8000, 9999, 1000, 4000, 8000, 1500, 2, "NIGHT VFR HEMS FEW CLOUD"),
            ("S", T2, 8000, 9999, 2000, 4000, 8000, 1500, 1, "SUNDOWN HEMS VFR"),
            ("S", T3, 2500, 500, 500, 2500, 2500, 500, 1, "SUNDOWN BELOW VFR"),
            ("S", T4, 400, 200, 200, 5000, 9999, 9999, None, "DAY BELOW VFR"),
        ],
        "sector string, time timestamp_ntz, term_vis int, term_ceil int, term_base int, term_taf_vis int, "
        "scene_vis int, scene_ceil int, tod int, want string",
    ).withColumn("scene_base", F.col("scene_ceil"))
    got = {r.time: r.vfr_class for r in cascade.cascade_vfr(pairs).collect()}
    want = {r.time: r.want for r in pairs.collect()}
    assert got == want


def test_report_counts_sum_to_n(spark):
    rows = spark.createDataFrame(
        [("S", T1, "DAY_HEMS_VFR", 1), ("S", T2, "DAY_BELOW_VFR", 0), ("S", T3, None, None), ("S", T4, "DAY_VFR500", 1)],
        "sector string, time timestamp_ntz, vfr_label string, vfr_ok int",
    )
    rep = reports.vfr_report(reports.with_month_hour(rows).withColumn("hour", F.lit(0))).first()
    assert rep.n == 4 and rep.n_VFR_OK == 2 and rep.VFR_OK == 0.5
    assert sum(rep[c] for c in reports.VFR_CLASSES) == 3


def test_incomplete_rule_beside_a_full_one_labels_nothing(spark):
    ifr_rules = spark.createDataFrame([], IFR_RULES)
    row = dict.fromkeys(ifr_rules.columns)
    row |= {"scenario": "IFR0", "vfr_label": "DAY_BELOW_VFR", "night": 0, "ifr_limit": 1, "t7": 1, "alternate7": 1, "cld_break": 1, "label": "DAY_HEMS_IFR", "hems_ok": 1}
    half = row | {"t7": None, "label": "DAY_BELOW_IFR", "hems_ok": 0}
    given = spark.createDataFrame([tuple(r[c] for c in ifr_rules.columns) for r in (row, half)], ifr_rules.schema)
    rules = config.load_decision_tables(spark.createDataFrame([], VFR_RULES), given)
    flags = {c: c in ("ifr_limit", "t7", "alternate7", "cld_break") for c in ifr.CRITERIA}
    cold = flags | {"t7": False}
    crit = spark.createDataFrame(
        [("S", t, "DAY_BELOW_VFR", False, *(f[c] for c in ifr.CRITERIA)) for t, f in ((T1, flags), (T2, cold))],
        "sector string, time timestamp_ntz, vfr_label string, night boolean, " + ", ".join(f"{c} boolean" for c in ifr.CRITERIA),
    )
    got = [(r.time, r.label) for r in labels.apply_decision_table(crit, rules, ("IFR0",)).orderBy("time").collect()]
    assert got == [(T1, "DAY_HEMS_IFR"), (T2, None)]
