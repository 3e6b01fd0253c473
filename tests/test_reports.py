"""Counts and reports against plain counting; all decisions and labels are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightwx.operators import reports, weather
from flightwx.operators.labels import IFR_SCENARIOS
from flightwx.sources import archive, config

from .conftest import raw_lines
from .test_sectors import IFR_RULES, SECTOR_SCHEMA, VFR_RULES

KEYS = config.VFR_KEYS
VFR = ("DAY_HEMS_VFR", "DAY_BELOW_VFR", "DAY_VFR500", "NIGHT_HEMS_VFR", "NIGHT_BELOW_VFR", "NIGHT_VFR_HEMS_FEW_CLOUD")
LOSSES = ("BELOW_IFR", "IFR_ICING", "IFR_NO_ALTERNATE", "IFR_NO_CLOUD_BREAK")
IFR0 = ("DAY_HEMS_VFR", "DAY_VFR500", "NIGHT_HEMS_VFR", "NIGHT_VFR_HEMS_FEW_CLOUD", "DAY_HEMS_IFR", "NIGHT_HEMS_IFR", *(f"{d}_{x}" for d in ("DAY", "NIGHT") for x in LOSSES))
IFR3 = ("DAY_HEMS_VFR", "DAY_VFR500", "NIGHT_HEMS_VFR", *(f"{d}_HEMS_IFR_{x}" for d in ("DAY", "NIGHT") for x in ("APCH", "CLOUD_BREAK")), *(f"{d}_{x}" for d in ("DAY", "NIGHT") for x in LOSSES))


def cell(r):
    return r["sector"], r["time"].month, r["time"].hour


def table(spark, rows, types):
    return spark.createDataFrame([tuple(r[c] for c in types) for r in rows], ", ".join(f"{c} {t}" for c, t in types.items()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for k in range(600):
        flags = {f: rng.choice((True, False, None)) if rng.random() < 0.3 else True for f in (*KEYS, *config.IFR_FLAGS, "night")}
        t = datetime(2018, 1, 1, 10) + timedelta(days=rng.randrange(59), hours=rng.randrange(3))
        out.append({"sector": rng.choice(("H001_1", "H001_2", "H002_1")), "time": t, "vfr_label": rng.choice((*VFR, None)), "vfr_ok": rng.choice((0, 1)), **flags})
    for r in out:
        r["vfr_ok"] = r["vfr_ok"] if r["vfr_label"] else None
    return out


TYPES = {"sector": "string", "time": "timestamp_ntz", "vfr_label": "string", "vfr_ok": "int", **{f: "boolean" for f in (*KEYS, *config.IFR_FLAGS, "night")}}


@pytest.fixture(scope="module")
def decisions(spark, rows):
    return table(spark, rows, TYPES).withColumns({"month": F.month("time"), "hour": F.hour("time")})


def code(v):
    return -999 if v is None else int(v)


def test_combinations_are_counted_with_their_missing_flags(decisions, rows):
    got = {tuple(r)[:-1]: r.n for r in reports.vfr_combinations(decisions).collect()}
    assert got == Counter(tuple(code(r[k]) for k in (*KEYS, "night")) for r in rows)
    used = {"IFR0": ("ifr_limit", "t7", "alternate7", "cld_break"), "IFR3": ("ifr_limit", "t7", "alternate7", "cld_break_apch", "onscene_vfr", "apch_min")}
    used["IFR3.1"] = tuple({"t7": "t2", "alternate7": "alternate2"}.get(f, f) for f in used["IFR3"])
    used["IFR3.2"] = ("ifr_limit", "alternate", "cld_break_apch", "onscene_vfr", "apch_min")
    order = ("ifr_limit", "t7", "t2", "alternate", "alternate7", "alternate2", "cld_break", "cld_break_apch", "onscene_vfr", "apch_min")
    want = Counter((s, r["vfr_label"] or "-999", *(code(r[f]) if f in keys else None for f in order), code(r["night"])) for s, keys in used.items() for r in rows)
    found = reports.ifr_combinations(decisions)
    assert found.columns == ["scenario", "vfr_label", *order, "night", "n"]
    assert {tuple(r)[:-1]: r.n for r in found.collect()} == want


def test_class_shares_leave_out_unlabelled_counts(spark, decisions, rows):
    counts = reports.criteria_by_month_hour(decisions)
    got = {tuple(r)[:-1]: r.n for r in counts.collect()}
    assert got == Counter((*cell(r), *(r[k] for k in (*KEYS, "night"))) for r in rows)
    labels = {(1, 1, 1, 1, 1, 1): ("NIGHT_HEMS_VFR", 1), (1, 1, 1, 1, 1, 0): ("DAY_HEMS_VFR", 1), (0, 1, 1, 1, 1, 1): ("NIGHT_BELOW_VFR", 0)}
    rules = config.load_decision_tables(spark.createDataFrame([("VFR0", *k, None, *v) for k, v in labels.items()], VFR_RULES), spark.createDataFrame([], IFR_RULES))
    named, fine = Counter(), Counter()
    for r in rows:
        if None not in [r[k] for k in (*KEYS, "night")] and (found := labels.get(tuple(int(r[k]) for k in (*KEYS, "night")))):
            named[cell(r), found[0]] += 1
            fine[cell(r)] += found[1]
    shares = reports.label_shares(counts, rules).collect()
    assert {(r.sector, r.month, r.hour) for r in shares} == {c for c, _ in named}
    for r in shares:
        c = (r.sector, r.month, r.hour)
        assert r.n == sum(named[c, v] for v in VFR)
        assert all(r[f"n_{v}"] == named[c, v] and r[v] == named[c, v] / r.n for v in VFR)
        assert (r.n_VFR_OK, r.VFR_OK) == (fine[c], fine[c] / r.n)


def counted(rows, label, ok):
    """Per cell: rows, rows of each label, and the sum of ``ok`` (None if no row has it)."""
    out = {}
    for r in rows:
        n, names, fine = out.get(cell(r), (0, Counter(), None))
        out[cell(r)] = (n + 1, names + Counter([r[label]]), fine if r[ok] is None else (fine or 0) + r[ok])
    return out


def check(report, want, classes, ok, prefix=""):
    report = report.collect()
    assert len(report) == len(want) > 0
    for r in report:
        n, names, fine = want[r.sector, r.month, r.hour]
        assert r.n == n and all(r[prefix + c] == names[c] for c in classes)
        assert (r[f"n_{ok}"], r[ok]) == (fine, None if fine is None else fine / n)


@pytest.fixture(scope="module")
def labelled(spark, rows):
    rng = random.Random(4)
    out = [{**r, "scenario": s, "label": rng.choice((*IFR0, *IFR3, "OTHER", None)), "hems_ok": rng.randrange(2)} for r in rows for s in IFR_SCENARIOS]
    for r in out:
        r["hems_ok"] = r["hems_ok"] if r["label"] else None
    return out, table(spark, out, {"scenario": "string", "sector": "string", "time": "timestamp_ntz", "label": "string", "hems_ok": "int"})


def test_month_and_hour_reports(decisions, rows, labelled):
    all_rows, df = labelled
    check(reports.onscene_report(decisions), counted(rows, "vfr_label", "vfr_ok"), VFR, "VFR_OK", "s_")
    check(reports.ifr0_report(df), counted([r for r in all_rows if r["scenario"] == "IFR0"], "label", "hems_ok"), IFR0, "HEMS_OK")
    for s in ("IFR3", "IFR3.1", "IFR3.2"):
        own = reports.ifr3_report(df).where(F.col("scenario") == s)
        check(own, counted([r for r in all_rows if r["scenario"] == s], "label", "hems_ok"), IFR3, "HEMS_OK")


def test_combined_reports_use_sixteen_common_classes(decisions, rows, labelled):
    all_rows, df = labelled
    ifr3 = reports.ifr3_report(df)
    wide = reports.combine_scenarios_wide({"VFR0": reports.vfr_report(decisions), "VFR0_sector": reports.onscene_report(decisions), "IFR0": reports.ifr0_report(df), "IFR3": ifr3, "IFR3.2": ifr3})
    common = [f"{d}_{x}" for d in ("DAY", "NIGHT") for x in ("HEMS_VFR", "BELOW_MIN", "HEMS_IFR_CLOUD_BREAK", "HEMS_IFR_APCH", *LOSSES[1:])] + ["DAY_VFR500", "NIGHT_VFR_HEMS_FEW_CLOUD"]

    def renamed(scenario, label):
        known = {"VFR0": VFR, "VFR0_sector": VFR, "IFR0": IFR0}.get(scenario, IFR3)
        label = label if label in known else None
        if label and scenario == "IFR0" and label.endswith("_HEMS_IFR"):
            label += "_CLOUD_BREAK"
        return label and label.replace("_BELOW_VFR", "_BELOW_MIN").replace("_BELOW_IFR", "_BELOW_MIN")

    want = {}
    for s in ("VFR0", "VFR0_sector", "IFR0", "IFR3", "IFR3.2"):
        source = [{**r, "label": r["vfr_label"], "hems_ok": r["vfr_ok"]} for r in rows] if s.startswith("VFR") else [r for r in all_rows if r["scenario"] == s]
        want |= {(s, *c): v for c, v in counted([{**r, "label": renamed(s, r["label"])} for r in source], "label", "hems_ok").items()}
    got = wide.collect()
    assert len(got) == len(want)
    long = {(r.scenario, r.sector, r.month, r.hour, r["class"]): (r.n, r.night) for r in reports.combine_scenarios_long(wide).collect()}
    expected = {}
    for r in got:
        n, names, fine = want[r.scenario, r.sector, r.month, r.hour]
        assert {c: r[c] for c in common} == {c: names[c] for c in common}
        assert (r.n, r.n_HEMS_OK, r.HEMS_OK) == (n, fine, None if fine is None else fine / n)
        assert (r.n_DAY, r.n_NIGHT) == tuple(sum(names[c] for c in common if c.startswith(d)) for d in ("DAY", "NIGHT"))
        assert (r.base, r.month_txt) == (r.sector[:4], {1: "tammi", 2: "helmi"}[r.month])
        expected |= {(r.scenario, r.sector, r.month, r.hour, c): (names[c], c.startswith("NIGHT")) for c in common if names[c]}
    assert long == expected


def test_outcomes_and_class_frequencies(spark, rows):
    rng = random.Random(9)
    flown = [{**r, "outcome": rng.choice(("VFR", "IFR", "NO FLY ICING", "NO FLY")), "vfr_class": rng.choice("ABC")} for r in rows]
    for r in flown:
        r["can_fly"] = r["outcome"] in ("VFR", "IFR")
    df = table(spark, flown, {"sector": "string", "time": "timestamp_ntz", "outcome": "string", "vfr_class": "string", "can_fly": "boolean"})
    cells = Counter(map(cell, flown))
    names = Counter((cell(r), r["outcome"]) for r in flown)
    for r in reports.outcome_shares(df).collect():
        c = (r.sector, r.month, r.hour)
        assert r.n == cells.pop(c)
        assert [r.VFR, r.IFR, r.NO_FLY_ICING, r.NO_FLY] == [names[c, o] / r.n for o in ("VFR", "IFR", "NO FLY ICING", "NO FLY")]
        assert r.can_fly == (names[c, "VFR"] + names[c, "IFR"]) / r.n
    assert not cells
    counts = Counter((c, r["vfr_class"]) for r in flown for c in (cell(r), (r["sector"], None, None)))
    want = {}
    for c in {c for c, _ in counts}:
        for k, (n, name) in enumerate(sorted((-n, name) for (d, name), n in counts.items() if d == c), 1):
            want[c, name] = (-n, k)
    assert {((r.sector, r.month, r.hour), r.vfr_class): (r.n, r.class_rank) for r in reports.class_frequencies(df).collect()} == want


def test_archive_profile(spark):
    files = [f"QA_{y}_METAR.dat" for y in range(2010, 2016)] + ["QA_2010_TAF.dat", "QB_2010_METAR.dat"]
    lines = raw_lines(spark, [(f, k, None, "x") for f in files for k in (1, 2)])
    metar, taf = (lines.filter(F.col("file_name").contains(k)) for k in ("METAR", "TAF"))
    required = spark.createDataFrame([("QA", 1), ("QC", 2)], "icao string, n_sectors bigint")
    got = {(r.icao, r.kind): (r.files, r.few) for r in reports.archive_coverage(archive.scan_reports(metar, taf), required).collect()}
    assert got == {("QA", "METAR"): (6, False), ("QA", "TAF"): (1, True), ("QC", "METAR"): (0, True), ("QC", "TAF"): (0, True)}
    chosen = archive.scan_reports(metar, taf, ["QA", "QZ"], [2010, 2012])
    assert sorted((r.kind, r.icao, r.year, r.seq) for r in chosen.collect()) == [("METAR", "QA", y, k) for y in (2010, 2012) for k in (1, 2)] + [("TAF", "QA", 2010, k) for k in (1, 2)]
    nulls = {r.column_name: (r.nulls, r.row_count) for r in reports.missing_value_profile(lines, lines.columns).collect()}
    assert nulls == {"file_name": (0, 16), "line_no": (0, 16), "ttime": (16, 16), "content": (0, 16)}


def test_configuration_is_cleaned(spark):
    sheet = [
        ("H001_1", " qa; QB ;;qa", " qc", "QA ", "QA", 1, "qa", "QA", "QD;", 3, 2, 1000, 700, 0, "QB", 1500, 600, True),
        ("H002_1", "QB", "QB", "QB", None, 0, "QA", "QA", "QD", 1, 1, 500, 400, 1, "QA", 800, 300, False),
        ("H002_2", "", "QB", "qb", "QB", None, None, None, None, None, None, None, None, None, None, None, None, False),
    ]
    sectors = spark.createDataFrame(sheet, SECTOR_SCHEMA)
    stations = spark.createDataFrame([("QA", 60.0, 25.0)], "icao string, lat double, lon double")
    got = {r.sector: r for r in config.load_dimensions(sectors, stations).collect()}
    one, two, three = (got[s[0]] for s in sheet)
    assert (one.route, one.n_route, one.scene, one.dep_vfr, one.alternates, one.ifr, one.lat) == (["QA", "QB", "QA"], 3, "QC", "QA", ["QD"], True, 60.0)
    assert (one.dep_ifr, one.dest_h, one.cloud_break_min_ft, one.apch, one.apch_wx, one.apch_vis_m) == ("QA", 3, 700, False, None, None)
    blank = ("dep_ifr", "dest_ifr", "dest_h", "alt_h", "cld_ceiling", "cloud_break_min_ft", "apch_wx", "apch_vis_m", "apch_ceiling_ft", "lat")
    assert all(r[c] is None for r in (two, three) for c in blank) and not (two.apch or two.ifr or three.ifr)
    assert {r.sector for r in config.one_way_sectors(sectors).collect()} == {"H002_1", "H002_2"}
    assert {r.icao: r.n_sectors for r in config.required_stations(sectors).collect()} == {"QA": 1, "QB": 3, "QC": 1}


def test_each_tick_takes_the_latest_observation(spark):
    start = datetime(2018, 1, 1, 23, 40)
    minutes = {"QA": [3, 10, 27, 28, 60, 60 * 50], "QB": [5], "QC": [20]}
    seen = [(s, start + timedelta(minutes=m), m, 1, 2, f"{s}{m}") for s, ms in minutes.items() for m in ms]
    df = spark.createDataFrame(seen, "icao string, time timestamp_ntz, vis int, ceil int, base int, metar_msg string")
    want = set()
    for s, ms in minutes.items():
        for tick in range(0, max(ms) + 1, 10):
            if tick >= min(ms):
                m = max(x for x in ms if x <= tick)
                want.add((s, start + timedelta(minutes=tick), start + timedelta(minutes=m), m, 1, 2, f"{s}{m}"))
    got = list(map(tuple, weather.resample_asof(df).collect()))
    assert len(got) == len(want) and set(got) == want


def test_observations_meet_forecasts_of_the_same_time_only(spark):
    t = datetime(2018, 1, 1, 0, 20)
    names = ("temp", "vis", "rvr", "ceil", "base", "time_of_day")
    seen = spark.createDataFrame([("QA", t, 1, 2, 3, 4, 5, 0, "a"), ("QA", t + timedelta(minutes=5), 1, 2, 3, 4, 5, None, "b"), ("QB", t, 1, 2, 3, 4, 5, 0, "c")], f"icao string, time timestamp_ntz, {', '.join(f'{n} int' for n in names)}, metar_msg string")
    said = spark.createDataFrame([("QA", t, *range(18), "taf"), ("QC", t, *range(18), "taf")], f"icao string, time timestamp_ntz, {', '.join(f'{c} int' for c in weather.FORECAST_VALUES)}, taf_msg string")
    got = {r.metar_msg: r for r in weather.weather_join(seen, said).collect()}
    assert [got["a"][c] for c in weather.FORECAST_VALUES] == list(range(18)) and got["a"].taf_msg == "taf"
    assert (got["a"].temp, got["a"].metar_vis, got["a"].metar_rvr, got["a"].metar_ceil, got["a"].metar_base) == (1, 2, 3, 4, 5)
    assert len(got) == 3 and all(got[k][c] is None for k in "bc" for c in (*weather.FORECAST_VALUES, "taf_msg"))


def test_observations_meet_the_span_of_ticks_that_holds(spark):
    t = datetime(2018, 1, 1, 0, 10)
    names = ("temp", "vis", "rvr", "ceil", "base", "time_of_day")
    minutes = (0, 20, 25, 30, 40)  # before the span, on its ticks, between two of them, at its end, after it
    seen = [("QA", t + timedelta(minutes=m - 10), 1, 2, 3, 4, 5, 0, str(m)) for m in minutes]
    seen = spark.createDataFrame(seen, f"icao string, time timestamp_ntz, {', '.join(f'{n} int' for n in names)}, metar_msg string")
    values = ", ".join(f"{c} int" for c in weather.FORECAST_VALUES)
    said = spark.createDataFrame([("QA", t, t + timedelta(minutes=20), *range(18), "taf")], f"icao string, time timestamp_ntz, until timestamp_ntz, {values}, taf_msg string")
    got = {r.metar_msg: r.taf_msg for r in weather.weather_join(seen, said).collect()}
    assert got == {"0": None, "20": "taf", "25": None, "30": "taf", "40": None}


def test_spans_are_found_hour_by_hour_too(spark):
    t = datetime(2018, 1, 1, 22, 0)
    seen = [("QA", t + timedelta(minutes=m), 1, 2, 3, 4, 5, 0, str(m)) for m in range(0, 180, 5)]
    names = ("temp", "vis", "rvr", "ceil", "base", "time_of_day")
    seen = spark.createDataFrame(seen, f"icao string, time timestamp_ntz, {', '.join(f'{n} int' for n in names)}, metar_msg string")
    spans = [(0, 0), (10, 50), (60, 60), (70, 90), (120, 120)]
    said = [("QA", t + timedelta(minutes=a), t + timedelta(minutes=b), *range(18), f"{a}") for a, b in spans]
    said = spark.createDataFrame(said, f"icao string, time timestamp_ntz, until timestamp_ntz, {', '.join(f'{c} int' for c in weather.FORECAST_VALUES)}, taf_msg string")
    got = {int(r.metar_msg): r.taf_msg for r in weather.weather_join(seen, said, hourly=True).collect()}
    assert got == {m: next((str(a) for a, b in spans if a <= m <= b and m % 10 == 0), None) for m in range(0, 180, 5)}
