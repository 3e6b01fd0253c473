"""Instrument-flight criteria and rule cascades against a plain restatement of the rules, row by row.

The weather is made up: every value lies at, just below or well off a limit,
and any of them may be missing.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from flightwx.operators import cascade, ifr, sectors, weather
from flightwx.operators.reports import VFR_CLASSES
from flightwx.sources import config

from .test_sectors import IFR_RULES, SECTOR_SCHEMA, VFR_RULES, wx

TIMES = [datetime(2018, 1, 1) + timedelta(hours=5 * k) for k in range(250)]
STATIONS = ("QA", "QB", "QC", "QD", "QE")
COLUMNS = ("icao", "time", "temp", "vis", "rvr", "ceil", "base", "taf_vis", "taf_ceil", "taf_base", "tod")
# sector, scene, terminal, instrument flight, its ends, alternates, minima of cloud break, approach with its minima, forecasts used
SECTORS = [
    ("H001_1", "QA;QB", "QB", "QA", "QA", 1, "QC", "QA", " QD ; QE;QD;", 3, 2, 1000, 700, 1, "QB", 1500, 600, True),
    ("H001_2", "QB", "QE", "QB", "QB", 1, "QB", "QB", "QA", 0, 0, 500, 400, 0, "QA", 800, 300, False),
    ("H002_1", "QC", "QC", "QC", "QC", 0, "QA", "QA", "QA", 1, 1, 500, 400, 1, "QA", 800, 300, True),
]
CONF = {s[0]: dict(scene=s[2], term=s[4], ifr=s[5] == 1, dep=s[6], dest=s[7], alts=[a.strip() for a in s[8].split(";") if a.strip()], ceiling=s[11], low=s[12], apch=(s[14], s[15], s[16]) if s[13] else None, taf=s[17]) for s in SECTORS}


def pick(rng, *values, missing=0.04):
    return None if rng.random() < missing else rng.choice(values)


def ge(value, limit):
    return None if value is None else value >= limit


def every(*values):
    return False if False in values else None if None in values else True


def some(*values):
    return True if True in values else None if None in values else False


@pytest.fixture(scope="module")
def made(spark):
    rng = random.Random(7)
    rows = []
    for icao, t in product(STATIONS, TIMES):
        if rng.random() < 0.93:
            vis = lambda: pick(rng, 249, 333, 450, 499, 500, 600, 899, 900, 2000, 2999, 3000, 9999, 9999)
            ceil = lambda: pick(rng, 300, 399, 400, 500, 699, 700, 1000, 1200, 9999, 9999)
            rows.append((icao, t, pick(rng, 1, 2, 6, 7, 15, 15), vis(), pick(rng, 499, 500, 899, 900, 2001, 2001), ceil(), ceil(), vis(), ceil(), ceil(), pick(rng, 0, 0, 1, 2)))
    keys = list(product((0, 1), repeat=6))
    rules = {k: (rng.choice(VFR_CLASSES), rng.randrange(2)) for k in keys if rng.random() < 0.9}
    three = {(*k[:5], tod): (rng.choice(VFR_CLASSES), rng.randrange(2)) for k in keys for tod in range(3) if rng.random() < 0.9}
    table = [(s, *k, None, *v) for s, r in (("VFR0", rules), ("VFR0_3STATE", three)) for k, v in r.items()]
    sheet = spark.createDataFrame(SECTORS, SECTOR_SCHEMA)
    data = {
        "weather": wx(spark, rows),
        "dims": config.clean_sectors(sheet),
        "roles": config.sector_stations(sheet),
        "rules": config.load_decision_tables(spark.createDataFrame(table, VFR_RULES), spark.createDataFrame([], IFR_RULES)),
    }
    return data, {(r[0], r[1]): dict(zip(COLUMNS, r)) for r in rows}, rules, three


def found(df):
    """All rows as dictionaries, by sector and time."""
    rows = df.collect()
    out = {(r.sector, r.time): r.asDict() for r in rows}
    assert len(out) == len(rows) > 0
    return out


def complete(reports):
    """Only reports with visibility, ceiling and cloud base count for visual flight."""
    return {k: r for k, r in reports.items() if None not in (r["vis"], r["ceil"], r["base"])}


def tiers(rows):
    at = lambda v, c: every(*(every(ge(r["vis"], v), ge(r["ceil"], c)) for r in rows))
    return at(3000, 300), at(2000, 400), at(500, 500)


@pytest.fixture(scope="module")
def decided(made):
    """Sector decisions, which have tests of their own."""
    data, *_ = made
    flags = weather.station_vfr_flags(data["weather"])
    observed = sectors.sector_vfr_observed(flags, data["roles"], data["rules"])
    scene = sectors.onscene_vfr(flags, data["roles"], observed, data["rules"])
    return sectors.sector_vfr(flags, data["roles"], data["rules"]), observed, scene


def test_scene_labels(made, decided):
    _, reports, rules, _ = made
    _, observed, scene = decided
    known, want = complete(reports), {}
    for (sector, t), row in found(observed).items():
        r = known.get((CONF[sector]["scene"], t))
        if r is None:
            continue
        high, middle, low = tiers([r])
        night = every(ge(r["vis"], 3000), ge(r["ceil"], 1200))
        key = (high, some(high, middle), some(high, middle, low), night, every(night, None if r["base"] is None else r["base"] < 1200), row["night"])
        want[sector, t] = rules.get(key, (None, None))
    assert {k: (r["vfr_label"], r["vfr_ok"]) for k, r in found(scene).items()} == want


def test_three_state_decisions(made):
    data, reports, _, three = made
    known, want = complete(reports), {}
    for sector, t in product(CONF, TIMES):
        route = [known.get((s, t)) for s in {"H001_1": ("QA", "QB"), "H001_2": ("QB",), "H002_1": ("QC",)}[sector]]
        tods = [r["tod"] for r in route if r and r["tod"] is not None]
        if None in route or not tods:
            continue
        high, middle, low = tiers(route)
        night = every(*(every(ge(r["vis"], 3000), ge(r["base"], 1200)) for r in route))
        few = every(*(every(ge(r["vis"], 3000), ge(r["ceil"], 1200)) for r in route))
        want[sector, t] = (high, night, few, max(tods))
    got = found(sectors.sector_vfr_three_state(data["weather"], data["roles"], data["rules"]))
    assert {k: (r["vfr_3000"], r["vfr_night"], r["vfr_night_few_cloud"], r["time_of_day"]) for k, r in got.items()} == want
    for r in got.values():
        key = tuple(r[k] for k in (*config.VFR_KEYS, "time_of_day"))
        assert (r["vfr_label"], r["vfr_ok"]) == three.get(key, (None, None))


def alternate(r):
    f = 2 if r["tod"] else 1.5
    minima = every(ge(r["rvr"], 900), ge(r["ceil"], 400), ge(None if r["taf_vis"] is None else r["taf_vis"] * f, 900), ge(r["taf_ceil"], 400))
    t7, t2 = ge(r["temp"], 7), ge(r["temp"], 2)
    return minima, t7, every(t7, minima), t2, every(t2, minima)


def all_alternates(reports):
    """The five sector-wide values and the number of alternates, where all of them are known."""
    out = {}
    for (sector, c), t in product(CONF.items(), TIMES):
        rows = [reports.get((s, t)) for s in dict.fromkeys(c["alts"])]
        if c["ifr"] and None not in rows:
            values = [some(*v) for v in zip(*map(alternate, rows))]
            tods = [r["tod"] for r in rows if r["tod"] is not None]
            if None not in values and tods:
                out[sector, t] = (len(rows), min(tods) != 0, *values)
    return out


def test_alternates(made):
    data, reports, *_ = made
    flags = ifr.station_alternate_flags(data["weather"], data["dims"], data["roles"])
    names = ("alt_min", "t7", "alt_min7", "t2", "alt_min2")
    got = {(r.sector, r.icao, r.time): tuple(r[n] for n in names) for r in flags.collect()}
    want = {(s, a, t): alternate(reports[a, t]) for s, c in CONF.items() if c["ifr"] for a in c["alts"] for t in TIMES if (a, t) in reports}
    assert got == want
    got = found(ifr.sector_alternates(flags, data["roles"]))
    assert {k: tuple(r[n] for n in ("n", "night", *names)) for k, r in got.items()} == all_alternates(reports)


def test_instrument_flight_criteria(made, decided):
    data, reports, *_ = made
    planned, observed, scene = decided
    alternates = ifr.sector_alternates(ifr.station_alternate_flags(data["weather"], data["dims"], data["roles"]), data["roles"])
    got = found(ifr.ifr_criteria(data["weather"], data["dims"], data["roles"], planned, observed, alternates, scene))
    decisions, others, labels = (found(planned), found(observed)), all_alternates(reports), found(scene)
    want = {}
    for (sector, c), t in product(CONF.items(), TIMES):
        base = decisions[0 if c["taf"] else 1].get((sector, t))
        dest, dep, at, apch = (reports.get((s, t)) for s in (c["dest"], c["dep"], c["scene"], (c["apch"] or [c["scene"]])[0]))
        if not c["ifr"] or None in (base, dest, dep, at, apch) or (sector, t) not in others or (sector, t) not in labels:
            continue
        f = 2 if base["night"] else 1.5
        limit = every(ge(dest["rvr"], 500), ge(dep["rvr"], 500))
        if c["taf"]:
            limit = every(limit, ge(dest["taf_vis"] and dest["taf_vis"] * f, 500), dep["taf_vis"] is None or dep["taf_vis"] * f >= 500)
        _, _, alt, alt_t7, alt7, alt_t2, alt2 = others[sector, t]
        t7, t2 = (every(ge(dest["temp"], x), ge(dep["temp"], x), a) for x, a in ((7, alt_t7), (2, alt_t2)))
        label = labels[sector, t]["vfr_label"]
        if None in (limit, t7, t2, at["vis"], at["ceil"], label) or (c["apch"] and None in (apch["vis"], apch["ceil"])):
            continue
        want[sector, t] = dict(
            vfr_label=base["vfr_label"], night=base["night"], ifr_limit=limit, alternate=alt, t7=t7, alternate7=alt7, t2=t2, alternate2=alt2,
            cld_break=at["ceil"] >= c["ceiling"] and at["vis"] >= 3000, cld_break_apch=at["ceil"] >= c["low"],
            onscene_vfr=label in ("DAY_HEMS_VFR", "NIGHT_HEMS_VFR"),
            apch_min=bool(c["apch"]) and apch["vis"] >= c["apch"][1] and apch["ceil"] >= c["apch"][2],
        )
    assert {k: {n: r[n] for n in next(iter(want.values()))} for k, r in got.items()} == want
    assert {k for k, _ in want} == {"H001_1", "H001_2"}


def test_sectors_without_instrument_flight_meet_no_criteria(made, decided):
    data, *_ = made
    got = found(ifr.non_ifr_criteria(decided[0], data["dims"]))
    want = {k: r for k, r in found(decided[0]).items() if k[0] == "H002_1"}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert not any(r[c] for c in config.IFR_FLAGS) and None not in [r[c] for c in config.IFR_FLAGS]
        assert (r["vfr_label"], r["night"]) == (want[k]["vfr_label"], want[k]["night"])


def test_cascades(made, spark):
    data, reports, *_ = made
    pairs = cascade.sector_pair_weather(data["weather"], data["dims"])
    seen = found(pairs)
    whole = lambda r, *names: r is not None and None not in [r[n] for n in names]
    for (sector, c), t in product(CONF.items(), TIMES):
        term, at = reports.get((c["term"], t)), reports.get((c["scene"], t))
        complete = whole(term, "temp", "vis", "rvr", "ceil", "base", "taf_vis") and whole(at, "vis", "ceil", "base")
        assert ((sector, t) in seen) == complete
    rng = random.Random(3)
    light = {t: rng.choice((None, 0, 0, 1, 2)) for t in TIMES}
    times = spark.createDataFrame(list(light.items()), "time timestamp_ntz, tod int")
    pairs = pairs.join(times, "time")

    usable = cascade.alternate_weather(data["weather"], data["roles"])
    kept = {(r.icao, r.time) for r in usable.collect()}
    assert kept == {(s, t) for (s, t), r in reports.items() if s in ("QA", "QD", "QE") and whole(r, "temp", "rvr", "ceil", "taf_vis")}
    first = cascade.first_usable_alternate(pairs, data["roles"], usable, data["dims"])
    want = {}
    for sector, t in seen:
        if CONF[sector]["ifr"]:
            f = 1.5 if light[t] == 0 else 2
            rows = [reports[s, t] for s in CONF[sector]["alts"] if (s, t) in kept]
            rows = [r for r in rows if r["rvr"] >= 900 and r["ceil"] >= 400 and int(r["taf_vis"] * f) >= 900]
            warm = [r["icao"] for r in rows if r["temp"] >= 7]
            want[sector, t] = (warm[0] if warm else None, bool(rows) and not warm)
    chosen = {k: (r["alt"], r["iced"]) for k, r in found(first).items()}
    assert chosen == want

    visual = cascade.cascade_vfr(pairs)
    classes = {k: r["vfr_class"] for k, r in found(visual).items()}
    ruled = cascade.cascade_ifr(pairs, visual, first, data["dims"])
    want = {}
    for (sector, t), r in seen.items():
        if not CONF[sector]["ifr"]:
            continue
        day, f = ("DAY", 1.5) if light[t] == 0 else ("NIGHT", 2)
        sundown = classes[sector, t] == "SUNDOWN BELOW VFR"
        alt, iced = chosen[sector, t]
        if r["term_rvr"] < 500 or int(r["term_taf_vis"] * f) < 500:
            want[sector, t] = f"{day} BELOW IFR"
        elif (r["scene_vis"] < 3000 or r["scene_ceil"] < CONF[sector]["ceiling"]) and not sundown:
            want[sector, t] = f"{day} IFR NO CLOUD BREAK"
        elif r["term_temp"] < 7 or (alt is None and iced):
            want[sector, t] = f"{day} IFR ICING"
        elif alt is None:
            want[sector, t] = f"{day} IFR NO ALTERNATE"
        else:
            want[sector, t] = "DAY HEMS VFR RETURN NIGHT IFR" if sundown else f"{day} HEMS IFR"
    flown = {k: r["ifr_class"] for k, r in found(ruled).items()}
    assert flown == want

    for k, r in found(cascade.flight_outcomes(visual, ruled)).items():
        by_rules = flown.get(k)
        if classes[k] in ("DAY HEMS VFR", "SUNDOWN HEMS VFR", "NIGHT HEMS VFR"):
            outcome = "VFR"
        elif by_rules and (by_rules.endswith("HEMS IFR") or by_rules == "DAY HEMS VFR RETURN NIGHT IFR"):
            outcome = "IFR"
        else:
            outcome = "NO FLY ICING" if by_rules and by_rules.endswith("IFR ICING") else "NO FLY"
        assert (r["vfr_class"], r["ifr_class"], r["outcome"], r["can_fly"]) == (classes[k], by_rules, outcome, outcome in ("VFR", "IFR"))

    simple = found(cascade.cascade_vfr_simple(pairs.withColumnRenamed("tod", "scene_tod")))
    assert simple.keys() == seen.keys()
    for (sector, t), r in seen.items():
        both = lambda v, m, c: min(r["term_vis"], r["scene_vis"]) >= v and min(r[f"term_{m}"], r[f"scene_{m}"]) >= c
        night = light[t] in (1, 2)
        good = both(3000, "base", 1200) if night else both(3000, "ceil", 0) or both(2000, "ceil", 400) or both(500, "ceil", 500)
        assert simple[sector, t]["vfr_class"] == f"{'NIGHT' if night else 'DAY'} {'HEMS' if good else 'NO'} VFR"
