"""Worst-case forecast values against a direct, tick-by-tick statement of the rules.

The forecasts are made up for the test. The reference below walks hours one
by one to resolve validity and folds the groups exactly as the rules read,
which is a different route from the column expressions under test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from flightwx.operators import decode, forecast

from .conftest import raw_lines

FORECASTS = [
    ("2018-01-31 11:30:00", "QABC 311130Z 3112/0112 12010KT 5000 SCT008 BKN015 TEMPO 3114/3116 2000 BKN005 BECMG 3113/3114 8000 FEW004 OVC030 TEMPO 3118/3120 9000 BKN020="),
    ("2018-01-31 14:30:00", "QABC 311430Z 3115/0115 12010KT 4000 BKN010 PROB30 TEMPO 3116/3124 0800 VV001 BECMG 0100/0102 SCT012 FM010300 9999 NSC="),
    ("2018-01-31 17:30:00", "QABC 311730Z 3118/0118 12010KT 9999 NSC BECMG 3119/3121 3000 BKN007 TEMPO 0102/0105 1500="),
    ("2018-01-31 17:30:00", "QABC 311730Z AMD 3118/0118 12010KT 9999 FEW040 TEMPO 3120/3122 3000 SCT009="),
    ("2018-01-31 20:30:00", "QABC 312030Z NIL="),
]


def _hours(t, h):
    return t + timedelta(hours=h)


def _start(t, day, hour):
    t0 = t.replace(minute=0, second=0)
    for k in range(-29, 30):
        c = t0 + timedelta(hours=k)
        if c.day == day and c.hour == hour:
            return c
    return None


def _end(s, day, hour):
    if s is None:
        return None
    c = s
    for _ in range(24 * 70):
        if hour == 24:
            if (c - timedelta(days=1)).day == day and c.hour == 0 and c >= s:
                return c
        elif c.day == day and c.hour == hour:
            return c
        c += timedelta(hours=1)
    return None


def _grade(g, value, main_value, t, u):
    if value is None:
        return None
    s = _start(t, g["start_day"], g["start_hour"])
    e = _end(s, g["end_day"], g["end_hour"])
    if s is None or e is None:
        return 0
    worse = value < (main_value if main_value is not None else 10001)

    def cover():
        if s <= t and e >= u:
            return 2
        if (s < u and e > t) or (s >= t and e <= u):
            return 1
        return 0

    if g["kind"] == "MAIN" or (g["kind"] == "TEMPO" and worse):
        return cover()
    if g["kind"] == "TEMPO":
        return 0
    if e <= t:
        return 2
    return 1 if worse and s < u else 0


def _worst(groups, field, t, u):
    main = groups[0]
    if _grade(main, main[field], main[field], t, u) != 2:
        return None
    v = main[field]
    for g in groups[1:]:
        gr = _grade(g, g[field], main[field], t, u)
        if gr == 2:
            v = g[field]
        elif gr == 1:
            v = min(v, g[field])
    return v


def _base(groups, ceil, t, u):
    if ceil is None:
        return None
    main = groups[0]
    b = min(ceil, main["low"]) if main["low"] is not None else ceil
    for g in groups[1:]:
        value = min(ceil, g["low"]) if g["low"] is not None else ceil
        probe = dict(g)
        if _grade(probe, value, b, t, u) == 2:
            return ceil
    return b


@pytest.fixture(scope="module")
def computed(spark):
    rows = [("QABC_2018_TAF.dat", i + 1, ttime, msg) for i, (ttime, msg) in enumerate(FORECASTS)]
    taf = raw_lines(spark, rows)
    latest = forecast.latest_forecast(taf)
    ticks = forecast.forecast_grid(forecast.with_resolved_groups(latest))
    worst = {r.time: r for r in forecast.worst_case_forecast(ticks).collect()}
    grid = {r.time: r.content for r in forecast.forecast_grid(latest).collect()}
    groups = {}
    for r in decode.decode_forecasts(taf).collect():
        groups.setdefault(r.msg, []).append(r.asDict())
    return worst, grid, groups


def test_grid_carries_latest_line(computed):
    worst, grid, _ = computed
    first = datetime(2018, 1, 31, 11, 30)
    last = datetime(2018, 1, 31, 20, 30)
    assert min(grid) == first and max(grid) == last
    assert len(grid) == (last - first) // timedelta(minutes=10) + 1
    assert grid[datetime(2018, 1, 31, 17, 40)] == FORECASTS[3][1]
    assert set(worst) == set(grid)


def test_worst_case_matches_rules(computed):
    worst, grid, groups = computed
    for t, content in grid.items():
        gs = sorted(groups.get(content, []), key=lambda g: g["pos"])
        row = worst[t]
        for h in range(6):
            u = _hours(t, h)
            if not gs:
                want = (None, None, None)
            else:
                vis = _worst(gs, "vis", t, u)
                ceil = _worst(gs, "ceil", t, u)
                want = (vis, ceil, _base(gs, ceil, t, u))
            got = (row[f"taf{h}h_vis"], row[f"taf{h}h_ceil"], row[f"taf{h}h_base"])
            assert got == want, (t, h, content)


def test_values_never_rise_with_horizon(computed):
    worst, _, _ = computed
    for row in worst.values():
        for m in ("vis", "ceil"):
            vals = [row[f"taf{h}h_{m}"] for h in range(1, 6)]
            known = [v for v in vals if v is not None]
            assert known == sorted(known, reverse=True) or None in vals


def test_start_hour_24_never_resolves_but_end_hour_24_is_midnight(spark):
    # Made-up forecasts: the first starts at "hour 24", the second ends at hour 24.
    rows = [
        ("QABC_2018_TAF.dat", 1, "2018-02-01 20:30:00", "QABC 012030Z 0124/0218 12010KT 5000 BKN010="),
        ("QABD_2018_TAF.dat", 1, "2018-02-01 20:30:00", "QABD 012030Z 0121/0124 12010KT 5000 BKN010="),
    ]
    latest = forecast.latest_forecast(raw_lines(spark, rows))
    got = {r.icao: r.groups[0] for r in forecast.with_resolved_groups(latest).collect()}
    assert got["QABC"]["s"] is None
    assert got["QABD"]["s"] == datetime(2018, 2, 1, 21) and got["QABD"]["e"] == datetime(2018, 2, 2, 0)


def test_coverage_grades_every_group(spark, computed):
    _, grid, groups = computed
    rows = [("QABC_2018_TAF.dat", i + 1, ttime, msg) for i, (ttime, msg) in enumerate(FORECASTS)]
    ticks = forecast.forecast_grid(forecast.with_resolved_groups(forecast.latest_forecast(raw_lines(spark, rows))))
    got = {(r.time, r.h, r.pos): (r.kind, r.grade_vis, r.grade_ceil) for r in forecast.forecast_coverage(ticks).collect()}
    want = {}
    for t, content in grid.items():
        main = groups.get(content, [{}])[0]
        for g in groups.get(content, []):
            for h in range(6):
                grades = (_grade(g, g[m], main[m], t, _hours(t, h)) for m in ("vis", "ceil"))
                want[t, h, g["pos"]] = (g["kind"], *grades)
    assert got == want


@pytest.mark.parametrize("first", ["11:30:00", "11:33:20", "12:00:00"])
def test_values_spread_from_hours_equal_those_of_each_tick(spark, first):
    rows = [("QABC_2018_TAF.dat", i + 1, ttime.replace("11:30:00", first), msg) for i, (ttime, msg) in enumerate(FORECASTS)]
    latest = forecast.latest_forecast(raw_lines(spark, rows))
    lines = forecast.carried_forecasts(latest)
    got = forecast.worst_case_of_carried(forecast.with_resolved_groups(lines))
    want = forecast.worst_case_forecast(forecast.forecast_grid(forecast.with_resolved_groups(latest)))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert want.count() > 0
