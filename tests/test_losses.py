"""Lost decisions, limiting stations, grounded spells and forecast checks on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from flightwx.operators import verification

from .conftest import raw_lines
from .test_sectors import wx

START = datetime(2018, 6, 1, 22, 20)
ROLES = "sector string, role string, pos int, icao string, n_stations int"


def at(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


def route(spark):
    return spark.createDataFrame([("S", "route", 0, "QA1", 2), ("S", "route", 1, "QA2", 2)], ROLES)


def test_forecast_is_held_against_the_worst_weather_of_the_flight(spark):
    good, bad, taf = (9999, 2001, 9999, 9999), (500, 2001, 100, 100), (9999, 9999, 9999)
    # Good at both ends of a two-hour flight over midnight, bad in between; nothing one hour after the start.
    rows = [("QA1", at(0), 10, *good, *taf, 0), ("QA1", at(90), 10, *bad, *taf, 0), ("QA1", at(120), 10, *good, *taf, 0)]
    got = {(r.h, r.minimum): tuple(r)[3:] for r in verification.forecast_verification(wx(spark, rows)).collect()}
    assert {h for h, _ in got} == {0, 2}
    assert got[0, "vfr_3000"] == (3, 2, 1, 0, 0)
    assert got[2, "vfr_3000"] == (1, 0, 1, 0, 0)


def test_only_amendments_that_alter_a_value_count_as_changes(spark):
    name = "QA1_2018_TAF.dat"
    first = "QA1 010530Z 0106/0206 18010KT 9999 BKN020="
    lines = [
        (name, 1, "2018-06-01 05:30:00", first),
        (name, 2, "2018-06-01 05:30:00", first.replace("9999", "0800")),
        (name, 3, "2018-06-01 08:30:00", first.replace("010530Z 0106/0206", "010830Z 0109/0209")),
        (name, 4, "2018-06-01 08:30:00", first.replace("010530Z 0106/0206", "010830Z 0109/0209").replace("18010KT", "20010KT")),
        (name, 5, "2018-06-01 11:30:00", first.replace("010530Z 0106/0206", "011130Z 0112/0212")),
        (name, 6, "2018-06-01 11:30:00", first.replace("010530Z 0106/0206", "011130Z 0112/0212")),
    ]
    assert [tuple(r) for r in verification.forecast_amendment_effect(raw_lines(spark, lines)).collect()] == [("QA1", 6, 3, 2, 1, 0.5)]
