"""Day, sunset and night from the sun's position; the station position is made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from flightwx.functions import solar
from flightwx.operators import daylight


def test_solar_time_of_day_cases(spark):
    stations = spark.createDataFrame([("QHEL", 60.3183, 24.9497)], "icao string, lat double, lon double")
    cases = {
        "06:29": 0, "12:20": 0, "13:19": 0,
        "13:21": 1, "13:49": 1,
        "06:27": 2, "13:51": 2, "15:00": 2,
    }
    rows = [("QHEL", datetime.fromisoformat(f"2022-01-01 {hm}:00")) for hm in cases]
    obs = spark.createDataFrame(rows, "icao string, time timestamp_ntz")
    got = {r.time.strftime("%H:%M"): r.time_of_day for r in daylight.with_solar_time_of_day(obs, stations).collect()}
    assert got == cases


def test_unknown_station_has_no_time_of_day(spark):
    stations = spark.createDataFrame([("QHEL", 60.3183, 24.9497)], "icao string, lat double, lon double")
    obs = spark.createDataFrame([("QXXX", datetime(2022, 1, 1, 12))], "icao string, time timestamp_ntz")
    assert daylight.with_solar_time_of_day(obs, stations).first().time_of_day is None


def test_calendar_and_calendar_tagging(spark):
    stations = spark.createDataFrame([("QHEL", 60.3183, 24.9497)], "icao string, lat double, lon double")
    cal = daylight.twilight_calendar(stations).cache()
    first_day = sorted((r.time, r.twil) for r in cal.filter("time < timestamp_ntz'2018-01-02 00:00:00'").collect())
    assert [t for _, t in first_day] == [1, 0]
    dawn, dusk = first_day[0][0], first_day[1][0]
    assert datetime(2018, 1, 1, 6, 20) < dawn < datetime(2018, 1, 1, 6, 40)
    assert datetime(2018, 1, 1, 14, 10) < dusk < datetime(2018, 1, 1, 14, 30)
    obs = spark.createDataFrame(
        [
            ("QHEL", datetime(2020, 1, 1, 12, 0)),
            ("QHEL", datetime(2016, 1, 1, 3, 0)),
            ("QXXX", datetime(2020, 1, 1, 12, 0)),
        ],
        "icao string, time timestamp_ntz",
    )
    got = {(r.icao, r.time): r.time_of_day for r in daylight.with_time_of_day(obs, cal, station_count=1).collect()}
    assert got[("QHEL", datetime(2020, 1, 1, 12, 0))] == 0
    assert got[("QHEL", datetime(2016, 1, 1, 3, 0))] == 2
    assert got[("QXXX", datetime(2020, 1, 1, 12, 0))] is None


def test_exact_dawn_is_night_and_leap_day_reads_as_first_of_march(spark):
    stations = spark.createDataFrame([("QHEL", 60.3183, 24.9497)], "icao string, lat double, lon double")
    cal = daylight.twilight_calendar(stations).cache()
    dawn = min(r.time for r in cal.filter("twil = 1").collect())
    march_first = sorted(r.time for r in cal.filter("twil = 1 and month(time) = 3 and day(time) = 1").collect())[0]
    obs = spark.createDataFrame(
        [("QHEL", dawn.replace(year=2020)), ("QHEL", march_first.replace(year=2020, month=2, day=29))],
        "icao string, time timestamp_ntz",
    )
    got = [r.time_of_day for r in daylight.with_time_of_day(obs, cal, station_count=1).orderBy("time").collect()]
    assert got == [2, 2]


def test_twilight_of_a_few_minutes_is_found(spark):
    """Where the midsummer sun only just dips below the twilight altitude, as a scan of every minute shows."""
    stations = spark.createDataFrame([(f"Q{i:03d}", 60.56 + i * 0.0004, 25.0) for i in range(20)], "icao string, lat double, lon double")
    start = F.lit("2018-06-15 00:00:00").cast("timestamp_ntz")
    minutes = stations.select("*", F.explode(F.sequence(F.lit(0), F.lit(14 * 1440))).alias("m"))
    minutes = minutes.withColumn("time", F.timestamp_add("MINUTE", F.col("m"), start))
    n = solar.days_since_j2000(F.col("time"))
    lat, lon = F.col("lat"), F.col("lon")
    now, before = solar.is_light(n, lat, lon), solar.is_light(n - F.lit(1 / 1440), lat, lon)
    want = sorted((r.icao, r.time) for r in minutes.filter("m > 0").filter(now != before).select("icao", "time").collect())
    found = daylight.twilight_calendar(stations).filter((F.col("time") > start) & (F.col("time") <= F.timestamp_add("DAY", F.lit(14), start)))
    assert sorted((r.icao, r.time) for r in found.select("icao", "time").collect()) == want
    assert any(a[0] == b[0] and (b[1] - a[1]).total_seconds() < 300 for a, b in zip(want, want[1:]))
