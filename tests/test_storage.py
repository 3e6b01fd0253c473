"""Stream ingest restarts and station partition refreshes, on small made-up archives."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from flightwx.operators import daylight, decode, forecast
from flightwx.plans import jobs
from flightwx.plans.stages import OBSERVATION_TABLE_COLUMNS
from flightwx.sources.store import read_station_table, write_station_table
from flightwx.streaming.ingest import ingest_forecast_stream, ingest_observation_stream

from .conftest import raw_lines

# Made-up observation lines: a correction (same time, later line) and a repeat arrive in later files.
PARTS = [
    [
        ("QAAA_2018_METAR.dat", 1, "2018-01-01 00:20:00", "QAAA 010020Z 9999 BKN010 05/01 Q1010="),
        ("QBBB_2018_METAR.dat", 1, "2018-01-01 00:20:00", "QBBB 010020Z 4000 OVC005 01/00 Q1010="),
    ],
    [
        ("QAAA_2018_METAR.dat", 2, "2018-01-01 00:50:00", "QAAA 010050Z 8000 SCT020 05/01 Q1010="),
        ("QAAA_2018_METAR.dat", 3, "bad", "QAAA 010120Z 8000 SCT020 05/01 Q1010="),
    ],
    [
        ("QAAA_2018_METAR.dat", 9, "2018-01-01 00:20:00", "QAAA 010020Z 2000 BKN004 05/01 Q1010="),
        ("QBBB_2018_METAR.dat", 1, "2018-01-01 00:20:00", "QBBB 010020Z 4000 OVC005 01/00 Q1010="),
    ],
]

STATIONS = "icao string, lat double, lon double"


def _rows(df):
    return sorted(tuple(r) for r in df.select(*OBSERVATION_TABLE_COLUMNS).collect())


def test_stream_ingest_upserts_and_restarts(spark):
    stations = spark.createDataFrame([("QAAA", 61.0, 25.0), ("QBBB", 62.0, 26.0)], STATIONS)
    source = tempfile.mkdtemp(prefix="flightwx-src-")
    out = tempfile.mkdtemp(prefix="flightwx-ingest-")
    for i, part in enumerate(PARTS[:2]):
        raw_lines(spark, part).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    # The source folder takes one file per part; copy them flat so the stream sees files arriving.
    flat = tempfile.mkdtemp(prefix="flightwx-flat-")

    def publish(i):
        files = [f for f in os.listdir(os.path.join(source, f"part{i}")) if f.endswith(".parquet")]
        os.replace(os.path.join(source, f"part{i}", files[0]), os.path.join(flat, f"lines{i}.parquet"))

    publish(0)
    publish(1)
    first = ingest_observation_stream(spark, flat, stations, out, pattern="*.parquet", max_files_per_trigger=1)
    assert len(_rows(first)) == 3
    raw_lines(spark, PARTS[2]).coalesce(1).write.parquet(os.path.join(source, "part2"))
    publish(2)
    again = ingest_observation_stream(spark, flat, stations, out, pattern="*.parquet", max_files_per_trigger=1)
    whole = raw_lines(spark, [line for part in PARTS for line in part])
    batch = daylight.with_time_of_day(decode.observations(whole), daylight.twilight_calendar(stations), station_count=2)
    assert _rows(again) == _rows(batch)
    assert {r.vis for r in again.filter("icao = 'QAAA' and minute(time) = 20").collect()} == {2000}
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.filter(F.col("reason") == "bad_time").count() == 1


# Made-up forecasts: an amendment, an issue that shortens the one before, one after a gap, an earlier one off the grid.
FORECAST_PARTS = [
    [
        ("QAAA_2018_TAF.dat", 1, "2018-01-31 11:30:00", "QAAA 311130Z 3112/0112 5000 BKN015 TEMPO 3114/3116 2000 BKN005="),
        ("QAAA_2018_TAF.dat", 2, "2018-01-31 23:30:00", "QAAA 312330Z 0100/0124 8000 BKN020="),
        ("QBBB_2018_TAF.dat", 1, "2018-03-05 11:30:00", "QBBB 051130Z 0512/0612 9999 NSC="),
        ("QCCC_2018_TAF.dat", 1, "2018-03-05 11:30:00", "QCCC 051130Z 0512/0612 9999 NSC="),
    ],
    [
        ("QAAA_2018_TAF.dat", 3, "2018-04-10 11:30:00", "QAAA 101130Z 1012/1112 3000 OVC007="),
        ("QAAA_2018_TAF.dat", 4, "2018-01-31 17:30:00", "QAAA 311730Z 3118/0118 7000 BKN012="),
        ("QBBB_2018_TAF.dat", 2, None, "QBBB 051130Z 0512/0612 9999 NSC="),
    ],
    [
        ("QAAA_2018_TAF.dat", 5, "2018-01-31 11:30:00", "QAAA 311130Z AMD 3112/0112 1000 BKN003="),
        ("QBBB_2018_TAF.dat", 3, "2018-02-05 11:35:00", "QBBB 051135Z 0512/0612 4000 BKN009="),
        ("QBBB_2018_TAF.dat", 4, "2018-02-05 23:35:00", "QBBB 052335Z 0600/0624 4000 BKN009="),
    ],
]


def _written(folder):
    """When each partition's files were last written."""
    found = {}
    for path, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                found.setdefault(os.path.relpath(path, folder), set()).add(f)
    return found


def test_forecast_stream_rewrites_only_changed_months(spark, tmp_path):
    source, out = str(tmp_path / "lines"), str(tmp_path / "ingest")
    for k, part in enumerate(FORECAST_PARTS):
        before = _written(f"{out}/table")
        raw_lines(spark, part).coalesce(1).write.mode("append").parquet(source)
        got = ingest_forecast_stream(spark, source, out, pattern="*.parquet")
        lines = raw_lines(spark, [line for p in FORECAST_PARTS[: k + 1] for line in p])
        ticks = forecast.forecast_grid(forecast.with_resolved_groups(forecast.latest_forecast(lines)))
        want = forecast.worst_case_forecast(ticks)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        after = _written(f"{out}/table")
        changed = {p for p in after if after[p] != before.get(p)}
        if k == 1:  # the gap keeps March free of forecasts
            assert changed == {"icao=QAAA/month=2018-01", "icao=QAAA/month=2018-02", "icao=QAAA/month=2018-04"}
        if k == 2:  # an earlier first issue moves the grid, so the issue in March is no longer on it
            assert changed == {"icao=QAAA/month=2018-01", "icao=QBBB/month=2018-02", "icao=QBBB/month=2018-03"}
    assert spark.read.parquet(f"{out}/rejects").filter("reason = 'bad_time'").count() == 1


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    source, out = str(tmp_path / "lines"), str(tmp_path / "ingest")
    for part in FORECAST_PARTS:
        raw_lines(spark, part).coalesce(1).write.mode("append").parquet(source)
        want = ingest_forecast_stream(spark, source, out, pattern="*.parquet").collect()
    for name in os.listdir(f"{out}/checkpoint/commits"):
        if name.strip(".").startswith("2"):  # as if the query had stopped before it noted the last batch as done
            os.remove(f"{out}/checkpoint/commits/{name}")
    again = ingest_forecast_stream(spark, source, out, pattern="*.parquet").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, want), key=str)


def test_streams_take_a_table_stored_as_a_file_or_a_folder(spark, tmp_path):
    lines = [line for part in PARTS for line in part]
    stations = spark.createDataFrame([("QAAA", 61.0, 25.0)], STATIONS)
    raw_lines(spark, lines).coalesce(1).write.parquet(str(tmp_path / "folder" / "metar_raw.parquet"))
    single = tmp_path / "single"
    single.mkdir()
    part = next((tmp_path / "folder" / "metar_raw.parquet").glob("part-*.parquet"))
    (single / "metar_raw.parquet").write_bytes(part.read_bytes())
    (single / "taf_raw.parquet").write_text("another table beside it")
    results = []
    for folder in ("folder", "single"):
        stations.write.parquet(str(tmp_path / folder / "stations.parquet"))
        results.append(_rows(jobs.report_stream_ingest(spark, str(tmp_path / folder))))
    assert results[0] == results[1]
    assert len(results[0]) == 3


def test_loads_update_a_given_table_station_by_station(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    counts = {(r.target, r.icao): r.row_count for r in jobs.build_weather_tables(spark, folder, table=f"{tmp_path}/all").collect()}
    stations = sorted({icao for _, icao in counts})[:3]
    for station in [*stations, stations[0]]:  # a repeated load replaces the station's rows
        own = {(r.target, r.icao): r.row_count for r in jobs.build_weather_tables(spark, folder, [station], f"{tmp_path}/single").collect()}
        assert own == {k: n for k, n in counts.items() if k[1] == station}
    for name in ("observations", "forecasts"):
        whole, single = (spark.read.parquet(f"{tmp_path}/{t}/{name}") for t in ("all", "single"))
        whole = whole.filter(F.col("icao").isin(stations))
        assert single.count() == whole.count()
        assert single.exceptAll(whole.select(single.columns)).count() == 0
    before = jobs.observation_archive_load(spark, folder, table=f"{tmp_path}/single").count()
    assert before == sum(n for (target, _), n in counts.items() if target == "observations")
    after = jobs.observation_archive_load(spark, folder, ["ZZZZ", stations[0]], f"{tmp_path}/single")
    assert after.count() == before
    assert jobs.observation_archive_load(spark, folder, ["ZZZZ"]).count() == 0
