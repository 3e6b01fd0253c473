"""Physical plans: no Python in the hot path, broadcast configuration, partial aggregation, partial top-k."""

from __future__ import annotations

import os
import re
from datetime import datetime

from pyspark.sql import functions as F

from flightwx.functions.solar import altitude_deg
from flightwx.operators import audit, daylight, decode, forecast, sectors, weather
from flightwx.plans import jobs
from flightwx.plans.stages import WeatherStages
from flightwx.sources import config

from .test_audit import _audit_rows
from .test_sectors import IFR_RULES, SECTOR_SCHEMA, VFR_RULES, wx


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sector_decision_plan(spark):
    sect = spark.createDataFrame(
        [("H1_1", "QA1;QA2", "QA1", "QA1", "QA1", 0, None, None, None, None, None, None, None, None, None, None, None, True)],
        SECTOR_SCHEMA,
    )
    w = wx(spark, [("QA1", datetime(2018, 6, 1, 10, 20), 10, 9999, 2001, 9999, 9999, 9999, 9999, 9999, 0)])
    rules = config.load_decision_tables(spark.createDataFrame([], VFR_RULES), spark.createDataFrame([], IFR_RULES))
    plan = _plan(sectors.sector_vfr(weather.station_vfr_flags(w), config.sector_stations(sect), rules))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_min" in plan or "partial_count" in plan


def test_sample_limits_before_the_shuffle(spark):
    plan = _plan(audit.audit_sample_vfr(_audit_rows(spark), seed=3, n_times=20))
    assert "WindowGroupLimit" in plan
    assert "Join" not in plan  # the rows with their messages are read once


def test_audit_evidence_is_taken_from_observations_alone(spark, data_dir):
    stages = WeatherStages(spark, str(data_dir / "sf0.001"))
    stored = {os.path.dirname(f) for f in stages.station_flags_with_measures.inputFiles()}
    assert stored and not any("taf_msg" in spark.read.parquet(f).columns for f in stored)


def test_the_twilight_calendar_writes_the_sun_out_once_a_step(spark):
    places = spark.createDataFrame([("QA", 61.0, 25.0)], "icao string, lat double, lon double")
    once = _plan(places.select(altitude_deg(F.lit(1.0) + F.col("lat"), F.col("lat"), F.col("lon")))).upper().count("ASIN")
    assert 0 < _plan(daylight.twilight_calendar(places)).upper().count("ASIN") <= once * (len(daylight.STEPS_MINUTES) + 1)


def test_the_forecast_archive_is_read_once(spark, data_dir):
    stages = WeatherStages(spark, str(data_dir / "sf0.001"))
    assert _plan(forecast.latest_forecast(stages.tables.taf_raw)).count("FileScan parquet") == 1
    # Everything later starts from the stored current forecasts.
    grid = forecast.with_resolved_groups(forecast.carried_forecasts(stages.latest_forecast))
    assert not any("taf_raw" in f for df in (grid, stages.forecast_ticks) for f in df.inputFiles())


def test_raw_lines_are_not_sorted_before_the_shuffle(spark):
    # A plan is printed from its end to its start: what follows the last Exchange runs before it.
    plan = _plan(decode.observations(spark.createDataFrame([], "file_name string, line_no bigint, ttime string, content string")))
    assert "max_by" in plan and "Exchange" in plan
    before = plan.rsplit("Exchange", 1)[1]
    assert "Sort" not in before and "Aggregate" not in before


def test_decisions_read_a_table_without_messages(spark, data_dir):
    stages = WeatherStages(spark, str(data_dir / "sf0.001"))
    for df in (stages.station_flags, stages.station_alternate_flags, stages.pairs, stages.alternate_weather):
        stored = {os.path.dirname(f) for f in df.inputFiles() if "/stages/" in f}
        assert stored and not any({"metar_msg", "taf_msg"} & set(spark.read.parquet(f).columns) for f in stored)


def test_groups_are_sent_to_python_once_a_line(spark, data_dir):
    stages = WeatherStages(spark, str(data_dir / "sf0.001"))
    lines = forecast.with_resolved_groups(forecast.carried_forecasts(stages.latest_forecast))
    assert "Generate" not in _plan(forecast.worst_case_spans(lines))


def test_the_lines_of_a_day_are_dealt_together(spark):
    # So a sector's stations meet before the next shuffle.
    plan = _plan(decode.observations(spark.createDataFrame([], "file_name string, line_no bigint, ttime string, content string")))
    assert "hashpartitioning(_day#" in plan


def test_the_cascades_share_one_daylight_table(spark, data_dir):
    plan = _plan(WeatherStages(spark, str(data_dir / "sf0.001")).flight_outcomes)
    assert "ASIN" not in plan.upper()


def test_the_sun_is_written_out_once_for_all_moments(spark):
    seen = spark.createDataFrame([], "icao string, time timestamp_ntz")
    places = spark.createDataFrame([("QA", 61.0, 25.0)], "icao string, lat double, lon double")
    once = _plan(places.select(altitude_deg(F.lit(1.0) + F.col("lat"), F.col("lat"), F.col("lon")))).upper().count("ASIN")
    assert 0 < _plan(daylight.with_solar_time_of_day(seen, places)).upper().count("ASIN") <= once


def test_an_alternates_answers_take_one_number_for_each_sector_and_time(spark, data_dir):
    plan = _plan(WeatherStages(spark, str(data_dir / "sf0.001")).sector_alternates)
    assert "partial_bit_or" in plan


def test_spells_deal_rows_before_they_are_repeated_for_each_scenario(spark, data_dir):
    plan = _plan(jobs.grounded_spells(spark, str(data_dir / "sf0.001")))
    assert "REPARTITION_BY_NUM" in plan
    assert not re.search(r"hashpartitioning\([^)]*_day", plan)


def test_a_sectors_decision_takes_one_number_for_all_its_flags(spark, data_dir):
    s = WeatherStages(spark, str(data_dir / "sf0.001"))
    for decide, flags in ((sectors.sector_vfr, s.station_flags), (sectors.sector_vfr_observed, s.observed_flags)):
        plan = _plan(decide(flags, s.roles, s.rules))
        # One smallest value is the time of day's, the other the label's of a repeated rule.
        assert "partial_bit_or" in plan and plan.count("partial_min(") <= 2
