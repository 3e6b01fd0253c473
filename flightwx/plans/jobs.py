"""Named jobs: each takes a Spark session and an archive folder and returns its result table.

The folder holds the raw archive lines (``metar_raw``, ``taf_raw``) and the
configuration tables (``stations``, ``sectors``, ``vfr_rules``,
``ifr_rules``) as Parquet. Jobs that store results write them under a fresh
folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.functions.text import file_year, trimmed
from flightwx.operators import audit, decode, forecast, labels, losses, reports, verification, weather
from flightwx.operators.sheets import renewed_sheets
from flightwx.plans.stages import OBSERVATION_TABLE_COLUMNS, WeatherStages
from flightwx.session import broadcast_if_small, dealt, run_folder
from flightwx.sources import archive, config, store
from flightwx.sources.archive import ArchiveTables
from flightwx.sources.refresh import refresh_station_partitions

FORECAST_TABLE_COLUMNS = ["icao", "time", *weather.FORECAST_VALUES, "taf_msg"]
CRITERIA_PER_TASK = 200_000  # each is labelled under four scenarios
DECODED_COLUMNS = ["file_name", "seq", *decode.OBSERVATION_COLUMNS]


def _stages(spark: SparkSession, folder: str) -> WeatherStages:
    return WeatherStages(spark, folder)


# ---- sources and configuration ----------------------------------------------------


def scan_reports(
    spark: SparkSession, folder: str, stations: Iterable[str] | None = None, years: Iterable[int] | None = None
) -> DataFrame:
    """Raw observation and forecast lines with kind, station, year and file order from the file name."""
    t = ArchiveTables(spark, folder)
    return archive.scan_reports(t.metar_raw, t.taf_raw, stations, years)


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sector configuration with station lists as arrays and the first route station's position."""
    return _stages(spark, folder).dims


def load_decision_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All label tables as one typed rule set; fails on a key listed twice with different labels."""
    t = ArchiveTables(spark, folder)
    return config.load_decision_tables(t.vfr_rules, t.ifr_rules, check=True)


def sector_stations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sector, station role and station."""
    return _stages(spark, folder).roles


def required_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scene, route and VFR departure stations with the number of sectors naming each."""
    return _stages(spark, folder).required


def one_way_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors whose VFR departure and destination differ."""
    return config.one_way_sectors(ArchiveTables(spark, folder).sectors)


# ---- decoding ---------------------------------------------------------------------


def decode_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable observation line decoded into temperature, visibility, RVR, ceiling and cloud base."""
    return _stages(spark, folder).decoded_observations.select(*DECODED_COLUMNS)


def decode_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable forecast line split into its ordered main, TEMPO and BECMG groups."""
    return decode.decode_forecasts(ArchiveTables(spark, folder).taf_raw)


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of either archive that cannot be decoded, with the first reason."""
    return _stages(spark, folder).rejects


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per column of the decoded observation table."""
    decoded = _stages(spark, folder).decoded_observations.select(*DECODED_COLUMNS)
    return reports.missing_value_profile(decoded, DECODED_COLUMNS)


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files per required station and kind, flagging stations with fewer than six."""
    s = _stages(spark, folder)
    lines = archive.scan_reports(s.tables.metar_raw, s.tables.taf_raw)
    return reports.archive_coverage(lines, s.required)


def sector_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every station a sector names, checked for observations, forecasts and a position."""
    s = _stages(spark, folder)
    obs = s.decoded_observations.select("icao").distinct().withColumn("has_obs", F.lit(True))
    taf = decode.decode_forecasts(s.tables.taf_raw).select("icao").distinct().withColumn("has_taf", F.lit(True))
    pos = s.tables.stations.select(F.upper(trimmed(F.col("icao"))).alias("icao")).distinct().withColumn("has_position", F.lit(True))
    use = s.sector_config.select("sector", "use_taf")
    rows = s.roles.select("sector", "role", "icao").join(broadcast_if_small(use), "sector")
    for flags in (obs, taf, pos):
        rows = rows.join(flags, "icao", "left")
    has = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_obs", "has_taf", "has_position")}
    needs_taf = F.col("role").isin(config.ROUTE, config.ALTERNATE, config.DEST_IFR, config.DEP_IFR) & (
        F.col("use_taf") | (F.col("role") == config.ALTERNATE)
    )
    problem = (
        F.when(~has["has_obs"], "no_observations")
        .when(needs_taf & ~has["has_taf"], "no_forecasts")
        .when((F.col("role") == config.ROUTE) & ~has["has_position"], "no_position")
    )
    return rows.select(
        "sector", "role", "icao", *[has[c].alias(c) for c in has], problem.alias("problem")
    )


# ---- forecasts ----------------------------------------------------------------------


def latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and issue time, the forecast line latest in file order."""
    return _stages(spark, folder).latest_forecast


def forecast_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's latest forecast carried over a 10-minute grid for at most 200 ticks."""
    return _stages(spark, folder).forecast_grid.select("icao", "time", "issued", "content")


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage grade (0 none, 1 part, 2 all) of each forecast group for flights of 0 to 5 hours from each tick."""
    return forecast.forecast_coverage(_stages(spark, folder).forecast_ticks)


def worst_case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Worst forecast visibility, ceiling and base for flights of 0 to 5 hours from each grid tick."""
    return _stages(spark, folder).worst_case


# ---- observations in time ------------------------------------------------------------


def resample_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Observations on a 10-minute grid, each tick taking the latest report at or before it."""
    return weather.resample_asof(_stages(spark, folder).latest_observations)


def twilight_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute of 2018 at which the sun crosses 6 degrees below the horizon, per station; stored as one table."""
    s = _stages(spark, folder)
    return store.write_table(s.calendar, f"{run_folder(spark, 'twilight_calendar')}/calendar")


def time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Day, sunset or night of each observation from the twilight calendar."""
    return _stages(spark, folder).observations.select("icao", "time", "time_of_day")


def time_of_day_solar(spark: SparkSession, folder: str) -> DataFrame:
    """Day, sunset or night of each observation from the sun's altitude now and in 30 and 60 minutes."""
    from flightwx.operators.daylight import with_solar_time_of_day

    s = _stages(spark, folder)
    return with_solar_time_of_day(s.latest_observations.select("icao", "time"), s.tables.stations)


def weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """The weather table: each observation beside the forecast of the same station and time."""
    return _stages(spark, folder).weather


def station_vfr_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The five visual minima per station and time, observed and forecast."""
    return _stages(spark, folder).station_flags


# ---- sector decisions ---------------------------------------------------------------------


def sector_vfr(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and time, the visual tiers met at every route station in observation and forecast."""
    return _stages(spark, folder).sector_vfr


def sector_vfr_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and time, the visual tiers met at every route station from observations alone."""
    return _stages(spark, folder).sector_vfr_observed


def sector_vfr_three_state(spark: SparkSession, folder: str) -> DataFrame:
    """Observation-only sector decision keeping day, sunset and night apart."""
    return _stages(spark, folder).sector_vfr_three_state


def onscene_vfr(spark: SparkSession, folder: str) -> DataFrame:
    """The visual-flight label at each sector's scene station."""
    return _stages(spark, folder).onscene_vfr


def station_alternate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each IFR sector's alternates tested against alternate minima and icing limits."""
    return _stages(spark, folder).station_alternate_flags


def sector_alternates(spark: SparkSession, folder: str) -> DataFrame:
    """Per IFR sector and time, whether any alternate is usable, with and without icing limits."""
    return _stages(spark, folder).sector_alternates


def ifr_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """The ten instrument-flight criteria per IFR sector and time."""
    return _stages(spark, folder).ifr_criteria


def non_ifr_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Criteria rows for sectors without instrument flight, all false."""
    return _stages(spark, folder).non_ifr_criteria


def apply_decision_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every criteria row labelled under each IFR scenario."""
    return _stages(spark, folder).labelled.select("scenario", "sector", "time", "label", "hems_ok")


# ---- cascades ---------------------------------------------------------------------------------


def sector_pair_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each sector's terminal and scene observations at the same time, with the terminal's 3-hour forecast."""
    return _stages(spark, folder).pairs


def alternate_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Complete weather rows of every IFR alternate."""
    return _stages(spark, folder).alternate_weather


def first_usable_alternate(spark: SparkSession, folder: str) -> DataFrame:
    """Per IFR sector and time, the first usable alternate, or whether icing blocked one."""
    return _stages(spark, folder).first_usable_alternate


def cascade_vfr(spark: SparkSession, folder: str) -> DataFrame:
    """First matching visual class per sector and time, with sundown classes."""
    return _stages(spark, folder).cascade_vfr


def cascade_ifr(spark: SparkSession, folder: str) -> DataFrame:
    """First failing instrument rule per IFR sector and time."""
    return _stages(spark, folder).cascade_ifr


def cascade_vfr_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Day or night VFR or no VFR per sector and time from observations alone."""
    return _stages(spark, folder).cascade_vfr_simple


def flight_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One flight outcome per sector and time from the cascades."""
    return _stages(spark, folder).flight_outcomes


def outcome_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each flight outcome per sector, month and hour."""
    return reports.outcome_shares(_stages(spark, folder).flight_outcomes)


def class_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per cascade class per sector, overall and per month and hour, ranked."""
    return reports.class_frequencies(_stages(spark, folder).cascade_vfr)


# ---- counts and reports ------------------------------------------------------------------------


def vfr_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """How often each combination of sector visual flags and night occurs."""
    return reports.vfr_combinations(_stages(spark, folder).sector_vfr)


def ifr_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """How often each IFR decision key occurs, per scenario."""
    return reports.ifr_combinations(_stages(spark, folder).all_criteria)


def criteria_by_month_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each sector's visual flag combinations counted per month and hour."""
    return reports.criteria_by_month_hour(_stages(spark, folder).sector_vfr)


def label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled class counts and shares per sector, month and hour."""
    s = _stages(spark, folder)
    return reports.label_shares(reports.criteria_by_month_hour(s.sector_vfr), s.rules)


def label_sheet_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The decision sheets counted anew against the archive, with the combinations that still lack a label.

    One sheet per scheme is stored, with header, to be labelled by hand.
    """
    s = _stages(spark, folder)
    sheets = renewed_sheets(s.rules, s.sector_vfr, s.sector_vfr_three_state, s.all_criteria)
    out = run_folder(spark, "label_sheet_refresh")
    stored = store.write_table(sheets, f"{out}/all")
    stored.withColumn("_file", F.col("scheme")).repartition("_file").write.option("header", True).partitionBy("_file").csv(f"{out}/sheets")
    return stored


def three_state_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Three-state visual scenario: class counts and shares per sector, month and hour, with stored outputs."""
    s = _stages(spark, folder)
    out = run_folder(spark, "three_state_label_shares")
    counts = store.write_table(reports.criteria_by_month_hour(s.sector_vfr_three_state, night="time_of_day"), f"{out}/combinations")
    shares = reports.label_shares(counts, s.rules, scheme="VFR0_3STATE", night="time_of_day")
    shares = store.write_table(shares, f"{out}/shares")
    store.write_per_sector_csv(shares, f"{out}/shares_by_sector")
    store.write_csv(reports.availability_matrix(shares), f"{out}/vfr_ok_matrix")
    return shares


def vfr_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visual-flight class counts and flyable share per sector, month and hour, stored whole and per sector."""
    out = run_folder(spark, "vfr_report")
    report = store.write_table(_stages(spark, folder).vfr_report, f"{out}/report")
    store.write_csv(report, f"{out}/report_csv")
    store.write_per_sector_csv(report, f"{out}/report_by_sector")
    return report


def vfr_report_observed(spark: SparkSession, folder: str) -> DataFrame:
    """The visual-flight report from observations alone, for every sector, stored whole and per sector."""
    out = run_folder(spark, "vfr_report_observed")
    report = store.write_table(_stages(spark, folder).vfr_report_observed, f"{out}/report")
    store.write_csv(report, f"{out}/report_csv")
    store.write_per_sector_csv(report, f"{out}/report_by_sector")
    return report


def onscene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visual-flight classes at the scene station per sector, month and hour."""
    return _stages(spark, folder).onscene_report


def ifr0_report(spark: SparkSession, folder: str) -> DataFrame:
    """IFR0 scenario class counts and flyable share per sector, month and hour."""
    return _stages(spark, folder).ifr0_report


def ifr3_report(spark: SparkSession, folder: str) -> DataFrame:
    """IFR3, IFR3.1 and IFR3.2 class counts and flyable share per scenario, sector, month and hour."""
    return _stages(spark, folder).ifr3_report


def availability_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sector with a ``MM_HH`` column of VFR_OK for every month and hour (NULL where no data)."""
    return reports.availability_matrix(_stages(spark, folder).vfr_report)


def combine_scenarios_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The seven scenario reports stacked on sixteen classes."""
    return _stages(spark, folder).combined_wide


def combine_scenarios_long(spark: SparkSession, folder: str) -> DataFrame:
    """The combined reports melted to one row per non-zero class."""
    return _stages(spark, folder).combined_long


def base_availability_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flyable share per scenario, helicopter base and month."""
    return reports.base_availability_summary(_stages(spark, folder).combined_wide)


def icing_limit_effect(spark: SparkSession, folder: str) -> DataFrame:
    """IFR availability under icing limits of 7 C, 2 C and none, side by side."""
    return reports.icing_limit_effect(_stages(spark, folder).ifr3_report)


def lost_flight_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Reasons flights were lost, counted and shared per scenario, sector, month and hour."""
    return reports.lost_flight_reasons(_stages(spark, folder).combined_long)


# ---- audits -------------------------------------------------------------------------------------


def vfr_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sector decisions beside each route station's evidence."""
    return _stages(spark, folder).vfr_audit


def ifr_audit(spark: SparkSession, folder: str) -> DataFrame:
    """IFR0 and IFR3 labels beside their criteria and the first two alternates' reports."""
    return _stages(spark, folder).ifr_audit


def audit_sample(spark: SparkSession, folder: str, kind: str = "vfr", seed: int = 7) -> DataFrame:
    """A reproducible review sample per sector: 1,000 labelled times (vfr) or 500 IFR audit rows (ifr)."""
    s = _stages(spark, folder)
    if kind == "vfr":
        # The chosen times are sent to the evidence, so that no message is shuffled but theirs.
        chosen = broadcast_if_small(audit.sampled_times(s.sector_vfr.filter("vfr_label IS NOT NULL"), seed))
        return audit.vfr_review(audit.vfr_audit(chosen, s.station_flags_with_measures, s.roles))
    if kind == "ifr":
        return audit.ifr_review(audit.ifr_audit(audit.sampled_rows(s.labelled_ifr_sectors, seed), s.weather, s.roles))
    raise ValueError(f"kind must be 'vfr' or 'ifr', not {kind!r}")


def validation_sample_run(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Store the VFR audit rows per sector and one review-sample file per sector; return the sample."""
    s = _stages(spark, folder)
    out = run_folder(spark, "validation_sample_run")
    stored = store.write_sector_table(s.vfr_audit, f"{out}/vfr_audit")
    sample = store.write_table(audit.audit_sample_vfr(stored, seed), f"{out}/sample")
    store.write_per_sector_csv(sample, f"{out}/sample_by_sector")
    return sample.select(*audit.SAMPLE_COLUMNS)


def three_state_validation_run(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Day, sunset and night decisions beside their stations' observations; stores them and a review sample per sector."""
    out = run_folder(spark, "three_state_validation_run")
    kept = store.write_sector_table(_stages(spark, folder).three_state_audit, f"{out}/audit")
    store.write_per_sector_csv(audit.sampled_times(kept, seed), f"{out}/sample_by_sector")
    return kept


# ---- losses and forecast quality -------------------------------------------------------------------


def sector_data_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Observation times that each sector loses before a decision is made, per month and reason."""
    s = _stages(spark, folder)
    return losses.sector_data_loss(s.measures, s.roles, s.sector_config)


def limiting_stations(spark: SparkSession, folder: str) -> DataFrame:
    """How often each route station keeps its sector below each visual minimum, alone or with others."""
    s = _stages(spark, folder)
    return losses.limiting_stations(s.observed_flags, s.roles)


def grounded_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken spells in which a sector could not be flown, per IFR scenario."""
    s = _stages(spark, folder)
    # A sector's day is dealt to one task before its rows are repeated for each scenario.
    criteria = dealt(s.all_criteria, CRITERIA_PER_TASK, "sector", F.to_date("time"))
    return losses.grounded_spells(labels.apply_decision_table(criteria, s.rules))


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Worst-case forecasts against what was then observed, per station, flight length and visual minimum."""
    return verification.forecast_verification(_stages(spark, folder).measures)


def forecast_amendment_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How often an amendment changed the worst-case values of its forecast, per station and month."""
    return verification.forecast_amendment_effect(ArchiveTables(spark, folder).spread("taf_raw"))


# ---- end-to-end runs ------------------------------------------------------------------------------


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the VFR report whole and per sector (CSV with header); return rows written per sector."""
    report = _stages(spark, folder).vfr_report
    out = run_folder(spark, "export_report")
    stored = store.write_table(report, f"{out}/report")
    store.write_csv(stored, f"{out}/report_csv")
    store.write_per_sector_csv(stored, f"{out}/by_sector")
    schema = ", ".join(f"{n} {t}" for n, t in stored.dtypes if n != "sector") + ", sector string"
    return store.rows_per_sector(spark, f"{out}/by_sector", schema)


def vfr_scenario_run(spark: SparkSession, folder: str) -> DataFrame:
    """The VFR scenario end to end: decisions stored per sector, the report, its matrix and the flag counts."""
    s = _stages(spark, folder)
    out = run_folder(spark, "vfr_scenario_run")
    decisions = store.write_sector_table(s.report_decisions, f"{out}/decisions")
    report = store.write_table(reports.vfr_report(decisions), f"{out}/report")
    store.write_csv(report, f"{out}/report_csv")
    store.write_per_sector_csv(report, f"{out}/report_by_sector")
    store.write_csv(reports.availability_matrix(report), f"{out}/vfr_ok_matrix")
    store.write_csv(reports.vfr_combinations(s.sector_vfr), f"{out}/combinations")
    return report


def ifr_scenario_run(spark: SparkSession, folder: str) -> DataFrame:
    """The four IFR scenarios end to end; criteria are stored once and labelled per scenario."""
    s = _stages(spark, folder)
    out = run_folder(spark, "ifr_scenario_run")
    criteria = store.write_table(s.all_criteria, f"{out}/criteria")
    from flightwx.operators.labels import apply_decision_table as label_rows

    labelled = store.write_table(label_rows(criteria, s.rules), f"{out}/labelled")
    ifr0 = reports.ifr0_report(labelled)
    ifr3 = reports.ifr3_report(labelled)
    store.write_table(ifr0, f"{out}/ifr0_report")
    store.write_per_sector_csv(ifr0, f"{out}/ifr0_by_sector")
    store.write_table(ifr3, f"{out}/ifr3_report")
    store.write_per_sector_csv(ifr3, f"{out}/ifr3_by_sector")
    store.write_csv(reports.ifr_combinations(criteria), f"{out}/combinations")
    return reports.label_counts(labelled)


def scenario_combination_run(spark: SparkSession, folder: str) -> DataFrame:
    """All seven scenarios combined: stores the wide table, the long table and a part per sector."""
    s = _stages(spark, folder)
    out = run_folder(spark, "scenario_combination_run")
    wide = store.write_table(s.combined_wide, f"{out}/wide")
    long = store.write_table(reports.combine_scenarios_long(wide), f"{out}/long")
    store.write_per_sector_csv(long, f"{out}/long_by_sector")
    return long


def cascade_classification_run(spark: SparkSession, folder: str) -> DataFrame:
    """The rule cascades for every sector; stores hourly flyable shares per sector with a header."""
    s = _stages(spark, folder)
    out = run_folder(spark, "cascade_classification_run")
    shares = store.write_table(reports.outcome_shares(s.flight_outcomes), f"{out}/shares")
    store.write_per_sector_csv(shares, f"{out}/shares_by_sector")
    return shares


def report_year_update(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the combined report of the earlier archive years up to date with the newest year's files, and show what changed."""
    from flightwx.plans.kept_report import KeptReport, compare_reports

    t = ArchiveTables(spark, folder)
    years = [raw.agg(F.max(file_year(F.col("file_name")))).first()[0] for raw in (t.metar_raw, t.taf_raw)]
    newest = max((y for y in years if y is not None), default=0)
    is_new = F.coalesce(file_year(F.col("file_name")) == newest, F.lit(False))
    kept = KeptReport(spark, folder, run_folder(spark, "report_year_update"))
    kept.update(0, t.metar_raw.filter(~is_new), t.taf_raw.filter(~is_new))
    before = store.write_table(kept.report(), f"{kept.out}/before")
    kept.update(1, t.metar_raw.filter(is_new), t.taf_raw.filter(is_new))
    return compare_reports(before, kept.report())


# ---- stored weather tables --------------------------------------------------------------------------


def _load_stations(rows: DataFrame, chosen: list[str] | None, path: str) -> None:
    """Put ``rows`` into the station table at ``path``: of all their stations, or of the ``chosen`` ones alone."""
    if chosen is None:
        store.write_station_table(rows, path)
    else:
        refresh_station_partitions(rows.sparkSession, path, rows.filter(F.col("icao").isin(chosen)), chosen, rows.columns)


def observation_archive_load(
    spark: SparkSession, folder: str, stations: Iterable[str] | None = None, table: str | None = None
) -> DataFrame:
    """Load observations into the station-partitioned observation table, rejects stored aside; return the table.

    ``table`` is the folder of an earlier load to bring up to date (default: a
    new one). Loaded stations are replaced, a chosen one without reports is
    emptied, and all others stay as they are.
    """
    s = _stages(spark, folder)
    out = table or run_folder(spark, "observation_archive_load")
    s.rejects.filter(F.col("kind") == "METAR").write.mode("overwrite").parquet(f"{out}/rejects")
    _load_stations(s.observations, None if stations is None else list(stations), f"{out}/observations")
    return store.read_station_table(spark, f"{out}/observations", OBSERVATION_TABLE_COLUMNS, s.observations.schema)


def forecast_archive_load(
    spark: SparkSession, folder: str, stations: Iterable[str] | None = None, table: str | None = None
) -> DataFrame:
    """Load forecasts into the station-partitioned 10-minute worst-case table, as ``observation_archive_load`` does."""
    s = _stages(spark, folder)
    out = table or run_folder(spark, "forecast_archive_load")
    s.rejects.filter(F.col("kind") == "TAF").write.mode("overwrite").parquet(f"{out}/rejects")
    _load_stations(s.worst_case, None if stations is None else list(stations), f"{out}/forecasts")
    return store.read_station_table(spark, f"{out}/forecasts", FORECAST_TABLE_COLUMNS, s.worst_case.schema)


def build_weather_tables(
    spark: SparkSession, folder: str, stations: Iterable[str] | None = None, table: str | None = None
) -> DataFrame:
    """Store observation and forecast tables partitioned by station; return rows written per table and station.

    ``table`` is the folder of an earlier build, in which only the loaded stations are replaced (default: a new one).
    """
    s = _stages(spark, folder)
    chosen = None if stations is None else list(stations)
    out = table or run_folder(spark, "build_weather_tables")
    counts = []
    for name, rows in (("observations", s.observations), ("forecasts", s.worst_case)):
        _load_stations(rows, chosen, f"{out}/{name}")
        written = rows if chosen is None else rows.filter(F.col("icao").isin(chosen))
        counts.append(written.groupBy("icao").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("target"), "icao", "row_count"))
    return counts[0].unionByName(counts[1])


def station_archive_refresh(
    spark: SparkSession, folder: str, table_path: str | None = None, stations: Iterable[str] | None = None
) -> DataFrame:
    """Reload the listed stations (default: every station in the archive) into stored weather tables.

    Without ``table_path`` the tables are first built in this run's folder.
    Only the listed stations' partitions are replaced; a listed station with
    no archive rows ends with no rows.
    """
    s = _stages(spark, folder)
    if table_path is None:
        table_path = run_folder(spark, "station_archive_refresh")
        store.write_station_table(s.observations, f"{table_path}/observations")
        store.write_station_table(s.worst_case, f"{table_path}/forecasts")
    if stations is None:
        # The archive's stations, read from file names alone: one row per station, not per line.
        lines = archive.scan_reports(s.tables.metar_raw, s.tables.taf_raw)
        stations = [r.icao for r in lines.select("icao").where(F.col("icao").isNotNull()).distinct().collect()]
    chosen = sorted(set(stations))
    _load_stations(s.observations, chosen, f"{table_path}/observations")
    _load_stations(s.worst_case, chosen, f"{table_path}/forecasts")
    return store.read_station_table(spark, f"{table_path}/observations", OBSERVATION_TABLE_COLUMNS)


# ---- streaming ingest --------------------------------------------------------------------------------


def report_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observation archive into the observation table, corrections replacing earlier lines."""
    from flightwx.streaming.ingest import ingest_observation_stream

    out = run_folder(spark, "report_stream_ingest")
    return ingest_observation_stream(spark, f"{folder}/metar_raw.parquet", ArchiveTables(spark, folder).stations, out)


def forecast_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the forecast archive into the 10-minute worst-case forecast table."""
    from flightwx.streaming.ingest import ingest_forecast_stream

    out = run_folder(spark, "forecast_stream_ingest")
    return ingest_forecast_stream(spark, f"{folder}/taf_raw.parquet", out)


# ---- reference SQL ---------------------------------------------------------------------------------


def oracle_sql() -> dict[str, str]:
    """Plain SQL stating the result of some jobs, one ``<job>.sql`` file in ``sql/`` beside this module each.

    The SQL reads the archive tables as views named after them; it is an
    independent statement of the rules, used to test the Spark jobs. Common
    table expressions shared by several statements live once in
    ``sql/parts/<name>.sql`` and stand in a statement as ``@<name>@``.
    """
    import re
    from importlib import resources

    folder = resources.files("flightwx.plans") / "sql"
    parts_dir = folder / "parts"
    parts = {}
    if parts_dir.is_dir():
        parts = {f.name[: -len(".sql")]: f.read_text().strip() for f in parts_dir.iterdir() if f.name.endswith(".sql")}
    out = {}
    if folder.is_dir():
        for f in folder.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = re.sub(r"@([a-z_0-9]+)@", lambda m: parts[m.group(1)], f.read_text())
    return out
