"""The stages of a flight-weather analysis over one archive folder, built lazily and shared.

``WeatherStages`` names every intermediate table once (decoded observations,
the twilight calendar, worst-case forecasts, the weather table, sector
decisions, criteria, labels, cascades and reports). Each is a lazy DataFrame
built from the stages it needs, so a job asks for what it returns and Spark
plans only that; stages shared inside one plan reuse the same exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.operators import audit, cascade, daylight, decode, forecast, ifr, labels, reports, sectors, weather
from flightwx.session import broadcast_if_small, checkpoint_root, input_fingerprint, stored_once
from flightwx.sources.archive import ArchiveTables
from flightwx.sources.config import (
    clean_sectors,
    load_decision_tables,
    load_dimensions,
    required_stations,
    sector_stations,
)

def _code_version() -> str:
    """A key of this library's own source, so stored stages are rebuilt whenever any rule changes."""
    import hashlib
    from pathlib import Path

    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha256()
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


STAGES_VERSION = _code_version()

OBSERVATION_TABLE_COLUMNS = ["icao", "time", "temp", "vis", "rvr", "ceil", "base", "time_of_day", "metar_msg"]


class WeatherStages:
    """Lazily built stages of the analysis of the archive in ``folder``.

    ``folder`` holds the raw archive lines (metar_raw, taf_raw) and the
    configuration tables (stations, sectors, vfr_rules, ifr_rules), one
    Parquet table each.
    """

    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True):
        self.spark = spark
        self.folder = folder
        self.tables = ArchiveTables(spark, folder)
        self.materialize = materialize

    @cached_property
    def _store_root(self) -> str:
        """Where this archive's derived tables are kept: one folder per version of every input file."""
        t = self.tables
        key = input_fingerprint(t.metar_raw, t.taf_raw, t.stations, t.sectors, t.vfr_rules, t.ifr_rules)
        return f"{checkpoint_root(self.spark)}/flightwx/stages/{STAGES_VERSION}-{key}"

    def _stored(self, name: str, build) -> DataFrame:
        """``df`` stored once under the shared checkpoint folder and read back, cutting its lineage.

        Stages that many later stages read (the weather table, sector
        decisions, criteria) are written once per version of the inputs, so
        a job never recomputes decoding, forecasts and daylight for each of
        its consumers, and later jobs over the same inputs read them back.
        A changed input file gives a new folder; a copy interrupted before
        its ``_SUCCESS`` marker is rewritten.
        """
        if not self.materialize:
            return build()
        return stored_once(self.spark, f"{self._store_root}/{name}", build)

    # ---- configuration -------------------------------------------------

    @cached_property
    def dims(self) -> DataFrame:
        return load_dimensions(self.tables.sectors, self.tables.stations)

    @cached_property
    def sector_config(self) -> DataFrame:
        return clean_sectors(self.tables.sectors)

    @cached_property
    def roles(self) -> DataFrame:
        return sector_stations(self.tables.sectors)

    @cached_property
    def required(self) -> DataFrame:
        return required_stations(self.tables.sectors)

    @cached_property
    def rules(self) -> DataFrame:
        return load_decision_tables(self.tables.vfr_rules, self.tables.ifr_rules, check=False)

    @cached_property
    def station_count(self) -> int:
        return self.tables.stations.count()

    # ---- observations ----------------------------------------------------

    @cached_property
    def decoded_observations(self) -> DataFrame:
        return decode.decode_observations(self.tables.spread("metar_raw"))

    @cached_property
    def calendar(self) -> DataFrame:
        """The twilight calendar, stored once per set of station positions and reused by later runs."""
        stations = self.tables.stations
        if not self.materialize:
            return daylight.twilight_calendar(stations)
        key = stations.select(
            F.coalesce(F.bit_xor(F.xxhash64("icao", "lat", "lon")), F.lit(0)).alias("h"), F.count(F.lit(1)).alias("n")
        ).first()
        path = f"{checkpoint_root(self.spark)}/flightwx/calendar/{STAGES_VERSION}-{key.n}-{key.h & 0xFFFFFFFFFFFFFFFF:016x}"
        return stored_once(self.spark, path, lambda: daylight.twilight_calendar(stations))

    @cached_property
    def latest_observations(self) -> DataFrame:
        return decode.observations(self.tables.spread("metar_raw"))

    @cached_property
    def observations(self) -> DataFrame:
        """One row per (icao, time), the line latest in file order, with time_of_day."""
        def build() -> DataFrame:
            tagged = daylight.with_time_of_day(self.latest_observations, self.calendar, station_count=self.station_count)
            return tagged.select(*OBSERVATION_TABLE_COLUMNS)

        return self._stored("observations", build)

    @cached_property
    def rejects(self) -> DataFrame:
        return decode.decode_rejects(self.tables.metar_raw, self.tables.taf_raw)

    # ---- forecasts ---------------------------------------------------------

    @cached_property
    def latest_forecast(self) -> DataFrame:
        """The archive's current forecasts, stored, so that the grid's steps don't read all lines again.

        They depend on the forecast lines alone, so no other table has to exist.
        """
        def build() -> DataFrame:
            return forecast.latest_forecast(self.tables.spread("taf_raw"))

        if not self.materialize:
            return build()
        key = input_fingerprint(self.tables.taf_raw)
        return stored_once(self.spark, f"{checkpoint_root(self.spark)}/flightwx/latest_forecast/{STAGES_VERSION}-{key}", build)

    @cached_property
    def forecast_grid(self) -> DataFrame:
        return forecast.forecast_grid(self.latest_forecast)

    @cached_property
    def forecast_ticks(self) -> DataFrame:
        """Grid ticks carrying their line's groups, decoded and resolved once per line before the fan-out."""
        return forecast.forecast_grid(forecast.with_resolved_groups(self.latest_forecast))

    @cached_property
    def worst_case_spans(self) -> DataFrame:
        """The worst-case forecasts, stored once for all ticks that share their values."""
        def build() -> DataFrame:
            lines = forecast.carried_forecasts(self.latest_forecast)
            return forecast.worst_case_spans(forecast.with_resolved_groups(lines))

        return self._stored("forecasts", build)

    @cached_property
    def worst_case(self) -> DataFrame:
        return forecast.ticks_of_spans(self.worst_case_spans)

    # ---- the weather table and station flags --------------------------------

    @cached_property
    def weather(self) -> DataFrame:
        """The weather table: each observation beside the forecast of the same station and time."""
        return self._stored("weather", lambda: weather.weather_join(self.observations, self.worst_case_spans))

    @cached_property
    def measures(self) -> DataFrame:
        """The weather table without its messages, which are most of its size and which no decision reads."""
        def build() -> DataFrame:
            joined = weather.weather_join(self.observations, self.worst_case_spans, hourly=True)
            return joined.drop("metar_msg", "taf_msg")

        return self._stored("measures", build)

    @cached_property
    def station_flags(self) -> DataFrame:
        return weather.station_vfr_flags(self.measures)

    @cached_property
    def observed_weather(self) -> DataFrame:
        return weather.observed_weather(self.observations)

    @cached_property
    def observed_flags(self) -> DataFrame:
        """Station flags for decisions from observations alone; no forecast is read for them."""
        return weather.station_vfr_flags(self.observed_weather)

    @cached_property
    def station_flags_with_measures(self) -> DataFrame:
        """Each station's observed evidence; no forecast is read for it."""
        return weather.station_vfr_flags(self.observed_weather, keep_measures=True)

    # ---- sector visual flight ----------------------------------------------------

    @cached_property
    def sector_vfr(self) -> DataFrame:
        return self._stored("sector_vfr", lambda: sectors.sector_vfr(self.station_flags, self.roles, self.rules))

    @cached_property
    def sector_vfr_observed(self) -> DataFrame:
        return self._stored(
            "sector_vfr_observed", lambda: sectors.sector_vfr_observed(self.observed_flags, self.roles, self.rules)
        )

    @cached_property
    def sector_vfr_three_state(self) -> DataFrame:
        return sectors.sector_vfr_three_state(self.observed_weather, self.roles, self.rules)

    @cached_property
    def onscene_vfr(self) -> DataFrame:
        return sectors.onscene_vfr(self.observed_flags, self.roles, self.sector_vfr_observed, self.rules)

    @cached_property
    def report_decisions(self) -> DataFrame:
        """Each sector's decision rows for reports: forecast-based, or observed for sectors without forecasts."""
        use = broadcast_if_small(self.sector_config.select("sector", "use_taf"))
        with_taf = self.sector_vfr.join(use.filter(F.col("use_taf")).select("sector"), "sector", "left_semi")
        without = self.sector_vfr_observed.join(use.filter(~F.col("use_taf")).select("sector"), "sector", "left_semi")
        return with_taf.unionByName(without)

    # ---- instrument flight --------------------------------------------------------

    @cached_property
    def station_alternate_flags(self) -> DataFrame:
        return ifr.station_alternate_flags(self.measures, self.sector_config, self.roles)

    @cached_property
    def sector_alternates(self) -> DataFrame:
        return ifr.sector_alternates(self.station_alternate_flags, self.roles)

    @cached_property
    def ifr_criteria(self) -> DataFrame:
        return ifr.ifr_criteria(
            self.measures,
            self.sector_config,
            self.roles,
            self.sector_vfr,
            self.sector_vfr_observed,
            self.sector_alternates,
            self.onscene_vfr,
        )

    @cached_property
    def non_ifr_criteria(self) -> DataFrame:
        return ifr.non_ifr_criteria(self.sector_vfr, self.sector_config)

    @cached_property
    def all_criteria(self) -> DataFrame:
        return self._stored("criteria", lambda: ifr.all_criteria(self.ifr_criteria, self.non_ifr_criteria))

    @cached_property
    def labelled(self) -> DataFrame:
        """Every criteria row labelled under each IFR scenario."""
        return labels.apply_decision_table(self.all_criteria, self.rules)

    def labelled_under(self, *scenarios: str) -> DataFrame:
        """Every criteria row labelled under the named scenarios alone."""
        return labels.apply_decision_table(self.all_criteria, self.rules, scenarios)

    # ---- cascades --------------------------------------------------------------------

    @cached_property
    def pairs(self) -> DataFrame:
        return cascade.sector_pair_weather(self.measures, self.sector_config)

    @cached_property
    def pairs_with_daylight(self) -> DataFrame:
        """Stored, as three cascades read it and the sun's altitude takes long to work out."""
        return self._stored("pairs", lambda: cascade.with_terminal_daylight(self.pairs, self.tables.stations))

    @cached_property
    def alternate_weather(self) -> DataFrame:
        return cascade.alternate_weather(self.measures, self.roles)

    @cached_property
    def first_usable_alternate(self) -> DataFrame:
        return cascade.first_usable_alternate(
            self.pairs_with_daylight, self.roles, self.alternate_weather, self.sector_config
        )

    @cached_property
    def cascade_vfr(self) -> DataFrame:
        return cascade.cascade_vfr(self.pairs_with_daylight)

    @cached_property
    def cascade_ifr(self) -> DataFrame:
        return cascade.cascade_ifr(
            self.pairs_with_daylight, self.cascade_vfr, self.first_usable_alternate, self.sector_config
        )

    @cached_property
    def cascade_vfr_simple(self) -> DataFrame:
        with_scene = daylight.with_solar_time_of_day(self.pairs, self.tables.stations, icao_col="scene", out="scene_tod")
        return cascade.cascade_vfr_simple(with_scene)

    @cached_property
    def flight_outcomes(self) -> DataFrame:
        return cascade.flight_outcomes(self.cascade_vfr, self.cascade_ifr)

    # ---- reports ---------------------------------------------------------------------

    @cached_property
    def vfr_report(self) -> DataFrame:
        return reports.vfr_report(self.report_decisions)

    @cached_property
    def vfr_report_observed(self) -> DataFrame:
        return reports.vfr_report(self.sector_vfr_observed)

    @cached_property
    def onscene_report(self) -> DataFrame:
        return reports.onscene_report(self.onscene_vfr)

    @cached_property
    def ifr0_report(self) -> DataFrame:
        return reports.ifr0_report(self.labelled_under("IFR0"))

    @cached_property
    def ifr3_report(self) -> DataFrame:
        return reports.ifr3_report(self.labelled_under("IFR3", "IFR3.1", "IFR3.2"))

    @cached_property
    def combined_wide(self) -> DataFrame:
        return reports.combine_scenarios_wide(
            {
                "VFR0_noTAF": self.vfr_report_observed,
                "VFR0": self.vfr_report,
                "VFR0_sector": self.onscene_report,
                "IFR0": self.ifr0_report,
                "IFR3": self.ifr3_report,
                "IFR3.1": self.ifr3_report,
                "IFR3.2": self.ifr3_report,
            }
        )

    @cached_property
    def combined_long(self) -> DataFrame:
        return reports.combine_scenarios_long(self.combined_wide)

    # ---- audits ------------------------------------------------------------------------

    @cached_property
    def vfr_audit(self) -> DataFrame:
        return audit.vfr_audit(self.sector_vfr, self.station_flags_with_measures, self.roles)

    @cached_property
    def three_state_audit(self) -> DataFrame:
        return audit.three_state_audit(self.sector_vfr_three_state, self.station_flags_with_measures, self.roles)

    @cached_property
    def labelled_ifr_sectors(self) -> DataFrame:
        """The criteria rows of sectors with instrument flight under the scenarios that are audited."""
        ifr_sectors = broadcast_if_small(self.sector_config.filter(F.col("ifr")).select("sector"))
        return self.labelled_under("IFR0", "IFR3").join(ifr_sectors, "sector", "left_semi")

    @cached_property
    def ifr_audit(self) -> DataFrame:
        return audit.ifr_audit(self.labelled_ifr_sectors, self.weather, self.roles)
