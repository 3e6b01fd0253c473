"""Decoding raw archive lines into typed observation and forecast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.functions import metar
from flightwx.functions.taf import GROUP_TYPE, forecast_groups
from flightwx.functions.text import file_kind, file_station, file_year, first_token, is_blank, parse_ttime, trimmed

OBSERVATION_COLUMNS = ["icao", "time", "temp", "vis", "rvr", "ceil", "base", "metar_msg"]


def readable_lines(raw: DataFrame) -> DataFrame:
    """Lines with a strictly formed time and some content, with time and file order parsed."""
    return (
        raw.select(
            "file_name",
            F.col("line_no").cast("bigint").alias("seq"),
            parse_ttime(F.col("ttime")).alias("time"),
            "content",
        )
        .filter(F.col("time").isNotNull() & ~is_blank(F.col("content")))
        .withColumn("year", file_year(F.col("file_name")))
    )


def _with_measures(lines: DataFrame) -> DataFrame:
    """Add the measures decoded from each line's content, and the content as ``metar_msg``."""
    bodies = lines.withColumn("_body", metar.observation_body(F.col("content")))
    body, low = F.col("_body"), F.col("_low")
    decoded = bodies.withColumn("_low", metar.lowest_few_or_scattered(body)).select(
        *lines.columns,
        "_low",
        metar.temperature(body).alias("temp"),
        metar.visibility(body).alias("vis"),
        metar.runway_visual_range(body).alias("rvr"),
        metar.ceiling(body, low).alias("ceil"),
    )
    return decoded.withColumn("base", F.least("ceil", "_low")).withColumnRenamed("content", "metar_msg").drop("_low")


def _observation_lines(metar_raw: DataFrame) -> DataFrame:
    return readable_lines(metar_raw).withColumn("icao", first_token(F.col("content")))


def decode_observations(metar_raw: DataFrame) -> DataFrame:
    """One row per readable observation line (repeats kept) with its decoded measures.

    The station is the message's own; the time is the archive's. NIL or
    unreadable messages keep NULL measures and rvr 2001.
    """
    return _with_measures(_observation_lines(metar_raw)).select("file_name", "seq", "year", *OBSERVATION_COLUMNS)


def latest_in_file_order(lines: DataFrame, key: list[str], value_columns: list[str]) -> DataFrame:
    """Per ``key`` (a station and a time), the values of the line latest in file order (year, then line number).

    Lines are dealt by day first: hardly any is superseded, so sorting them
    all to combine them before the shuffle would not make it smaller. A day's
    lines of all stations stay together, so that steps which bring stations
    together at one time find them in one task and shuffle only their results.
    """
    order = F.struct("year", "seq", "file_name")
    station, time = key
    dealt = lines.withColumn("_day", F.to_date(time)).repartition("_day")
    latest = dealt.groupBy(station, "_day", time).agg(F.max_by(F.struct(*value_columns), order).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_columns])


def observations(metar_raw: DataFrame) -> DataFrame:
    """The latest line per (icao, time), decoded."""
    lines = _observation_lines(metar_raw).filter(F.col("icao").isNotNull())
    return _with_measures(latest_in_file_order(lines, ["icao", "time"], ["content"])).select(*OBSERVATION_COLUMNS)


def forecast_lines(taf_raw: DataFrame) -> DataFrame:
    """Readable forecast lines with station (from the message) and ordered groups decoded once."""
    return readable_lines(taf_raw).select(
        "file_name",
        "seq",
        "year",
        file_station(F.col("file_name")).alias("file_icao"),
        first_token(F.col("content")).alias("icao"),
        F.col("time").alias("issued"),
        forecast_groups(F.col("content")).alias("groups"),
        F.col("content").alias("msg"),
    )


def decode_forecasts(taf_raw: DataFrame) -> DataFrame:
    """One row per kept group (main, TEMPO, BECMG) of each readable forecast line."""
    lines = forecast_lines(taf_raw)
    return lines.select(
        "file_name", "seq", "icao", "issued", F.explode("groups").alias("g"), "msg"
    ).select(
        "file_name",
        "seq",
        "icao",
        "issued",
        F.col("g.pos").alias("pos"),
        F.col("g.kind").alias("kind"),
        F.col("g.start_day").alias("start_day"),
        F.col("g.start_hour").alias("start_hour"),
        F.col("g.end_day").alias("end_day"),
        F.col("g.end_hour").alias("end_hour"),
        F.col("g.vis").alias("vis"),
        F.col("g.ceil").alias("ceil"),
        F.col("g.low").alias("low"),
        "msg",
    )


def reject_reason():
    """First reason a raw line cannot be decoded, NULL when it can."""
    content = F.col("content")
    nil_body = content.rlike(r"^\s*\S+\s+\S+\s+NIL\s*=?\s*$")
    return (
        F.when(is_blank(content), F.lit("no_content"))
        .when(parse_ttime(F.col("ttime")).isNull(), F.lit("bad_time"))
        .when(nil_body, F.lit("nil"))
        .when(~trimmed(content).endswith("="), F.lit("truncated"))
    )


def decode_rejects(metar_raw: DataFrame, taf_raw: DataFrame | None = None) -> DataFrame:
    """Raw lines of either table that cannot be decoded, each with its first reason."""
    frames = [metar_raw] if taf_raw is None else [metar_raw, taf_raw]
    parts = [
        raw.select(
            file_kind(F.col("file_name")).alias("kind"),
            "file_name",
            F.col("line_no").cast("bigint").alias("seq"),
            "ttime",
            "content",
            reject_reason().alias("reason"),
        ).filter(F.col("reason").isNotNull())
        for raw in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "GROUP_TYPE",
    "decode_observations",
    "decode_forecasts",
    "decode_rejects",
    "forecast_lines",
    "latest_in_file_order",
    "observations",
]
