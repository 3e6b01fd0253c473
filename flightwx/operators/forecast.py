"""Forecast regularisation and worst-case evaluation.

latest_forecast -> forecast_grid (10-minute ticks, bounded carry) ->
worst_case_forecast (lowest vis, ceiling and base for flights of 0 to 5 h).
Groups are decoded and their validity resolved once per forecast line, before
the line fans out to its ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from flightwx.functions import taf
from flightwx.functions.text import file_station
from flightwx.functions.worst_case import spans_with_worst_values, with_worst_values
from flightwx.operators.decode import latest_in_file_order, readable_lines
from flightwx.operators.series import with_next_time
from flightwx.session import broadcast_if_small

GRID_STEP_MINUTES = 10
CARRY_TICKS = 200
HORIZONS = tuple(range(6))
VALUES = [StructField(f"taf{h}h_{m}", IntegerType()) for h in HORIZONS for m in ("vis", "ceil", "base")]


def latest_forecast(taf_raw: DataFrame) -> DataFrame:
    """Per station (from the file name) and issue time, the forecast line latest in file order."""
    lines = readable_lines(taf_raw).withColumn("icao", file_station(F.col("file_name")))
    return latest_in_file_order(lines, ["icao", "time"], ["content"])


def carried_forecasts(latest: DataFrame, carry_ticks: int = CARRY_TICKS) -> DataFrame:
    """Each station's on-grid forecasts with ``n``, the further 10-minute ticks that each one holds for.

    The grid runs from a station's first issue time to its last; issues off
    that grid are ignored. A forecast holds until the next one, for
    ``carry_ticks`` ticks at most. Lines are dealt evenly, by station and time.
    """
    step = GRID_STEP_MINUTES * 60
    span = latest.groupBy("icao").agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
    on_grid = latest.join(broadcast_if_small(span), "icao").filter(
        F.pmod(F.timestamp_diff("SECOND", F.col("_first"), F.col("time")), F.lit(step)) == 0
    )
    end = F.least(
        F.timestamp_add("MINUTE", F.lit(-GRID_STEP_MINUTES), F.col("_next")),
        F.col("_last"),
        F.timestamp_add("MINUTE", F.lit(carry_ticks * GRID_STEP_MINUTES), F.col("time")),
    )
    chained = with_next_time(on_grid, "icao", "time", "_next")
    held = chained.withColumn("n", F.floor(F.timestamp_diff("SECOND", F.col("time"), end) / step).cast("int"))
    return held.filter(F.col("n") >= 0).drop("_first", "_last", "_next").repartition("icao", "time")


def _tick(issued: Column, k: Column) -> Column:
    return F.timestamp_add("MINUTE", k * GRID_STEP_MINUTES, issued)


def forecast_grid(latest: DataFrame, carry_ticks: int = CARRY_TICKS) -> DataFrame:
    """Each station's on-grid forecasts on every 10-minute tick that they hold for.

    Columns other than icao and time ride along with each tick, so groups
    decoded per line are not decoded again per tick.
    """
    payload = [c for c in latest.columns if c not in ("icao", "time")]
    ticks = carried_forecasts(latest, carry_ticks).select(
        "icao", F.col("time").alias("issued"), *payload, F.explode(F.sequence(F.lit(0), F.col("n"))).alias("_k")
    )
    return ticks.select("icao", _tick(F.col("issued"), F.col("_k")).alias("time"), "issued", *payload)


def with_resolved_groups(latest: DataFrame) -> DataFrame:
    """Add the line's ordered groups with validity resolved against its issue time."""
    groups = taf.forecast_groups(F.col("content"))
    return latest.withColumn("groups", taf.resolved_groups(groups, F.col("time")))


def worst_case_forecast(ticks: DataFrame, *keep: str) -> DataFrame:
    """Worst forecast vis, ceiling and base for flights of 0..5 h from each tick.

    For vis and ceiling the change groups are folded in message order: full
    cover replaces, partial cover takes the minimum. Base follows the ceiling
    of an applying change group. Expects ``ticks`` with icao, time, content and
    resolved groups; columns named in ``keep`` come last.
    """
    rows = ticks.select("icao", "time", F.col("content").alias("taf_msg"), *keep, "groups")
    worked_out = rows.mapInArrow(with_worst_values, StructType([*rows.drop("groups").schema, *VALUES]))
    return worked_out.select("icao", "time", *[v.name for v in VALUES], "taf_msg", *keep)


def worst_case_spans(lines: DataFrame) -> DataFrame:
    """The worst values that ``lines`` give, once per span of ticks that share them.

    Groups start and end at full hours, and flights last full hours, so nothing
    changes between two of them: a span is a full hour's tick, or the ticks up
    to the next. ``time`` is its first tick, ``until`` its last. Expects the
    columns of ``carried_forecasts`` and resolved groups.
    """
    rows = lines.select("icao", "time", "n", F.col("content").alias("taf_msg"), "groups")
    kept = StructType([rows.schema[c] for c in ("icao", "taf_msg", "time")] + [StructField("until", TimestampNTZType())])
    worked_out = rows.mapInArrow(spans_with_worst_values, StructType([*kept, *VALUES]))
    return worked_out.select("icao", "time", *[v.name for v in VALUES], "taf_msg", "until")


def ticks_of_spans(spans: DataFrame) -> DataFrame:
    """Every 10-minute tick of ``worst_case_spans`` with its span's values."""
    n = F.timestamp_diff("MINUTE", F.col("time"), F.col("until")) / GRID_STEP_MINUTES
    ticks = spans.withColumn("_k", F.explode(F.sequence(F.lit(0), n.cast("int"))))
    return ticks.withColumn("time", _tick(F.col("time"), F.col("_k"))).drop("until", "_k")


def worst_case_of_carried(lines: DataFrame) -> DataFrame:
    """The rows of ``worst_case_forecast`` for every tick that ``lines`` hold for."""
    return ticks_of_spans(worst_case_spans(lines))


def forecast_coverage(ticks: DataFrame) -> DataFrame:
    """Grade of every kept group against each flight of 0..5 h from each tick, per vis and ceiling."""
    t = F.col("time")
    exploded = ticks.select(
        "icao",
        "time",
        F.get(F.col("groups"), 0).alias("_main"),
        F.explode(F.sequence(F.lit(0), F.lit(len(HORIZONS) - 1))).alias("h"),
        "groups",
    ).select("icao", "time", "h", "_main", F.explode("groups").alias("g"))
    u = F.timestamp_add("HOUR", F.col("h"), t)
    g = F.col("g")
    ok = taf.usable_at(g, t)
    return exploded.select(
        "icao",
        "time",
        "h",
        g["pos"].alias("pos"),
        g["kind"].alias("kind"),
        taf.group_grade(g, g["vis"], F.col("_main.vis"), t, u, ok).alias("grade_vis"),
        taf.group_grade(g, g["ceil"], F.col("_main.ceil"), t, u, ok).alias("grade_ceil"),
    )
