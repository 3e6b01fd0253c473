"""How good forecasts were: against what was observed, and against their own amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.text import file_station
from flightwx.operators import forecast
from flightwx.operators.decode import readable_lines
from flightwx.operators.losses import MINIMA
from flightwx.operators.weather import FORECAST_VALUES, vfr_tests

HOUR = 3600


def forecast_verification(weather: DataFrame) -> DataFrame:
    """Per station, flight length and visual minimum, how often the worst-case forecast and the observed weather agreed.

    A flight counts if there are observations at its very start and end. The
    observed values are the lowest in between. Windows run per station and day,
    so a day also gets the next day's first hours.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    last = forecast.HORIZONS[-1]
    days = F.array_distinct(F.array(F.to_date("time"), F.to_date(F.timestamp_add("HOUR", F.lit(-last), F.col("time")))))
    rows = weather.select("*", F.timestamp_diff("SECOND", epoch, F.col("time")).alias("_s"), F.explode(days).alias("_day"))

    flights = []
    for h in forecast.HORIZONS:
        ahead = Window.partitionBy("icao", "_day").orderBy("_s").rangeBetween(0, h * HOUR)
        flights.append(
            F.struct(
                F.lit(h).alias("h"),
                (F.max("_s").over(ahead) == F.col("_s") + h * HOUR).alias("whole"),
                F.min("metar_vis").over(ahead).alias("vis"),
                F.min("metar_ceil").over(ahead).alias("ceil"),
                F.col(f"taf{h}h_vis").alias("taf_vis"),
                F.col(f"taf{h}h_ceil").alias("taf_ceil"),
            )
        )
    own_day = F.to_date("time") == F.col("_day")
    cases = rows.select("icao", own_day.alias("_own"), F.array(*flights).alias("flights")).filter("_own")
    cases = cases.select("icao", F.inline("flights")).filter("whole").dropna(subset=["vis", "ceil", "taf_vis", "taf_ceil"])

    seen = vfr_tests(F.col("vis"), F.col("ceil"), F.col("ceil"))
    said = vfr_tests(F.col("taf_vis"), F.col("taf_ceil"), F.col("taf_ceil"))
    tests = F.array(*(F.struct(F.lit(m).alias("minimum"), said[m].alias("said"), seen[m].alias("seen")) for m in MINIMA))
    return cases.select("icao", "h", F.inline(tests)).groupBy("icao", "h", "minimum").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("said") & F.col("seen")).alias("both_ok"),
        F.count_if(F.col("said") & ~F.col("seen")).alias("too_optimistic"),
        F.count_if(~F.col("said") & F.col("seen")).alias("too_pessimistic"),
        F.count_if(~F.col("said") & ~F.col("seen")).alias("both_below"),
    )


def forecast_amendment_effect(taf_raw: DataFrame) -> DataFrame:
    """Per station and calendar month of issue, how many forecasts were amended, and how many amendments changed a worst-case value."""
    lines = readable_lines(taf_raw).withColumn("icao", file_station(F.col("file_name")))
    order = F.struct("year", "seq", "file_name")
    issues = lines.groupBy("icao", "time").agg(F.min_by("content", order).alias("original"), F.max_by("content", order).alias("content"))
    ticks = forecast.forecast_grid(issues).filter(F.col("original") != F.col("content"))

    # Each tick once with the original and once with the final text.
    both = ticks.select("icao", "issued", "time", F.explode(F.array("original", "content")).alias("content"))
    texts = both.select("icao", F.col("issued").alias("time"), "content").distinct()
    groups = forecast.with_resolved_groups(texts).withColumnRenamed("time", "issued")
    values = forecast.worst_case_forecast(both.join(groups, ["icao", "issued", "content"]))
    differ = values.groupBy("icao", "time").agg(F.count_distinct(F.struct(*FORECAST_VALUES)).alias("_n")).filter("_n > 1")
    changed = ticks.join(differ, ["icao", "time"], "left_semi").select("icao", F.col("issued").alias("time")).distinct()

    marked = issues.join(changed.withColumn("_changed", F.lit(True)), ["icao", "time"], "left")
    counts = marked.groupBy("icao", F.month("time").alias("month")).agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("original") != F.col("content")).alias("amended"),
        F.count("_changed").alias("changed"),
    )
    return counts.withColumn("changed_share", F.when(F.col("amended") > 0, F.col("changed") / F.col("amended")))
