"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from flightwx.plans.stages import WeatherStages
from flightwx.session import dealt


def test_vfr_report_is_partitioning_independent(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            report = WeatherStages(spark, folder, materialize=False).vfr_report
            results.append(sorted(tuple(r) for r in report.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
    assert len(results[0]) > 0


def test_a_larger_table_gives_more_tasks_not_larger_ones(spark):
    for rows in (100, 1000):
        tasks = dealt(spark.range(rows), 5, "id").rdd.getNumPartitions()
        assert rows / tasks <= 5
