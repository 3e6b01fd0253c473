"""Renewed decision sheets; rules and decisions are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightwx.operators.labels import IFR_SCENARIOS
from flightwx.plans import jobs
from flightwx.sources import config
from flightwx.sources.config import IFR_FLAGS, RULE_COLUMNS, VFR_KEYS

from .test_sectors import IFR_RULES, VFR_RULES

RULES = "scheme string, " + ", ".join(f"{k} {'string' if k in ('vfr_label', 'label') else 'int'}" for k in RULE_COLUMNS[1:])


def rule(scheme, label, ok, **keys):
    return tuple({"scheme": scheme, "label": label, "ok": ok, **keys}.get(c) for c in RULE_COLUMNS)


def vfr(*values):
    return dict(zip((*VFR_KEYS, "night"), values))


IFR0 = dict(vfr_label="DAY", ifr_limit=1, t7=1, alternate7=0, cld_break=1, night=0)


def test_counts_add_up_to_the_archives_rows(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    sheets = jobs.label_sheet_refresh(spark, folder)
    rules = jobs.ArchiveTables(spark, folder)
    totals = {r.scheme: r.n for r in sheets.groupBy("scheme").agg(F.sum("n").alias("n")).collect()}
    criteria = jobs.ifr_criteria(spark, folder).count() + jobs.non_ifr_criteria(spark, folder).count()
    assert totals == {"VFR0": jobs.sector_vfr(spark, folder).count(), "VFR0_3STATE": jobs.sector_vfr_three_state(spark, folder).count()} | dict.fromkeys(IFR_SCENARIOS, criteria)
    assert sheets.where("label IS NOT NULL").count() == rules.vfr_rules.count() + rules.ifr_rules.count()


def test_only_different_labels_of_one_key_are_a_conflict(spark):
    load = lambda *rows: config.load_decision_tables(spark.createDataFrame([("VFR0", 1, 1, 1, 1, 1, 0, 5, *r) for r in rows], VFR_RULES), spark.createDataFrame([], IFR_RULES))
    assert load(("day", 1), ("day", 0), ("day", 1)).count() == 3
    for other in ("night", None):
        with pytest.raises(ValueError, match="different labels"):
            load(("day", 1), (other, 1))
