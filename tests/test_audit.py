"""Seeded review samples: repeatable, bounded per sector, and made only of source rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from flightwx.operators import audit
from flightwx.sources.store import write_sector_table


def _audit_rows(spark):
    rows = []
    start = datetime(2018, 1, 1)
    for sector, n in (("BIG_1", 300), ("SMALL_1", 7)):
        for k in range(n):
            t = start + timedelta(minutes=30 * k)
            for icao in ("QAAA", "QBBB"):
                rows.append((sector, t, icao, 9999, 9999, 9999, "made-up report", k % 3 == 0, True, True, True, True, False, "DAY_HEMS_VFR"))
    schema = (
        "sector string, time timestamp_ntz, icao string, vis int, ceil int, base int, metar_msg string, night boolean, "
        "vfr_3000 boolean, vfr_2000 boolean, vfr_500 boolean, vfr_night boolean, vfr_night_few_cloud boolean, vfr_label string"
    )
    return spark.createDataFrame(rows, schema)


def test_vfr_sample_is_repeatable_and_bounded(spark):
    rows = _audit_rows(spark)
    first = sorted(tuple(r) for r in audit.audit_sample_vfr(rows, seed=11, n_times=50).collect())
    again = sorted(tuple(r) for r in audit.audit_sample_vfr(rows, seed=11, n_times=50).collect())
    other = sorted(tuple(r) for r in audit.audit_sample_vfr(rows, seed=12, n_times=50).collect())
    assert first == again
    assert first != other
    times = {}
    for r in first:
        times.setdefault(r[1], set()).add(r[2])
    assert len(times["BIG_1"]) == 50 and len(times["SMALL_1"]) == 7
    assert all(r[0] == "vfr" and r[6] in ("day", "night") for r in first)
    assert len(first) == 2 * (50 + 7)


def test_stored_audit_rows_have_a_file_for_each_sector_not_for_each_task(spark, tmp_path):
    rows = _audit_rows(spark).repartition(5)
    kept = write_sector_table(rows, str(tmp_path / "audit"))
    assert len(list((tmp_path / "audit").glob("sector=*/*.parquet"))) == 2
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.collect()))


def _decisions(spark, n):
    start = datetime(2018, 1, 1)
    rows = [(s, start + timedelta(hours=k), None if k % 5 == 4 else "DAY_HEMS_VFR", k % 2 == 0, *[k % 3 == 0] * 5) for s in ("H1_1", "H1_2") for k in range(n)]
    flags = ", ".join(f"{f} boolean" for f in ("night", "vfr_3000", "vfr_2000", "vfr_500", "vfr_night", "vfr_night_few_cloud"))
    return rows, spark.createDataFrame(rows, f"sector string, time timestamp_ntz, vfr_label string, {flags}")


def test_every_labelled_decision_shows_all_route_stations(spark):
    rows, decisions = _decisions(spark, 20)
    routes = {"H1_1": ("QA", "QB"), "H1_2": ("QB",)}
    roles = spark.createDataFrame([(s, "route", k, i) for s, r in routes.items() for k, i in enumerate(r)] + [("H1_2", "scene", 0, "QA")], "sector string, role string, pos int, icao string")
    seen = [(i, rows[k][1], 10 * k, 20, 30, f"{i}{k}") for i in ("QA", "QB", "QC") for k in range(20)]
    flags = spark.createDataFrame(seen, "icao string, time timestamp_ntz, metar_vis int, metar_ceil int, metar_base int, metar_msg string")
    whole = audit.vfr_audit(decisions.union(decisions), flags, roles)
    got = sorted((r.sector, r.time, r.icao, r.vis, r.metar_msg, r.night, r.vfr_500, r.vfr_label) for r in whole.collect())
    want = [(s, t, i, 10 * (k % 20), f"{i}{k % 20}", night, low, label) for k, (s, t, label, night, _, _, low, *_) in enumerate(rows) if label for i in routes[s]]
    assert got == sorted(want)
    # Choosing times before their evidence is gathered gives the same sample.
    chosen = audit.sampled_times(decisions.filter("vfr_label IS NOT NULL"), 5, 7)
    early, late = audit.vfr_review(audit.vfr_audit(chosen, flags, roles)), audit.audit_sample_vfr(whole, 5, 7)
    assert sorted(map(tuple, early.collect())) == sorted(map(tuple, late.collect()))
    assert early.count() == 7 * 3


def test_instrument_labels_show_the_first_two_alternates(spark):
    start = datetime(2018, 1, 1)
    flags = ("ifr_limit", "t7", "alternate7", "cld_break", "cld_break_apch", "onscene_vfr", "apch_min", "night")
    rows = [(sc, s, start + timedelta(hours=k), f"{sc}{k}", *(k >> b & 1 == 1 for b in range(8))) for sc in ("IFR0", "IFR3", "IFR3.1") for s in ("H1_1", "H1_2") for k in range(30)]
    labelled = spark.createDataFrame(rows, "scenario string, sector string, time timestamp_ntz, label string, " + ", ".join(f"{f} boolean" for f in flags))
    alternates = {"H1_1": ("QA", "QB", "QC"), "H1_2": ("QC",)}
    roles = spark.createDataFrame([(s, "alternate", k, i) for s, a in alternates.items() for k, i in enumerate(a)], "sector string, role string, pos int, icao string")
    weather = spark.createDataFrame([(i, start + timedelta(hours=k), f"{i}{k}", None if k % 2 else f"taf {i}") for i in ("QA", "QC") for k in range(0, 30, 3)], "icao string, time timestamp_ntz, metar_msg string, taf_msg string")
    got = {(r.scenario, r.sector, r.time): r for r in audit.ifr_audit(labelled, weather, roles).collect()}
    assert got.keys() == {r[:3] for r in rows if r[0] != "IFR3.1"}
    for row in rows:
        r = got.get(row[:3])
        if r is None:
            continue
        assert (r.label, *(r[f] for f in flags)) == row[3:]
        k = (row[2] - start) // timedelta(hours=1)
        reports = lambda i: (f"{i}{k}", None if k % 2 else f"taf {i}") if i in ("QA", "QC") and k % 3 == 0 else (None, None)
        first, second, *_ = (*alternates[row[1]], None, None)
        assert (r.alt1, r.alt1_metar, r.alt1_taf) == (first, *reports(first))
        assert (r.alt2, r.alt2_metar, r.alt2_taf) == (second, *reports(second))
    sample = audit.ifr_review(audit.ifr_audit(audit.sampled_rows(labelled, 3, 10), weather, roles)).collect()
    assert len(sample) == 4 * 10 and all(got[r.scenario, r.sector, r.time].label == r.label for r in sample)
