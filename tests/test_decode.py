"""Decoding coded observations and forecasts; every message here is made up for the test."""

from __future__ import annotations

from flightwx.operators import decode

from .conftest import raw_lines

F = "QABC_2018_METAR.dat"


def _decode(spark, messages):
    rows = [(F, i + 1, f"2018-01-01 00:{10 + i:02d}:00", m) for i, m in enumerate(messages)]
    out = decode.decode_observations(raw_lines(spark, rows)).orderBy("seq").collect()
    return [(r.icao, r.temp, r.vis, r.rvr, r.ceil, r.base) for r in out]


def test_observation_measures(spark):
    got = _decode(
        spark,
        [
            "QABC 010010Z 11012KT 9999 FEW015 M11/M19 Q1013 NOSIG=",
            "QABC 010020Z 22005KT 3500 -RA BKN002 05/03 Q1029 NOSIG=",
            "QABC 010030Z 22005KT CAVOK 12/03 Q1029=",
            "QABC 010040Z 22005KT 0800 R22L/0600V1000U R04/P2000N FG VV002 M01/M01 Q1001=",
            "QABC 010050Z 22005KT 1 1/2SM BR FEW020 BKN120 // Q1001=",
            "QABC 010100Z 22005KT 7000 FEW///CB BKN/// 08/06 Q1000 TEMPO 2000 OVC001=",
            "QABC 010110Z NIL=",
            "QABC 010120Z 22005KT 6000NDV SCT030 RMK BKN001 10/10=",
        ],
    )
    assert got == [
        ("QABC", -11, 10000, 2001, 9999, 1500),
        ("QABC", 5, 3500, 2001, 200, 200),
        ("QABC", 12, 10000, 2001, 9999, 9999),
        ("QABC", -1, 800, 2000, 200, 200),
        ("QABC", None, None, 2001, 9999, 2000),
        ("QABC", 8, 7000, 2001, 0, 0),
        ("QABC", None, None, 2001, None, None),
        ("QABC", None, 6000, 2001, 9999, 3000),
    ]


def test_ceiling_is_a_minimum_not_a_cap(spark):
    got = _decode(spark, ["QABC 010010Z 00000KT 9999 BKN120 10/05 Q1010=", "QABC 010020Z 00000KT 9999 FEW020 BKN120 10/05 Q1010="])
    assert [g[4] for g in got] == [12000, 9999]
    assert [g[5] for g in got] == [12000, 2000]


def test_unreadable_lines_are_not_decoded(spark):
    rows = [
        (F, 1, "2018-01-01 00:10:00", None),
        (F, 2, "2018-01-01 00:20:00", "   "),
        (F, 3, "2018-01-01T00:30:00", "QABC 010030Z 9999 10/05="),
        (F, 4, "2018-02-30 00:40:00", "QABC 300040Z 9999 10/05="),
        (F, 5, "2018-01-01 00:50:00", "QABC 010050Z 9999 10/05="),
    ]
    df = raw_lines(spark, rows)
    assert [r.seq for r in decode.decode_observations(df).collect()] == [5]
    reasons = {r.seq: r.reason for r in decode.decode_rejects(df).collect()}
    assert reasons == {1: "no_content", 2: "no_content", 3: "bad_time", 4: "bad_time"}


def test_latest_line_in_file_order_wins(spark):
    rows = [
        ("QABC_2018_METAR.dat", 10, "2018-01-01 00:20:00", "QABC 010020Z 9999 10/05="),
        ("QABC_2018_METAR.dat", 900, "2018-01-01 00:20:00", "QABC 010020Z 3000 10/05="),
        ("QABC_2018_METAR.dat", 11, "2018-01-01 00:50:00", "QABC 010050Z 4000 10/05="),
        ("QABC_2018_METAR.dat", 11, "2018-01-01 00:50:00", "QABC 010050Z 4000 10/05="),
    ]
    out = {(r.time.minute): r.vis for r in decode.observations(raw_lines(spark, rows)).collect()}
    assert out == {20: 3000, 50: 4000}


def test_forecast_groups(spark):
    msg = (
        "QABC 011430Z 0115/0215 12010KT 2000 SHSN SCT025 BKN008 TEMPO 0121/0123 2000 -SN OVC008 "
        "FM012300 2500 BR BKN005 PROB30 TEMPO 0201/0205 0600 FG VV000 BECMG 0205/0207 CAVOK PROB40 0208/0210 0300 FG="
    )
    df = raw_lines(spark, [("QABC_2018_TAF.dat", 1, "2018-01-01 14:30:00", msg)])
    got = [
        (r.pos, r.kind, r.start_day, r.start_hour, r.end_day, r.end_hour, r.vis, r.ceil, r.low)
        for r in decode.decode_forecasts(df).orderBy("pos").collect()
    ]
    assert got == [
        (0, "MAIN", 1, 15, 2, 15, 2000, 800, 2500),
        (1, "TEMPO", 1, 21, 1, 23, 2000, 800, None),
        (2, "TEMPO", 2, 1, 2, 5, 600, None, None),
        (3, "BECMG", 2, 5, 2, 7, 10000, 9999, None),
    ]


def test_forecast_without_validity_is_dropped(spark):
    df = raw_lines(spark, [("QABC_2018_TAF.dat", 1, "2018-01-01 14:30:00", "QABC 011430Z NIL=")])
    assert decode.decode_forecasts(df).count() == 0


def test_only_prob_tempo_merges(spark):
    msg = "QABC 032030Z 0321/0421 27007KT 8000 SCT100 PROB30 BECMG 0321/0324 7000 SCT025 PROB40 TEMPO 0407/0412 3000 BR="
    df = raw_lines(spark, [("QABC_2018_TAF.dat", 1, "2018-01-03 20:30:00", msg)])
    got = [(r.pos, r.kind, r.vis) for r in decode.decode_forecasts(df).orderBy("pos").collect()]
    assert got == [(0, "MAIN", 8000), (1, "BECMG", 7000), (2, "TEMPO", 3000)]


def test_tabs_and_line_ends_are_white_space(spark):
    lines = [("QABC_2018_METAR.dat", 1, "2018-01-01 00:20:00", "\t"), ("QABC_2018_METAR.dat", 2, "2018-01-01 00:50:00", "QABC 010050Z 11012KT 9999 FEW015 M11/M19 Q1013=\n")]
    raw = raw_lines(spark, lines)
    assert {r.seq: r.reason for r in decode.decode_rejects(raw).collect()} == {1: "no_content"}
