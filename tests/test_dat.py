"""Reading .dat files; all reports here are made up for the test."""

from __future__ import annotations

import pytest

from flightwx.plans import jobs
from flightwx.sources.dat import import_archive, read_dat

FILES = {
    "metar/QAAA_2018_METAR.dat": "ttime;content\n2018-01-01 00:20:00;QAAA 010020Z 9999 BKN010 05/01 Q1010=\n2018-01-01 00:20:00;QAAA 010020Z 9999 BKN010 05/01 Q1010=\n;\n 2018-01-01 00:50:00 ; x \n",
    "metar/QAAA_2019_METAR.dat": 'station;content;ttime\r\nQAAA;"QAAA 010020Z ""RMK; a\nb"" 4000=";2019-01-01 00:20:00\r\nQAAA;short\r\n',
    "metar/QBBB_2018_METAR.dat": "﻿content;ttime;ttime2\nQBBB é;2018-01-01 00:20:00;no\n\n;2018-01-01 00:50:00;no\n",
    "metar/QCCC_2018_METAR.dat": "",
    "metar/notes.dat": "never read",
    "taf/QAAA_2018_TAF.dat": "ttime;content\n2018-01-01 23:30:00;QAAA 012330Z 0200/0224 9999 BKN010=\n",
}


@pytest.fixture
def source(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_records_keep_their_order_and_text(spark, source):
    assert rows(read_dat(spark, source, "METAR")) == sorted(
        [
            ("QAAA_2018_METAR.dat", 1, "2018-01-01 00:20:00", "QAAA 010020Z 9999 BKN010 05/01 Q1010="),
            ("QAAA_2018_METAR.dat", 2, "2018-01-01 00:20:00", "QAAA 010020Z 9999 BKN010 05/01 Q1010="),
            ("QAAA_2018_METAR.dat", 3, None, None),
            ("QAAA_2018_METAR.dat", 4, " 2018-01-01 00:50:00 ", " x "),
            ("QAAA_2019_METAR.dat", 1, "2019-01-01 00:20:00", 'QAAA 010020Z "RMK; a\nb" 4000='),
            ("QAAA_2019_METAR.dat", 2, None, "short"),
            ("QBBB_2018_METAR.dat", 1, "2018-01-01 00:20:00", "QBBB é"),
            ("QBBB_2018_METAR.dat", 2, "2018-01-01 00:50:00", None),
        ],
        key=str,
    )


def test_only_chosen_files_are_read(spark, source, tmp_path):
    (tmp_path / "metar" / "QBBB_2019_METAR.dat").write_text("a file without the columns, which fails if it is read")
    names = lambda **chosen: {r.file_name for r in read_dat(spark, source, "METAR", **chosen).collect()}
    assert names(stations=["QAAA", "QZZZ"]) == {"QAAA_2018_METAR.dat", "QAAA_2019_METAR.dat"}
    assert names(years=[2018, 1999]) == {"QAAA_2018_METAR.dat", "QBBB_2018_METAR.dat"}
    assert names(stations=["QBBB"], years=[2018]) == {"QBBB_2018_METAR.dat"}
    assert names(stations=["QZZZ"]) == names(stations=[]) == names(years=[]) == set()
    with pytest.raises(Exception, match="QBBB_2019_METAR.dat has no column content, ttime"):
        names(stations=["QBBB"])


def test_other_jobs_start_from_the_imported_tables(spark, source, tmp_path):
    archive = f"{tmp_path}/archive"
    for _ in range(2):  # a repeated import replaces the tables
        lines = import_archive(spark, source, archive)
        assert lines.count() == 9
    assert {(r.kind, r.icao, r.year) for r in lines.collect()} == {("METAR", "QAAA", 2018), ("METAR", "QAAA", 2019), ("METAR", "QBBB", 2018), ("TAF", "QAAA", 2018)}
    assert rows(jobs.scan_reports(spark, archive)) == rows(lines)
    assert jobs.latest_forecast(spark, archive).count() == 1
