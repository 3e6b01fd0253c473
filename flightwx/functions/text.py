"""Column expressions for archive text: strict times, file names, station lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive time stamps are 'YYYY-MM-DD HH:MM:SS' exactly; anything else is malformed.
TTIME_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Archive file names: STATION_YEAR_KIND.dat, kind METAR or TAF.
FILE_NAME_FORM = r"^([^_]+)_(\d{4})_(METAR|TAF)\.dat$"


def parse_ttime(c: Column) -> Column:
    """Timestamp of a strictly formed archive time, NULL for any other text or an impossible date."""
    return F.when(c.rlike(TTIME_FORM), c.try_cast("timestamp_ntz"))


def file_station(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, FILE_NAME_FORM, 1), F.lit(""))


def file_year(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, FILE_NAME_FORM, 2), F.lit("")).try_cast("int")


def file_kind(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, FILE_NAME_FORM, 3), F.lit(""))


def trimmed(c: Column) -> Column:
    """Text without white space at its ends: spaces, tabs and line ends alike."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    return c.isNull() | ~c.rlike(r"\S")


def first_token(c: Column) -> Column:
    """The message's first token (the reporting station)."""
    return F.nullif(F.regexp_extract(c, r"^\s*([^\s=]+)", 1), F.lit(""))


def station_code(c: Column) -> Column:
    """A single station cell, trimmed and upper-cased; blank gives NULL."""
    return F.nullif(F.upper(trimmed(c)), F.lit(""))


def station_list(c: Column) -> Column:
    """A ';'-joined station list as an array: entries trimmed, upper-cased, blanks dropped, order and repeats kept."""
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ";"), lambda s: F.upper(trimmed(s)))
    return F.filter(parts, lambda s: s != "")
