"""Column expressions for coded forecasts (TAF).

A forecast is split once per archive line into an ordered array of groups
(main, TEMPO, BECMG) with validity and measures. Later steps grade those groups
against flights from each 10-minute tick and fold them in message order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightwx.functions.text import trimmed

# A change group starts at one of these keywords; only 'PROB30 TEMPO' / 'PROB40 TEMPO' stays one group.
GROUP_SPLIT = (
    r"(?<=\S)\s+(?=(?:BECMG|PROB[34]0|FM\d{6})(?:\s|$))"
    r"|(?<=\S)(?<!PROB[34]0)\s+(?=TEMPO(?:\s|$))"
)
VALIDITY = r"\s(\d{2})(\d{2})/(\d{2})(\d{2})(?=\s)"
VISIBILITY = r"\s(\d{4})(?=\s)"
NO_CEILING = r"\s(?:CAVOK|SKC|NSC|NCD|(?:FEW|SCT)(?:\d{3}|///))"
CEILING_LAYER = r"\s(?:BKN|OVC)(\d{3})"
VERTICAL_VISIBILITY = r"\sVV(\d{3})"
LOW_LAYER = r"\s(?:FEW|SCT)(\d{3}|///)"
CAVOK = r"\sCAVOK(?=\s)"

MAIN, TEMPO, BECMG = "MAIN", "TEMPO", "BECMG"

# A change group deteriorates a measure if it is below the main value, or below this without one.
NO_MAIN_VALUE = 10001

# A group's start must lie within this many hours of the flight's hour.
START_WINDOW_HOURS = 29

GROUP_TYPE = (
    "struct<pos:int,kind:string,start_day:int,start_hour:int,end_day:int,end_hour:int,"
    "vis:int,ceil:int,low:int>"
)


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _group_kind(text: Column, i: Column) -> Column:
    return (
        F.when(i == 0, F.lit(MAIN))
        .when(text.rlike(r"^TEMPO(\s|$)") | text.rlike(r"^PROB[34]0\s+TEMPO(\s|$)"), F.lit(TEMPO))
        .when(text.rlike(r"^BECMG(\s|$)"), F.lit(BECMG))
    )


def _validity_part(text: Column, k: int) -> Column:
    return F.regexp_extract(text, VALIDITY, k).try_cast("int")


def _group_vis(text: Column) -> Column:
    v = F.replace(F.regexp_extract(text, VISIBILITY, 1), F.lit("9999"), F.lit("10000")).try_cast("int")
    return F.coalesce(v, F.when(text.rlike(CAVOK), 10000))


def _heights(text: Column, pattern: str) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 1),
        lambda h: F.coalesce(h.try_cast("int") * 100, F.lit(0)),
    )


def _group_ceil(text: Column) -> Column:
    layers = F.array_min(_heights(text, CEILING_LAYER))
    vv = F.array_min(F.filter(_heights(text, VERTICAL_VISIBILITY), lambda h: h > 0))
    return F.least(F.when(text.rlike(NO_CEILING), F.lit(9999)), layers, vv)


def _group_low(text: Column) -> Column:
    return F.array_min(_heights(text, LOW_LAYER))


def forecast_groups(content: Column) -> Column:
    """Ordered kept groups of a forecast as ``array<GROUP_TYPE>``; empty without a main validity."""
    clean = F.regexp_replace(content, r"[=\s]+$", "")
    texts = F.split(trimmed(clean), GROUP_SPLIT)
    tagged = F.transform(texts, lambda t, i: F.struct(_group_kind(t, i).alias("kind"), _padded(t).alias("text")))
    kept = F.filter(tagged, lambda g: g["kind"].isNotNull())
    groups = F.transform(
        kept,
        lambda g, i: F.struct(
            i.alias("pos"),
            g["kind"].alias("kind"),
            _validity_part(g["text"], 1).alias("start_day"),
            _validity_part(g["text"], 2).alias("start_hour"),
            _validity_part(g["text"], 3).alias("end_day"),
            _validity_part(g["text"], 4).alias("end_hour"),
            _group_vis(g["text"]).alias("vis"),
            _group_ceil(g["text"]).alias("ceil"),
            _group_low(g["text"]).alias("low"),
        ),
    )
    # As the one element of an array, the groups are worked out once, not again for each look at them.
    with_main_validity = F.filter(
        F.array(groups), lambda g: F.get(g, 0)["start_day"].isNotNull() & F.get(g, 0)["end_day"].isNotNull()
    )
    return F.coalesce(F.get(with_main_validity, 0), F.array().cast(f"array<{GROUP_TYPE}>"))


def _month_start(ts: Column, months: int) -> Column:
    return F.add_months(F.trunc(ts.cast("date"), "month"), months)


def _on_day(month_start: Column, day: Column, hour: Column) -> Column:
    """Timestamp at ``day`` and ``hour`` (24 meaning the next midnight) of a month; NULL if no such day."""
    exists = day.between(1, F.dayofmonth(F.last_day(month_start))) & hour.between(0, 24)
    return F.when(exists, F.timestamp_add("HOUR", (day - 1) * 24 + hour, month_start.cast("timestamp_ntz")))


def resolve_start(issued: Column, day: Column, hour: Column) -> Column:
    """The occurrence of (day, hour) nearest the issue time, in the issue's month or a neighbour.

    No clock time has hour 24, so a start written with hour 24 never resolves.
    """
    found = [_on_day(_month_start(issued, k), day, hour) for k in (0, -1, 1)]
    by_distance = F.transform(
        F.filter(F.array(*found), lambda c: c.isNotNull()),
        lambda c, i: F.struct(F.abs(F.timestamp_diff("MINUTE", issued, c)).alias("away"), i.alias("i"), c.alias("at")),
    )
    return F.when(hour < 24, F.array_min(by_distance)["at"])


def resolve_end(start: Column, day: Column, hour: Column) -> Column:
    """First time at or after ``start`` with this (day, hour), searched over the next three months."""
    cands = [_on_day(_month_start(start, k), day, hour) for k in (0, 1, 2)]
    return F.array_min(F.filter(F.array(*cands), lambda c: c >= start))


def resolved_groups(groups: Column, issued: Column) -> Column:
    """Add resolved start ``s`` and end ``e`` timestamps to each group (once per forecast line)."""
    with_start = F.transform(
        groups, lambda g: g.withField("s", resolve_start(issued, g["start_day"], g["start_hour"]))
    )
    return F.transform(with_start, lambda g: g.withField("e", resolve_end(g["s"], g["end_day"], g["end_hour"])))


def interval_grade(s: Column, e: Column, t: Column, u: Column) -> Column:
    """2 if [s, e] covers the whole flight [t, u], 1 if it covers part, else 0."""
    return (
        F.when((s <= t) & (e >= u), 2)
        .when(((s < u) & (e > t)) | ((s >= t) & (e <= u)), 1)
        .otherwise(0)
    )


def group_grade(g: Column, value: Column, main_value: Column, t: Column, u: Column, usable: Column) -> Column:
    """Coverage grade of group ``g`` for one measure: NULL without the measure, else 0, 1 or 2."""
    deteriorating = value < F.coalesce(main_value, F.lit(NO_MAIN_VALUE))
    s, e = g["s"], g["e"]
    kind = g["kind"]
    graded = (
        F.when(~usable, 0)
        .when(kind == MAIN, interval_grade(s, e, t, u))
        .when(kind == TEMPO, F.when(deteriorating, interval_grade(s, e, t, u)).otherwise(0))
        .when(kind == BECMG, F.when(e <= t, 2).when(deteriorating & (s < u), 1).otherwise(0))
        .otherwise(0)
    )
    return F.when(value.isNotNull(), graded)


def usable_at(g: Column, t: Column) -> Column:
    """Validity resolvable for a flight starting at tick ``t``: start within ±29 h of t's hour."""
    t0 = F.date_trunc("hour", t)
    near = F.abs(F.timestamp_diff("MINUTE", t0, g["s"])) <= START_WINDOW_HOURS * 60
    return g["s"].isNotNull() & g["e"].isNotNull() & F.coalesce(near, F.lit(False))
