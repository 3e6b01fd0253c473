"""Column expressions that decode a coded observation (METAR) in place.

All of it runs as built-in regular-expression and array expressions, so an
observation archive decodes inside whole-stage code generation, one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text from a trend or remark keyword on is not part of the observation.
TREND_OR_REMARK = r"(?s)(^|\s)(TEMPO|BECMG|NOSIG|RMK)(?=[\s=]|$).*$"

# A token is found by the white space before it, which is quicker than looking back from each place.
TEMPERATURE = r"\s(M?\d{2})/(?:M?\d{2}|//)?(?=\s)"
VISIBILITY = r"\s(\d{4})(?:NDV)?(?=\s)"
RUNWAY_VALUE = r"\sR\d{2}[LRC]?/[PM]?(\d{4})"
CEILING_LAYER = r"\s(?:BKN|OVC|VV)(\d{3}|///)(?=CB|TCU|///|\s)"
LOW_LAYER = r"\s(?:FEW|SCT)(\d{3}|///)(?=CB|TCU|///|\s)"
NO_CEILING = r"\s(CAVOK|SKC|CLR|NSC|NCD)(?=\s)"
CAVOK = r"\sCAVOK(?=\s)"

# Sentinels kept from the archive conventions.
VIS_10KM = 10000
NO_RVR = 2001
NO_CEIL = 9999


def observation_body(content: Column) -> Column:
    """The observation part, padded with spaces and without '=' so tokens are space-delimited."""
    body = F.regexp_replace(content, TREND_OR_REMARK, "")
    return F.concat(F.lit(" "), F.translate(body, "=", " "), F.lit(" "))


def heights_ft(layers: Column) -> Column:
    """Layer heights in hundreds of feet as feet; an unknown height (///) is 0."""
    return F.transform(layers, lambda h: F.coalesce(h.try_cast("int") * 100, F.lit(0)))


def temperature(body: Column) -> Column:
    return F.translate(F.regexp_extract(body, TEMPERATURE, 1), "M", "-").try_cast("int")


def visibility(body: Column) -> Column:
    digits = F.regexp_extract(body, VISIBILITY, 1)
    v = F.replace(digits, F.lit("9999"), F.lit(str(VIS_10KM))).try_cast("int")
    return F.coalesce(v, F.when(body.rlike(CAVOK), VIS_10KM))


def runway_visual_range(body: Column) -> Column:
    values = F.transform(F.regexp_extract_all(body, F.lit(RUNWAY_VALUE), 1), lambda x: x.cast("int"))
    return F.coalesce(F.array_max(values), F.lit(NO_RVR))


def lowest_few_or_scattered(body: Column) -> Column:
    return F.array_min(heights_ft(F.regexp_extract_all(body, F.lit(LOW_LAYER), 1)))


def ceiling(body: Column, low: Column) -> Column:
    """The ceiling in feet; ``low`` is the observation's lowest few or scattered layer."""
    layers = F.array_min(heights_ft(F.regexp_extract_all(body, F.lit(CEILING_LAYER), 1)))
    clear = low.isNotNull() | body.rlike(NO_CEILING)
    return F.least(F.when(clear, F.lit(NO_CEIL)), layers)


def decoded_measures(content: Column) -> dict[str, Column]:
    """Named measure columns decoded from a raw observation text."""
    body = observation_body(content)
    low = lowest_few_or_scattered(body)
    ceil = ceiling(body, low)
    return {
        "temp": temperature(body),
        "vis": visibility(body),
        "rvr": runway_visual_range(body),
        "ceil": ceil,
        "base": F.least(ceil, low),
    }
