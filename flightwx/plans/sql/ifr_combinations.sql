-- How often each IFR decision key occurs per scenario; keys a scenario does not use are NULL.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@conf@,
@with_taf@,
@observed@,
@alt_flags@,
@alternates@,
@onscene@,
@criteria@,
@non_ifr@,
@all_criteria@
SELECT scenario, coalesce(vfr_label, '-999') AS vfr_label, CASE WHEN scenario IN ('IFR0', 'IFR3', 'IFR3.1', 'IFR3.2') THEN CAST(coalesce(CAST(ifr_limit AS INTEGER), -999) AS INTEGER) END AS ifr_limit, CASE WHEN scenario IN ('IFR0', 'IFR3') THEN CAST(coalesce(CAST(t7 AS INTEGER), -999) AS INTEGER) END AS t7, CASE WHEN scenario IN ('IFR3.1') THEN CAST(coalesce(CAST(t2 AS INTEGER), -999) AS INTEGER) END AS t2, CASE WHEN scenario IN ('IFR3.2') THEN CAST(coalesce(CAST(alternate AS INTEGER), -999) AS INTEGER) END AS alternate, CASE WHEN scenario IN ('IFR0', 'IFR3') THEN CAST(coalesce(CAST(alternate7 AS INTEGER), -999) AS INTEGER) END AS alternate7, CASE WHEN scenario IN ('IFR3.1') THEN CAST(coalesce(CAST(alternate2 AS INTEGER), -999) AS INTEGER) END AS alternate2, CASE WHEN scenario IN ('IFR0') THEN CAST(coalesce(CAST(cld_break AS INTEGER), -999) AS INTEGER) END AS cld_break, CASE WHEN scenario IN ('IFR3', 'IFR3.1', 'IFR3.2') THEN CAST(coalesce(CAST(cld_break_apch AS INTEGER), -999) AS INTEGER) END AS cld_break_apch, CASE WHEN scenario IN ('IFR3', 'IFR3.1', 'IFR3.2') THEN CAST(coalesce(CAST(onscene_vfr AS INTEGER), -999) AS INTEGER) END AS onscene_vfr, CASE WHEN scenario IN ('IFR3', 'IFR3.1', 'IFR3.2') THEN CAST(coalesce(CAST(apch_min AS INTEGER), -999) AS INTEGER) END AS apch_min, CAST(coalesce(CAST(night AS INTEGER), -999) AS INTEGER) AS night, CAST(count(*) AS BIGINT) AS n
FROM (SELECT c.*, unnest(['IFR0', 'IFR3', 'IFR3.1', 'IFR3.2']) AS scenario FROM all_criteria c) GROUP BY ALL
