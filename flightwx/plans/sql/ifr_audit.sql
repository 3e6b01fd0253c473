-- IFR0 and IFR3 labels of IFR sectors beside their criteria and the first two alternates' raw reports.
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
@all_criteria@,
@ifr_rules_u@,
@labelled@
SELECT l.scenario, l.sector, l.time, l.label, l.ifr_limit, l.t7, l.alternate7, l.cld_break, l.cld_break_apch, l.onscene_vfr,
    l.apch_min, l.night, a1.icao AS alt1, w1.metar_msg AS alt1_metar, w1.taf_msg AS alt1_taf,
    a2.icao AS alt2, w2.metar_msg AS alt2_metar, w2.taf_msg AS alt2_taf
FROM labelled l
JOIN conf c ON c.sector = l.sector AND c.ifr
JOIN (SELECT DISTINCT sector FROM roles WHERE role = 'alternate') has_alts ON has_alts.sector = l.sector
LEFT JOIN roles a1 ON a1.sector = l.sector AND a1.role = 'alternate' AND a1.pos = 0
LEFT JOIN roles a2 ON a2.sector = l.sector AND a2.role = 'alternate' AND a2.pos = 1
LEFT JOIN weather w1 ON w1.icao = a1.icao AND w1.time = l.time
LEFT JOIN weather w2 ON w2.icao = a2.icao AND w2.time = l.time
WHERE l.scenario IN ('IFR0', 'IFR3') AND l.sector IN (SELECT sector FROM criteria)
