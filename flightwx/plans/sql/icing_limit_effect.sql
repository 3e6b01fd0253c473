-- IFR availability under icing limits of 7 C, 2 C and none, side by side.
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
@labelled@,
@chosen@,
@stacked@,
@wide@
SELECT sector, month, hour, ok_7c, ok_2c, ok_none, ok_2c - ok_7c AS gain_2c, ok_none - ok_7c AS gain_none FROM (
    SELECT sector, month, hour,
        max(HEMS_OK) FILTER (WHERE scenario = 'IFR3') AS ok_7c,
        max(HEMS_OK) FILTER (WHERE scenario = 'IFR3.1') AS ok_2c,
        max(HEMS_OK) FILTER (WHERE scenario = 'IFR3.2') AS ok_none
    FROM wide WHERE scenario IN ('IFR3', 'IFR3.1', 'IFR3.2') GROUP BY sector, month, hour)
