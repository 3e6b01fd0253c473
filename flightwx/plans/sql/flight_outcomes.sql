-- One flight outcome per sector and time from the visual and instrument cascades.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@roles@,
@conf@,
@positions@,
@pairs@,
@pairs_tod@,
@alt_weather@,
@first_alt@,
@cascade_vfr@,
@cascade_ifr@,
@outcomes@
SELECT sector, time, vfr_class, ifr_class, outcome, outcome IN ('VFR', 'IFR') AS can_fly FROM outcomes
