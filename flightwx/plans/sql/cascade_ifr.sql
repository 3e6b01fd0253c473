-- First failing instrument rule per IFR sector and time.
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
@cascade_ifr@
SELECT * FROM cascade_ifr
