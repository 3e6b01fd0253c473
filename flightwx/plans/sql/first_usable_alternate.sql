-- The first usable alternate in list order per IFR sector and time, or whether icing blocked one.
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
@first_alt@
SELECT * FROM first_alt
