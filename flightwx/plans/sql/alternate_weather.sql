-- Complete weather rows of every IFR alternate.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@roles@,
@conf@,
@alt_weather@
SELECT * FROM alt_weather
