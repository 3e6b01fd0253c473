-- The five visual minima per station and time for the observation and the 0-hour forecast.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@
SELECT * FROM flags
