-- The observation table: latest line per station and time with its time of day.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@obs_table@
SELECT * FROM obs_table
