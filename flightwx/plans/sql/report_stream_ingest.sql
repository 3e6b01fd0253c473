-- The observation table a complete stream ingest ends with: latest line per station and time.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@obs_table@
SELECT * FROM obs_table
