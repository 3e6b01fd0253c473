-- The 10-minute worst-case forecast table a complete stream ingest ends with.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@
SELECT * FROM forecasts
