-- The 10-minute worst-case forecast table.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@
SELECT * FROM forecasts
