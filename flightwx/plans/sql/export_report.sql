-- Report rows written per sector for the VFR report.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@with_taf@,
@observed@,
@chosen@
SELECT sector, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT sector, month, hour FROM chosen) GROUP BY sector
