-- Each sector's flag combinations counted per calendar month and UTC hour.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@with_taf@
SELECT sector, month, hour, vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, night, CAST(count(*) AS BIGINT) AS n FROM with_taf GROUP BY ALL
