-- How often each combination of the five sector flags and night occurs over all sectors (NULL as -999).
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@with_taf@
SELECT CAST(coalesce(CAST(vfr_3000 AS INTEGER), -999) AS INTEGER) AS vfr_3000, CAST(coalesce(CAST(vfr_2000 AS INTEGER), -999) AS INTEGER) AS vfr_2000, CAST(coalesce(CAST(vfr_500 AS INTEGER), -999) AS INTEGER) AS vfr_500, CAST(coalesce(CAST(vfr_night AS INTEGER), -999) AS INTEGER) AS vfr_night, CAST(coalesce(CAST(vfr_night_few_cloud AS INTEGER), -999) AS INTEGER) AS vfr_night_few_cloud, CAST(coalesce(CAST(night AS INTEGER), -999) AS INTEGER) AS night, CAST(count(*) AS BIGINT) AS n FROM with_taf GROUP BY ALL
