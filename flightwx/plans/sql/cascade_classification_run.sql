-- The cascade run returns the outcome shares per sector, calendar month and UTC hour.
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
@first_alt@,
@cascade_vfr@,
@cascade_ifr@,
@outcomes@
SELECT sector, CAST(month(time) AS INTEGER) AS month, CAST(hour(time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n,
    count(*) FILTER (WHERE outcome = 'VFR') / count(*) AS VFR,
    count(*) FILTER (WHERE outcome = 'IFR') / count(*) AS IFR,
    count(*) FILTER (WHERE outcome = 'NO FLY ICING') / count(*) AS NO_FLY_ICING,
    count(*) FILTER (WHERE outcome = 'NO FLY') / count(*) AS NO_FLY,
    count(*) FILTER (WHERE outcome IN ('VFR', 'IFR')) / count(*) AS can_fly
FROM outcomes GROUP BY ALL
