-- Scene-station class counts and flyable share per sector, month and hour.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@observed@,
@onscene@
SELECT sector, month, hour, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS BIGINT) AS s_DAY_HEMS_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS BIGINT) AS s_DAY_BELOW_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'DAY_VFR500') AS BIGINT) AS s_DAY_VFR500,
    CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS BIGINT) AS s_NIGHT_HEMS_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS BIGINT) AS s_NIGHT_BELOW_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS s_NIGHT_VFR_HEMS_FEW_CLOUD,
    CAST(sum(vfr_ok) AS BIGINT) AS n_VFR_OK,
    CAST(sum(vfr_ok) AS DOUBLE) / count(*) AS VFR_OK
FROM onscene GROUP BY sector, month, hour
