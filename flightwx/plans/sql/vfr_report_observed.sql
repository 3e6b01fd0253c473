-- Class counts and flyable share per sector, month and hour from observation-only decisions of every sector.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@observed@
SELECT sector, month, hour, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS BIGINT) AS DAY_BELOW_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500,
    CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS BIGINT) AS NIGHT_BELOW_VFR,
    CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD,
    CAST(sum(vfr_ok) AS BIGINT) AS n_VFR_OK,
    CAST(sum(vfr_ok) AS DOUBLE) / count(*) AS VFR_OK
FROM observed
GROUP BY sector, month, hour
