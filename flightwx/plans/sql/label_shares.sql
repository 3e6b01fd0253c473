-- Labelled flag-combination counts per sector, month and hour, with each class's count and share.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@with_taf@,
@combos@,
@labelled_combos@
SELECT sector, month, hour, CAST(sum(n) AS BIGINT) AS n,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR'), 0) AS BIGINT) AS n_DAY_HEMS_VFR,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR'), 0) AS BIGINT) AS n_DAY_BELOW_VFR,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_label = 'DAY_VFR500'), 0) AS BIGINT) AS n_DAY_VFR500,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR'), 0) AS BIGINT) AS n_NIGHT_HEMS_VFR,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR'), 0) AS BIGINT) AS n_NIGHT_BELOW_VFR,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD'), 0) AS BIGINT) AS n_NIGHT_VFR_HEMS_FEW_CLOUD,
    coalesce(CAST(sum(n) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS DOUBLE), 0) / sum(n) AS DAY_HEMS_VFR,coalesce(CAST(sum(n) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS DOUBLE), 0) / sum(n) AS DAY_BELOW_VFR,coalesce(CAST(sum(n) FILTER (WHERE vfr_label = 'DAY_VFR500') AS DOUBLE), 0) / sum(n) AS DAY_VFR500,coalesce(CAST(sum(n) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS DOUBLE), 0) / sum(n) AS NIGHT_HEMS_VFR,coalesce(CAST(sum(n) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS DOUBLE), 0) / sum(n) AS NIGHT_BELOW_VFR,coalesce(CAST(sum(n) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS DOUBLE), 0) / sum(n) AS NIGHT_VFR_HEMS_FEW_CLOUD,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_ok = 1), 0) AS BIGINT) AS n_VFR_OK,
    CAST(coalesce(sum(n) FILTER (WHERE vfr_ok = 1), 0) AS DOUBLE) / sum(n) AS VFR_OK
FROM labelled_combos GROUP BY sector, month, hour
