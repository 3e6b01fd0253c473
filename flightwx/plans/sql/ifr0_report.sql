-- IFR0 class counts and flyable share per sector, month and hour.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@conf@,
@with_taf@,
@observed@,
@alt_flags@,
@alternates@,
@onscene@,
@criteria@,
@non_ifr@,
@all_criteria@,
@ifr_rules_u@,
@labelled@
SELECT sector, month, hour, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR,
    CAST(count(*) FILTER (WHERE label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD,
    CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR') AS BIGINT) AS DAY_HEMS_IFR,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR') AS BIGINT) AS NIGHT_HEMS_IFR,
    CAST(count(*) FILTER (WHERE label = 'DAY_BELOW_IFR') AS BIGINT) AS DAY_BELOW_IFR,
    CAST(count(*) FILTER (WHERE label = 'DAY_IFR_ICING') AS BIGINT) AS DAY_IFR_ICING,
    CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_ALTERNATE') AS BIGINT) AS DAY_IFR_NO_ALTERNATE,
    CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_CLOUD_BREAK') AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_BELOW_IFR') AS BIGINT) AS NIGHT_BELOW_IFR,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_ICING') AS BIGINT) AS NIGHT_IFR_ICING,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_ALTERNATE') AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE,
    CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_CLOUD_BREAK') AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
    CAST(sum(hems_ok) AS BIGINT) AS n_HEMS_OK,
    CAST(sum(hems_ok) AS DOUBLE) / count(*) AS HEMS_OK
FROM labelled
WHERE scenario = 'IFR0'
GROUP BY sector, month, hour
