stacked AS (
    SELECT 'VFR0_noTAF' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE vfr_label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(0 AS BIGINT) AS DAY_IFR_ICING, CAST(0 AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(0 AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(0 AS BIGINT) AS NIGHT_IFR_ICING, CAST(0 AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(0 AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(vfr_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(vfr_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM observed WHERE true GROUP BY sector, month, hour
    UNION ALL
    SELECT 'VFR0' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE vfr_label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(0 AS BIGINT) AS DAY_IFR_ICING, CAST(0 AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(0 AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(0 AS BIGINT) AS NIGHT_IFR_ICING, CAST(0 AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(0 AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(vfr_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(vfr_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM chosen WHERE true GROUP BY sector, month, hour
    UNION ALL
    SELECT 'VFR0_sector' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE vfr_label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(0 AS BIGINT) AS DAY_IFR_ICING, CAST(0 AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(0 AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(0 AS BIGINT) AS NIGHT_IFR_ICING, CAST(0 AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(0 AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(vfr_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(vfr_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM onscene WHERE true GROUP BY sector, month, hour
    UNION ALL
    SELECT 'IFR0' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'DAY_BELOW_IFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR') AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_ICING') AS BIGINT) AS DAY_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_ALTERNATE') AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_CLOUD_BREAK') AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'NIGHT_BELOW_IFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(count(*) FILTER (WHERE label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR') AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(0 AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_ICING') AS BIGINT) AS NIGHT_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_ALTERNATE') AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_CLOUD_BREAK') AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(hems_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(hems_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM labelled WHERE scenario = 'IFR0' GROUP BY sector, month, hour
    UNION ALL
    SELECT 'IFR3' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'DAY_BELOW_IFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR_CLOUD_BREAK') AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR_APCH') AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_ICING') AS BIGINT) AS DAY_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_ALTERNATE') AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_CLOUD_BREAK') AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'NIGHT_BELOW_IFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(0 AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR_CLOUD_BREAK') AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR_APCH') AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_ICING') AS BIGINT) AS NIGHT_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_ALTERNATE') AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_CLOUD_BREAK') AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(hems_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(hems_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM labelled WHERE scenario = 'IFR3' GROUP BY sector, month, hour
    UNION ALL
    SELECT 'IFR3.1' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'DAY_BELOW_IFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR_CLOUD_BREAK') AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR_APCH') AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_ICING') AS BIGINT) AS DAY_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_ALTERNATE') AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_CLOUD_BREAK') AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'NIGHT_BELOW_IFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(0 AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR_CLOUD_BREAK') AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR_APCH') AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_ICING') AS BIGINT) AS NIGHT_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_ALTERNATE') AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_CLOUD_BREAK') AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(hems_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(hems_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM labelled WHERE scenario = 'IFR3.1' GROUP BY sector, month, hour
    UNION ALL
    SELECT 'IFR3.2' AS scenario, sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'DAY_BELOW_IFR') AS BIGINT) AS DAY_BELOW_MIN, CAST(count(*) FILTER (WHERE label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR_CLOUD_BREAK') AS BIGINT) AS DAY_HEMS_IFR_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'DAY_HEMS_IFR_APCH') AS BIGINT) AS DAY_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_ICING') AS BIGINT) AS DAY_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_ALTERNATE') AS BIGINT) AS DAY_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'DAY_IFR_NO_CLOUD_BREAK') AS BIGINT) AS DAY_IFR_NO_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR, CAST(count(*) FILTER (WHERE label = 'NIGHT_BELOW_IFR') AS BIGINT) AS NIGHT_BELOW_MIN, CAST(0 AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR_CLOUD_BREAK') AS BIGINT) AS NIGHT_HEMS_IFR_CLOUD_BREAK, CAST(count(*) FILTER (WHERE label = 'NIGHT_HEMS_IFR_APCH') AS BIGINT) AS NIGHT_HEMS_IFR_APCH, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_ICING') AS BIGINT) AS NIGHT_IFR_ICING, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_ALTERNATE') AS BIGINT) AS NIGHT_IFR_NO_ALTERNATE, CAST(count(*) FILTER (WHERE label = 'NIGHT_IFR_NO_CLOUD_BREAK') AS BIGINT) AS NIGHT_IFR_NO_CLOUD_BREAK,
        CAST(sum(hems_ok) AS BIGINT) AS n_HEMS_OK, CAST(sum(hems_ok) AS DOUBLE) / count(*) AS HEMS_OK
    FROM labelled WHERE scenario = 'IFR3.2' GROUP BY sector, month, hour
)
