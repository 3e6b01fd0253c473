wide AS (
    SELECT scenario, substr(sector, 1, 4) AS base, sector, month, ['tammi', 'helmi', 'maalis', 'huhti', 'touko', 'kesä', 'heinä', 'elo', 'syys', 'loka', 'marras', 'joulu'][month] AS month_txt, hour, n,
        CAST(DAY_HEMS_VFR + DAY_BELOW_MIN + DAY_VFR500 + DAY_HEMS_IFR_CLOUD_BREAK + DAY_HEMS_IFR_APCH + DAY_IFR_ICING + DAY_IFR_NO_ALTERNATE + DAY_IFR_NO_CLOUD_BREAK AS BIGINT) AS n_DAY,
        CAST(NIGHT_HEMS_VFR + NIGHT_BELOW_MIN + NIGHT_VFR_HEMS_FEW_CLOUD + NIGHT_HEMS_IFR_CLOUD_BREAK + NIGHT_HEMS_IFR_APCH + NIGHT_IFR_ICING + NIGHT_IFR_NO_ALTERNATE + NIGHT_IFR_NO_CLOUD_BREAK AS BIGINT) AS n_NIGHT,
        DAY_HEMS_VFR, DAY_BELOW_MIN, DAY_VFR500, DAY_HEMS_IFR_CLOUD_BREAK, DAY_HEMS_IFR_APCH, DAY_IFR_ICING, DAY_IFR_NO_ALTERNATE, DAY_IFR_NO_CLOUD_BREAK, NIGHT_HEMS_VFR, NIGHT_BELOW_MIN, NIGHT_VFR_HEMS_FEW_CLOUD, NIGHT_HEMS_IFR_CLOUD_BREAK, NIGHT_HEMS_IFR_APCH, NIGHT_IFR_ICING, NIGHT_IFR_NO_ALTERNATE, NIGHT_IFR_NO_CLOUD_BREAK, n_HEMS_OK, HEMS_OK
    FROM stacked
)
