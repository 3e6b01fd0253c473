long_rows AS (
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_HEMS_VFR' AS class, DAY_HEMS_VFR AS n FROM wide WHERE DAY_HEMS_VFR <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_BELOW_MIN' AS class, DAY_BELOW_MIN AS n FROM wide WHERE DAY_BELOW_MIN <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_VFR500' AS class, DAY_VFR500 AS n FROM wide WHERE DAY_VFR500 <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_HEMS_IFR_CLOUD_BREAK' AS class, DAY_HEMS_IFR_CLOUD_BREAK AS n FROM wide WHERE DAY_HEMS_IFR_CLOUD_BREAK <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_HEMS_IFR_APCH' AS class, DAY_HEMS_IFR_APCH AS n FROM wide WHERE DAY_HEMS_IFR_APCH <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_IFR_ICING' AS class, DAY_IFR_ICING AS n FROM wide WHERE DAY_IFR_ICING <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_IFR_NO_ALTERNATE' AS class, DAY_IFR_NO_ALTERNATE AS n FROM wide WHERE DAY_IFR_NO_ALTERNATE <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, false AS night, 'DAY_IFR_NO_CLOUD_BREAK' AS class, DAY_IFR_NO_CLOUD_BREAK AS n FROM wide WHERE DAY_IFR_NO_CLOUD_BREAK <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_HEMS_VFR' AS class, NIGHT_HEMS_VFR AS n FROM wide WHERE NIGHT_HEMS_VFR <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_BELOW_MIN' AS class, NIGHT_BELOW_MIN AS n FROM wide WHERE NIGHT_BELOW_MIN <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_VFR_HEMS_FEW_CLOUD' AS class, NIGHT_VFR_HEMS_FEW_CLOUD AS n FROM wide WHERE NIGHT_VFR_HEMS_FEW_CLOUD <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_HEMS_IFR_CLOUD_BREAK' AS class, NIGHT_HEMS_IFR_CLOUD_BREAK AS n FROM wide WHERE NIGHT_HEMS_IFR_CLOUD_BREAK <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_HEMS_IFR_APCH' AS class, NIGHT_HEMS_IFR_APCH AS n FROM wide WHERE NIGHT_HEMS_IFR_APCH <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_IFR_ICING' AS class, NIGHT_IFR_ICING AS n FROM wide WHERE NIGHT_IFR_ICING <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_IFR_NO_ALTERNATE' AS class, NIGHT_IFR_NO_ALTERNATE AS n FROM wide WHERE NIGHT_IFR_NO_ALTERNATE <> 0
    UNION ALL
    SELECT scenario, base, sector, month, month_txt, hour, true AS night, 'NIGHT_IFR_NO_CLOUD_BREAK' AS class, NIGHT_IFR_NO_CLOUD_BREAK AS n FROM wide WHERE NIGHT_IFR_NO_CLOUD_BREAK <> 0
)
