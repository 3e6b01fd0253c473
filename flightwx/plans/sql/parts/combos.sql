combos AS (
    SELECT sector, month, hour, vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, night, count(*) AS n FROM with_taf GROUP BY ALL
)
