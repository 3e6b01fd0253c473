combos3 AS (
    SELECT sector, month, hour, vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, time_of_day, count(*) AS n FROM three_state GROUP BY ALL
)
