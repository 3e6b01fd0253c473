observed AS (
    SELECT d.sector, d.time, CAST(month(d.time) AS INTEGER) AS month, CAST(hour(d.time) AS INTEGER) AS hour, d.night,
        d.vfr_3000, d.vfr_2000, d.vfr_500, d.vfr_night, d.vfr_night_few_cloud, r.vfr_label, r.vfr_ok
    FROM (
        SELECT rt.sector, f.time, count(*) AS n_rows, any_value(rt.n_stations) AS n_route,
            bool_and(vfr_3000) AS vfr_3000,
            bool_and(vfr_3000 OR vfr_2000) AS vfr_2000,
            bool_and(vfr_3000 OR vfr_2000 OR vfr_500) AS vfr_500,
            bool_and(vfr_night) AS vfr_night,
            bool_or(vfr_night_few_cloud) AS vfr_night_few_cloud,
            min(f.time_of_day) <> 0 AS night
        FROM flags f JOIN roles rt ON rt.icao = f.icao AND rt.role = 'route'
        GROUP BY rt.sector, f.time
    ) d
    LEFT JOIN vfr0 r ON r.vfr_3000 = CAST(d.vfr_3000 AS INTEGER) AND r.vfr_2000 = CAST(d.vfr_2000 AS INTEGER)
        AND r.vfr_500 = CAST(d.vfr_500 AS INTEGER) AND r.vfr_night = CAST(d.vfr_night AS INTEGER)
        AND r.vfr_night_few_cloud = CAST(d.vfr_night_few_cloud AS INTEGER) AND r.night = CAST(d.night AS INTEGER)
    WHERE d.n_rows = d.n_route AND d.night IS NOT NULL 
)
