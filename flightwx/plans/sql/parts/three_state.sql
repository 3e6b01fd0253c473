three_state AS (
    SELECT d.sector, d.time, CAST(month(d.time) AS INTEGER) AS month, CAST(hour(d.time) AS INTEGER) AS hour,
        d.vfr_3000, d.vfr_2000, d.vfr_500, d.vfr_night, d.vfr_night_few_cloud, r.vfr_label, r.vfr_ok, d.time_of_day
    FROM (
        SELECT rt.sector, f.time, count(*) AS n_rows, any_value(rt.n_stations) AS n_route,
            bool_and(f.vfr_3000) AS vfr_3000, bool_and(f.vfr_3000 OR f.vfr_2000) AS vfr_2000,
            bool_and(f.vfr_3000 OR f.vfr_2000 OR f.vfr_500) AS vfr_500,
            bool_and(w.metar_vis >= 3000 AND w.metar_base >= 1200) AS vfr_night,
            bool_and(w.metar_vis >= 3000 AND w.metar_ceil >= 1200) AS vfr_night_few_cloud,
            max(f.time_of_day) AS time_of_day
        FROM flags f JOIN weather w ON w.icao = f.icao AND w.time = f.time
        JOIN roles rt ON rt.icao = f.icao AND rt.role = 'route'
        GROUP BY rt.sector, f.time
    ) d
    LEFT JOIN (SELECT vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, night, min(vfr_label) AS vfr_label, arg_min(vfr_ok, vfr_label) AS vfr_ok
               FROM vfr_rules WHERE scheme = 'VFR0_3STATE' GROUP BY ALL) r
        ON r.vfr_3000 = CAST(d.vfr_3000 AS INTEGER) AND r.vfr_2000 = CAST(d.vfr_2000 AS INTEGER) AND r.vfr_500 = CAST(d.vfr_500 AS INTEGER)
        AND r.vfr_night = CAST(d.vfr_night AS INTEGER) AND r.vfr_night_few_cloud = CAST(d.vfr_night_few_cloud AS INTEGER)
        AND r.night = d.time_of_day
    WHERE d.n_rows = d.n_route AND d.time_of_day IS NOT NULL
)
