alt_flags AS (
    SELECT a.sector, w.icao, w.time, w.time_of_day,
        w.metar_rvr >= 900 AND w.metar_ceil >= 400
            AND CASE WHEN c.alt_h = 0 THEN w.taf0h_vis WHEN c.alt_h = 1 THEN w.taf1h_vis WHEN c.alt_h = 2 THEN w.taf2h_vis WHEN c.alt_h = 3 THEN w.taf3h_vis WHEN c.alt_h = 4 THEN w.taf4h_vis WHEN c.alt_h = 5 THEN w.taf5h_vis END * CASE WHEN coalesce(w.time_of_day, 0) <> 0 THEN 2.0 ELSE 1.5 END >= 900
            AND CASE WHEN c.alt_h = 0 THEN w.taf0h_ceil WHEN c.alt_h = 1 THEN w.taf1h_ceil WHEN c.alt_h = 2 THEN w.taf2h_ceil WHEN c.alt_h = 3 THEN w.taf3h_ceil WHEN c.alt_h = 4 THEN w.taf4h_ceil WHEN c.alt_h = 5 THEN w.taf5h_ceil END >= 400 AS alt_min,
        w.temp >= 7 AS t7,
        w.temp >= 2 AS t2
    FROM roles a
    JOIN conf c ON c.sector = a.sector AND c.ifr
    JOIN weather w ON w.icao = a.icao
    WHERE a.role = 'alternate'
)
