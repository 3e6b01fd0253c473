first_alt AS (
    SELECT sector, time,
        arg_min(icao, pos) FILTER (WHERE usable) AS alt,
        (arg_min(icao, pos) FILTER (WHERE usable)) IS NULL AND coalesce(bool_or(iced), false) AS iced
    FROM (
        SELECT x.sector, x.time, a.pos, a.icao,
            aw.rvr >= 900 AND aw.ceil >= 400 AND CAST(trunc(aw.taf_vis * CASE WHEN x.tod = 0 THEN 1.5 ELSE 2.0 END) AS INTEGER) >= 900
                AND aw.temp >= 7 AS usable,
            aw.rvr >= 900 AND aw.ceil >= 400 AND CAST(trunc(aw.taf_vis * CASE WHEN x.tod = 0 THEN 1.5 ELSE 2.0 END) AS INTEGER) >= 900
                AND aw.temp < 7 AS iced
        FROM pairs_tod x
        JOIN conf c ON c.sector = x.sector AND c.ifr
        LEFT JOIN roles a ON a.sector = x.sector AND a.role = 'alternate'
        LEFT JOIN alt_weather aw ON aw.icao = a.icao AND aw.time = x.time
    )
    GROUP BY sector, time
)
