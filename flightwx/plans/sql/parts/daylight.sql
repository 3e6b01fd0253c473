daylight AS (
    WITH pos AS (
        SELECT upper(trim(icao)) AS icao, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL
    ),
    sun AS (
        SELECT k, n,
            radians(357.528 + 0.9856003 * n) AS g,
            radians(280.460 + 0.9856474 * n) + radians(1.915) * sin(radians(357.528 + 0.9856003 * n))
                + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * n)) AS lam,
            radians(23.439 - 0.0000004 * n) AS eps,
            280.46061837 + 360.98564736629 * n AS gmst
        FROM (SELECT k, 6574.5 + k / 1440.0 AS n FROM range(0, 525601) AS r(k))
    ),
    sky AS (
        SELECT k, gmst, atan2(cos(eps) * sin(lam), cos(lam)) AS ra, asin(sin(eps) * sin(lam)) AS dec FROM sun
    ),
    light AS (
        SELECT p.icao, s.k,
            degrees(asin(sin(radians(p.lat)) * sin(s.dec)
                + cos(radians(p.lat)) * cos(s.dec) * cos(radians(((s.gmst + p.lon) % 360.0 + 360.0) % 360.0) - s.ra))) >= -6.0 AS lit
        FROM pos p, sky s
    ),
    calendar AS (
        SELECT icao, TIMESTAMP '2018-01-01 00:00:00' + k * INTERVAL 1 MINUTE AS time, CAST(lit AS INTEGER) AS twil
        FROM (SELECT icao, k, lit, lag(lit) OVER (PARTITION BY icao ORDER BY k) AS before FROM light)
        WHERE k >= 1 AND lit <> before
    ),
    obs AS (
        SELECT DISTINCT regexp_extract(content, '^\s*([^\s=]+)', 1) AS icao,
            CAST(strptime(ttime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time
        FROM metar_raw
        WHERE content IS NOT NULL AND trim(content) <> ''
          AND regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
          AND try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ),
    moved AS (
        SELECT icao, time,
            make_timestamp(2018,
                CASE WHEN month(time) = 2 AND day(time) = 29 THEN 3 ELSE month(time) END,
                CASE WHEN month(time) = 2 AND day(time) = 29 THEN 1 ELSE day(time) END,
                hour(time), minute(time), second(time)) AS m
        FROM obs
    ),
    ends AS (
        SELECT icao, arg_min(time, time) AS first_t, arg_min(twil, time) AS first_twil,
            arg_max(time, time) AS last_t, arg_max(twil, time) AS last_twil
        FROM calendar GROUP BY icao
    ),
    prev AS (
        SELECT mv.icao, mv.time, mv.m, c.time AS prev_t, c.twil AS prev_twil
        FROM moved mv ASOF LEFT JOIN calendar c ON c.icao = mv.icao AND mv.m >= c.time
    ),
    nxt AS (
        SELECT mv.icao, mv.time, c.time AS next_t
        FROM moved mv ASOF LEFT JOIN (SELECT icao, time AS t2 FROM calendar) c2 ON c2.icao = mv.icao AND mv.m <= c2.t2
        LEFT JOIN calendar c ON c.icao = c2.icao AND c.time = c2.t2
    )
    SELECT p.icao, p.time,
        CAST(CASE
            WHEN e.icao IS NULL THEN NULL
            WHEN coalesce(p.prev_twil, e.last_twil) = 0 THEN 2
            WHEN coalesce(x.next_t, e.first_t + INTERVAL 1 YEAR) <= p.m + INTERVAL 30 MINUTE THEN 2
            WHEN coalesce(x.next_t, e.first_t + INTERVAL 1 YEAR) <= p.m + INTERVAL 60 MINUTE THEN 1
            ELSE 0 END AS INTEGER) AS time_of_day
    FROM prev p
    JOIN nxt x ON x.icao = p.icao AND x.time = p.time
    LEFT JOIN ends e ON e.icao = p.icao
)
