-- Every minute of 2018 at which the sun crosses -6 degrees at each station with a position, found by
-- evaluating the sun's altitude at every minute.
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
)
SELECT icao, time, twil FROM calendar
