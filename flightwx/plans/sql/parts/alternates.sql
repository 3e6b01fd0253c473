alternates AS (
    SELECT * FROM (
        SELECT f.sector, f.time, CAST(month(f.time) AS INTEGER) AS month, CAST(hour(f.time) AS INTEGER) AS hour,
            CAST(count(*) AS BIGINT) AS n, min(f.time_of_day) <> 0 AS night,
            CASE WHEN bool_or(f.alt_min) THEN true WHEN count(*) FILTER (WHERE (f.alt_min) IS NULL) > 0 THEN NULL ELSE false END AS alt_min, CASE WHEN bool_or(f.t7) THEN true WHEN count(*) FILTER (WHERE (f.t7) IS NULL) > 0 THEN NULL ELSE false END AS t7, CASE WHEN bool_or(f.t7 AND f.alt_min) THEN true WHEN count(*) FILTER (WHERE (f.t7 AND f.alt_min) IS NULL) > 0 THEN NULL ELSE false END AS alt_min7,
            CASE WHEN bool_or(f.t2) THEN true WHEN count(*) FILTER (WHERE (f.t2) IS NULL) > 0 THEN NULL ELSE false END AS t2, CASE WHEN bool_or(f.t2 AND f.alt_min) THEN true WHEN count(*) FILTER (WHERE (f.t2 AND f.alt_min) IS NULL) > 0 THEN NULL ELSE false END AS alt_min2,
            any_value(r.n_stations) AS n_alts
        FROM alt_flags f JOIN (SELECT DISTINCT sector, n_stations FROM roles WHERE role = 'alternate') r ON r.sector = f.sector
        GROUP BY f.sector, f.time
    ) WHERE n = n_alts AND night IS NOT NULL AND alt_min IS NOT NULL AND t7 IS NOT NULL AND alt_min7 IS NOT NULL
        AND t2 IS NOT NULL AND alt_min2 IS NOT NULL
)
