-- Each station's 10-minute grid from its first to its last issue time; every tick takes the
-- latest on-grid issue at or before it, if that issue is at most 200 ticks old.
WITH readable AS (
    SELECT
        regexp_extract(file_name, '^([^_]+)_(\d{4})_', 1) AS icao,
        CAST(regexp_extract(file_name, '^([^_]+)_(\d{4})_', 2) AS INTEGER) AS year,
        line_no,
        CAST(strptime(ttime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time,
        content
    FROM taf_raw
    WHERE content IS NOT NULL AND trim(content) <> ''
      AND regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
latest AS (
    SELECT icao, time, arg_max(content, year * 1000000000000 + line_no) AS content
    FROM readable GROUP BY icao, time
),
span AS (
    SELECT icao, min(time) AS first_t, max(time) AS last_t FROM latest GROUP BY icao
),
on_grid AS (
    SELECT l.icao, l.time AS issued, l.content
    FROM latest l JOIN span s USING (icao)
    WHERE (epoch(l.time) - epoch(s.first_t)) % 600 = 0
),
ticks AS (
    SELECT icao, unnest(generate_series(first_t, last_t, INTERVAL 10 MINUTE)) AS time FROM span
)
SELECT t.icao, t.time, g.issued, g.content
FROM ticks t ASOF JOIN on_grid g ON t.icao = g.icao AND t.time >= g.issued
WHERE t.time - g.issued <= INTERVAL 2000 MINUTE
