-- The forecast line latest in file order (year from the file name, then line number) per station and issue time.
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
)
SELECT icao, time, arg_max(content, year * 1000000000000 + line_no) AS content
FROM readable
GROUP BY icao, time
