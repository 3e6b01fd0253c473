-- Raw archive lines of both kinds with kind, station and year read from the file name.
WITH lines AS (
    SELECT file_name, line_no, ttime, content FROM metar_raw
    UNION ALL
    SELECT file_name, line_no, ttime, content FROM taf_raw
)
SELECT
    nullif(regexp_extract(file_name, '^([^_]+)_(\d{4})_(METAR|TAF)\.dat$', 3), '') AS kind,
    nullif(regexp_extract(file_name, '^([^_]+)_(\d{4})_(METAR|TAF)\.dat$', 1), '') AS icao,
    TRY_CAST(nullif(regexp_extract(file_name, '^([^_]+)_(\d{4})_(METAR|TAF)\.dat$', 2), '') AS INTEGER) AS year,
    file_name,
    CAST(line_no AS BIGINT) AS seq,
    ttime,
    content
FROM lines
