-- Archive files per required station and kind, zero included; few flags fewer than six.
WITH named AS (
    SELECT upper(trim(e.entry)) AS icao FROM sectors, unnest(string_split(vfr_wx, ';')) AS e(entry) WHERE trim(e.entry) <> ''
    UNION SELECT upper(trim(sect_wx)) FROM sectors WHERE trim(sect_wx) <> ''
    UNION SELECT upper(trim(dep_vfr)) FROM sectors WHERE trim(dep_vfr) <> ''
),
files AS (
    SELECT DISTINCT file_name FROM metar_raw
    UNION SELECT DISTINCT file_name FROM taf_raw
),
per_station AS (
    SELECT regexp_extract(file_name, '^([^_]+)_', 1) AS icao,
           regexp_extract(file_name, '_(METAR|TAF)\.dat$', 1) AS kind,
           count(*) AS files
    FROM files GROUP BY 1, 2
),
wanted AS (SELECT icao, unnest(['METAR', 'TAF']) AS kind FROM named)
SELECT w.icao, w.kind, CAST(coalesce(p.files, 0) AS BIGINT) AS files, coalesce(p.files, 0) < 6 AS few
FROM wanted w LEFT JOIN per_station p ON p.icao = w.icao AND p.kind = w.kind
