-- Distinct scene, route and VFR departure stations, with the number of sectors naming each.
WITH named AS (
    SELECT Sector_no AS sector, upper(trim(e.entry)) AS icao
    FROM sectors, unnest(string_split(vfr_wx, ';')) AS e(entry)
    WHERE trim(e.entry) <> ''
    UNION ALL SELECT Sector_no, upper(trim(sect_wx)) FROM sectors WHERE trim(sect_wx) <> ''
    UNION ALL SELECT Sector_no, upper(trim(dep_vfr)) FROM sectors WHERE trim(dep_vfr) <> ''
)
SELECT icao, CAST(count(DISTINCT sector) AS BIGINT) AS n_sectors FROM named GROUP BY icao
