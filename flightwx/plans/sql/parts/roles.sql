roles AS (
    WITH s AS (
        SELECT
            trim(Sector_no) AS sector,
            ifr_boolean = 1 AS ifr,
            ifr_boolean = 1 AND sect_apch_boolean = 1 AS apch,
            vfr_wx, sect_wx, dep_vfr, dest_vfr, dep_ifr, dest_ifr, alt_ifr, sect_apch_wx
        FROM sectors
    ),
    listed AS (
        SELECT sector, 'route' AS role, vfr_wx AS list, 0 AS ord FROM s
        UNION ALL SELECT sector, 'scene', sect_wx, 1 FROM s
        UNION ALL SELECT sector, 'dep_vfr', dep_vfr, 2 FROM s
        UNION ALL SELECT sector, 'dest_vfr', dest_vfr, 3 FROM s
        UNION ALL SELECT sector, 'dep_ifr', dep_ifr, 4 FROM s WHERE ifr
        UNION ALL SELECT sector, 'dest_ifr', dest_ifr, 5 FROM s WHERE ifr
        UNION ALL SELECT sector, 'alternate', alt_ifr, 6 FROM s WHERE ifr
        UNION ALL SELECT sector, 'approach', sect_apch_wx, 7 FROM s WHERE apch
    ),
    entries AS (
        SELECT sector, role, upper(trim(e.entry)) AS icao, e.idx
        FROM listed, unnest(string_split(list, ';')) WITH ORDINALITY AS e(entry, idx)
        WHERE list IS NOT NULL AND trim(e.entry) <> ''
    ),
    firsts AS (
        SELECT sector, role, icao, min(idx) AS idx FROM entries GROUP BY sector, role, icao
    )
    SELECT
        sector,
        role,
        CAST(row_number() OVER (PARTITION BY sector, role ORDER BY idx) - 1 AS INTEGER) AS pos,
        icao,
        CAST(count(*) OVER (PARTITION BY sector, role) AS INTEGER) AS n_stations
    FROM firsts
)
