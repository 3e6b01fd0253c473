-- Every station a sector names, checked for decodable observations, decodable forecasts and a position.
WITH roles AS (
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
),
readable_metar AS (
    SELECT content FROM metar_raw
    WHERE content IS NOT NULL AND trim(content) <> ''
      AND regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
obs_stations AS (
    SELECT DISTINCT regexp_extract(content, '^\s*([^\s=]+)', 1) AS icao FROM readable_metar
),
taf_tokens AS (
    SELECT content,
        list_filter(string_split_regex(trim(regexp_replace(content, '[=\s]+$', '')), '\s+'), lambda t: t <> '') AS tk
    FROM taf_raw
    WHERE content IS NOT NULL AND trim(content) <> ''
      AND regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
taf_main AS (
    SELECT content,
        CASE WHEN list_position(list_transform(tk, lambda t: regexp_full_match(t, 'TEMPO|BECMG|PROB[34]0|FM\d{6}')), true) IS NULL
             THEN tk
             ELSE tk[1 : list_position(list_transform(tk, lambda t: regexp_full_match(t, 'TEMPO|BECMG|PROB[34]0|FM\d{6}')), true) - 1]
        END AS main
    FROM taf_tokens
),
taf_stations AS (
    SELECT DISTINCT regexp_extract(content, '^\s*([^\s=]+)', 1) AS icao
    FROM taf_main
    WHERE len(list_filter(main, lambda t: regexp_full_match(t, '\d{4}/\d{4}'))) > 0
),
positions AS (
    SELECT DISTINCT upper(trim(icao)) AS icao FROM stations
),
flagged AS (
    SELECT r.sector, r.role, r.icao,
        o.icao IS NOT NULL AS has_obs,
        t.icao IS NOT NULL AS has_taf,
        p.icao IS NOT NULL AS has_position,
        coalesce(s.use_taf, true) AS use_taf
    FROM roles r
    JOIN sectors s ON trim(s.Sector_no) = r.sector
    LEFT JOIN obs_stations o ON o.icao = r.icao
    LEFT JOIN taf_stations t ON t.icao = r.icao
    LEFT JOIN positions p ON p.icao = r.icao
)
SELECT sector, role, icao, has_obs, has_taf, has_position,
    CASE
        WHEN NOT has_obs THEN 'no_observations'
        WHEN role IN ('route', 'alternate', 'dest_ifr', 'dep_ifr') AND (use_taf OR role = 'alternate') AND NOT has_taf THEN 'no_forecasts'
        WHEN role = 'route' AND NOT has_position THEN 'no_position'
    END AS problem
FROM flagged
