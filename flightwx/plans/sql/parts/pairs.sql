pairs AS (
    SELECT * FROM (
        SELECT trim(s.Sector_no) AS sector, tw.time, tw.icao AS term, tw.temp AS term_temp, tw.metar_vis AS term_vis,
            tw.metar_rvr AS term_rvr, tw.metar_ceil AS term_ceil, tw.metar_base AS term_base, tw.taf3h_vis AS term_taf_vis,
            sw.icao AS scene, sw.metar_vis AS scene_vis, sw.metar_ceil AS scene_ceil, sw.metar_base AS scene_base
        FROM sectors s
        JOIN weather tw ON tw.icao = upper(trim(s.dest_vfr))
        JOIN weather sw ON sw.icao = upper(trim(s.sect_wx)) AND sw.time = tw.time
    ) WHERE term_temp IS NOT NULL AND term_vis IS NOT NULL AND term_rvr IS NOT NULL AND term_ceil IS NOT NULL
        AND term_base IS NOT NULL AND term_taf_vis IS NOT NULL AND scene_vis IS NOT NULL AND scene_ceil IS NOT NULL
        AND scene_base IS NOT NULL
)
