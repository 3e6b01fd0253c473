criteria AS (
    SELECT sector, time, month, hour, vfr_label, night, ifr_limit, alternate, t7, alternate7, t2, alternate2,
        cld_break, cld_break_apch, onscene_vfr, apch_min
    FROM (
        SELECT d.sector, d.time, d.month, d.hour, d.vfr_label, d.night,
            CASE WHEN c.use_taf THEN
                dw.metar_rvr >= 500 AND pw.metar_rvr >= 500
                AND CASE WHEN c.dest_h = 0 THEN dw.taf0h_vis WHEN c.dest_h = 1 THEN dw.taf1h_vis WHEN c.dest_h = 2 THEN dw.taf2h_vis WHEN c.dest_h = 3 THEN dw.taf3h_vis WHEN c.dest_h = 4 THEN dw.taf4h_vis WHEN c.dest_h = 5 THEN dw.taf5h_vis END * CASE WHEN d.night THEN 2.0 ELSE 1.5 END >= 500
                AND (CASE WHEN c.dest_h = 0 THEN pw.taf0h_vis WHEN c.dest_h = 1 THEN pw.taf1h_vis WHEN c.dest_h = 2 THEN pw.taf2h_vis WHEN c.dest_h = 3 THEN pw.taf3h_vis WHEN c.dest_h = 4 THEN pw.taf4h_vis WHEN c.dest_h = 5 THEN pw.taf5h_vis END * CASE WHEN d.night THEN 2.0 ELSE 1.5 END >= 500
                     OR CASE WHEN c.dest_h = 0 THEN pw.taf0h_vis WHEN c.dest_h = 1 THEN pw.taf1h_vis WHEN c.dest_h = 2 THEN pw.taf2h_vis WHEN c.dest_h = 3 THEN pw.taf3h_vis WHEN c.dest_h = 4 THEN pw.taf4h_vis WHEN c.dest_h = 5 THEN pw.taf5h_vis END IS NULL)
            ELSE dw.metar_rvr >= 500 AND pw.metar_rvr >= 500 END AS ifr_limit,
            a.alt_min AS alternate, dw.temp >= 7 AND pw.temp >= 7 AND a.t7 AS t7, a.alt_min7 AS alternate7,
            dw.temp >= 2 AND pw.temp >= 2 AND a.t2 AS t2, a.alt_min2 AS alternate2,
            sw.metar_ceil >= c.cld_ceiling AND sw.metar_vis >= 3000 AS cld_break,
            sw.metar_ceil >= c.cloud_break_min_ft AS cld_break_apch,
            o.vfr_label IN ('DAY_HEMS_VFR', 'NIGHT_HEMS_VFR') AS onscene_vfr,
            CASE WHEN c.apch THEN aw.metar_vis >= c.apch_vis_m AND aw.metar_ceil >= c.apch_ceiling_ft ELSE false END AS apch_min,
            sw.metar_vis AS scene_vis, sw.metar_ceil AS scene_ceil, c.apch, aw.metar_vis AS apch_vis, aw.metar_ceil AS apch_ceil
        FROM (SELECT *, true AS from_taf FROM with_taf UNION ALL SELECT *, false AS from_taf FROM observed) d
        JOIN conf c ON c.sector = d.sector AND c.ifr
        JOIN alternates a ON a.sector = d.sector AND a.time = d.time
        JOIN onscene o ON o.sector = d.sector AND o.time = d.time
        JOIN weather dw ON dw.icao = c.dest_ifr AND dw.time = d.time
        JOIN weather pw ON pw.icao = c.dep_ifr AND pw.time = d.time
        LEFT JOIN weather sw ON sw.icao = c.scene AND sw.time = d.time
        LEFT JOIN weather aw ON c.apch AND aw.icao = c.apch_wx AND aw.time = d.time
        WHERE d.from_taf = c.use_taf
    ) x
    WHERE ifr_limit IS NOT NULL AND t7 IS NOT NULL AND t2 IS NOT NULL AND scene_vis IS NOT NULL AND scene_ceil IS NOT NULL
        AND onscene_vfr IS NOT NULL AND (NOT apch OR (apch_vis IS NOT NULL AND apch_ceil IS NOT NULL))
)
