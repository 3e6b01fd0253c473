cascade_vfr AS (
    SELECT sector, time,
        CASE
            WHEN coalesce(tod, 0) = 2 THEN
                CASE WHEN term_vis >= 3000 AND scene_vis >= 3000 AND term_taf_vis >= 3000 AND term_ceil >= 1200 AND scene_ceil >= 1200
                     THEN CASE WHEN term_base < 1200 OR scene_base < 1200 THEN 'NIGHT VFR HEMS FEW CLOUD' ELSE 'NIGHT HEMS VFR' END
                     ELSE 'NIGHT BELOW VFR' END
            WHEN (term_vis >= 3000 AND scene_vis >= 3000 AND term_taf_vis >= 3000 AND term_ceil >= 300 AND scene_ceil >= 300)
              OR (term_vis >= 2000 AND scene_vis >= 2000 AND term_ceil >= 400 AND scene_ceil >= 400)
              OR (term_vis >= 500 AND scene_vis >= 500 AND term_ceil >= 500 AND scene_ceil >= 500) THEN
                CASE WHEN coalesce(tod, 0) = 1 THEN
                         CASE WHEN term_vis >= 3000 AND term_taf_vis >= 3000 AND term_base >= 1200 THEN 'SUNDOWN HEMS VFR' ELSE 'SUNDOWN BELOW VFR' END
                     ELSE 'DAY HEMS VFR' END
            ELSE 'DAY BELOW VFR' END AS vfr_class
    FROM pairs_tod
)
