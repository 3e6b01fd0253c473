cascade_ifr AS (
    SELECT x.sector, x.time,
        CASE
            WHEN x.term_rvr < 500 OR CAST(trunc(x.term_taf_vis * CASE WHEN x.tod = 0 THEN 1.5 ELSE 2.0 END) AS INTEGER) < 500
                THEN (CASE WHEN x.tod = 0 THEN 'DAY' ELSE 'NIGHT' END) || ' BELOW IFR'
            WHEN coalesce((x.scene_vis < 3000 OR x.scene_ceil < c.cld_ceiling) AND v.vfr_class <> 'SUNDOWN BELOW VFR', false)
                THEN (CASE WHEN x.tod = 0 THEN 'DAY' ELSE 'NIGHT' END) || ' IFR NO CLOUD BREAK'
            WHEN x.term_temp < 7 THEN (CASE WHEN x.tod = 0 THEN 'DAY' ELSE 'NIGHT' END) || ' IFR ICING'
            WHEN fa.alt IS NULL AND coalesce(fa.iced, false) THEN (CASE WHEN x.tod = 0 THEN 'DAY' ELSE 'NIGHT' END) || ' IFR ICING'
            WHEN fa.alt IS NULL THEN (CASE WHEN x.tod = 0 THEN 'DAY' ELSE 'NIGHT' END) || ' IFR NO ALTERNATE'
            WHEN v.vfr_class = 'SUNDOWN BELOW VFR' THEN 'DAY HEMS VFR RETURN NIGHT IFR'
            ELSE (CASE WHEN x.tod = 0 THEN 'DAY' ELSE 'NIGHT' END) || ' HEMS IFR' END AS ifr_class
    FROM pairs_tod x
    JOIN conf c ON c.sector = x.sector AND c.ifr
    JOIN cascade_vfr v ON v.sector = x.sector AND v.time = x.time
    LEFT JOIN first_alt fa ON fa.sector = x.sector AND fa.time = x.time
)
