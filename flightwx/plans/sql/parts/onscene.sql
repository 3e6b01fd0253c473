onscene AS (
    SELECT o.sector, o.time, o.month, o.hour, o.night, r.vfr_label, r.vfr_ok
    FROM flags f
    JOIN roles s ON s.icao = f.icao AND s.role = 'scene'
    JOIN observed o ON o.sector = s.sector AND o.time = f.time
    LEFT JOIN vfr0 r ON r.vfr_3000 = CAST(f.vfr_3000 AS INTEGER) AND r.vfr_2000 = CAST(f.vfr_3000 OR f.vfr_2000 AS INTEGER)
        AND r.vfr_500 = CAST(f.vfr_3000 OR f.vfr_2000 OR f.vfr_500 AS INTEGER) AND r.vfr_night = CAST(f.vfr_night AS INTEGER)
        AND r.vfr_night_few_cloud = CAST(f.vfr_night_few_cloud AS INTEGER) AND r.night = CAST(o.night AS INTEGER)
)
