chosen AS (
    SELECT w.* FROM with_taf w JOIN sectors s ON trim(s.Sector_no) = w.sector WHERE coalesce(s.use_taf, true)
    UNION ALL
    SELECT o.* FROM observed o JOIN sectors s ON trim(s.Sector_no) = o.sector WHERE NOT coalesce(s.use_taf, true)
)
