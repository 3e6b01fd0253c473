both_levels AS (
    SELECT * FROM per_cell UNION ALL SELECT sector, NULL, NULL, vfr_class, CAST(sum(n) AS BIGINT) FROM per_cell GROUP BY sector, vfr_class
)
