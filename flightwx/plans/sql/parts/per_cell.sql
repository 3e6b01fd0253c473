per_cell AS (
    SELECT sector, CAST(month(time) AS INTEGER) AS month, CAST(hour(time) AS INTEGER) AS hour, vfr_class, CAST(count(*) AS BIGINT) AS n FROM cascade_vfr GROUP BY ALL
)
