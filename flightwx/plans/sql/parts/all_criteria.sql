all_criteria AS (
    SELECT * FROM criteria UNION ALL SELECT * FROM non_ifr
)
