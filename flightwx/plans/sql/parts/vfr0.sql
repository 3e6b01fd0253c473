vfr0 AS (
    SELECT vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, night,
        min(vfr_label) AS vfr_label, arg_min(vfr_ok, vfr_label) AS vfr_ok
    FROM vfr_rules WHERE scheme = 'VFR0'
    GROUP BY ALL
)
