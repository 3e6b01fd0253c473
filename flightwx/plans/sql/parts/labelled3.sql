labelled3 AS (
    SELECT c.*, r.vfr_label, r.vfr_ok FROM combos3 c
    JOIN (SELECT vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, night, min(vfr_label) AS vfr_label, arg_min(vfr_ok, vfr_label) AS vfr_ok
          FROM vfr_rules WHERE scheme = 'VFR0_3STATE' GROUP BY ALL) r
      ON r.vfr_3000 = CAST(c.vfr_3000 AS INTEGER) AND r.vfr_2000 = CAST(c.vfr_2000 AS INTEGER) AND r.vfr_500 = CAST(c.vfr_500 AS INTEGER)
        AND r.vfr_night = CAST(c.vfr_night AS INTEGER) AND r.vfr_night_few_cloud = CAST(c.vfr_night_few_cloud AS INTEGER) AND r.night = c.time_of_day
)
