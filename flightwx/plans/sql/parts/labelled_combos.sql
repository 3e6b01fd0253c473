labelled_combos AS (
    SELECT c.*, r.vfr_label, r.vfr_ok FROM combos c
    JOIN vfr0 r ON r.vfr_3000 = CAST(c.vfr_3000 AS INTEGER) AND r.vfr_2000 = CAST(c.vfr_2000 AS INTEGER) AND r.vfr_500 = CAST(c.vfr_500 AS INTEGER)
        AND r.vfr_night = CAST(c.vfr_night AS INTEGER) AND r.vfr_night_few_cloud = CAST(c.vfr_night_few_cloud AS INTEGER)
        AND r.night = CAST(c.night AS INTEGER)
)
