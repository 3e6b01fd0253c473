-- Both label tables as one rule set without the count column; VFR rows key on flags and night, IFR rows on the
-- VFR label, the flags their scenario fills and night.
SELECT scheme, vfr_3000, vfr_2000, vfr_500, vfr_night, vfr_night_few_cloud, night,
    CAST(NULL AS VARCHAR) AS vfr_label,
    CAST(NULL AS INTEGER) AS ifr_limit, CAST(NULL AS INTEGER) AS t7, CAST(NULL AS INTEGER) AS t2, CAST(NULL AS INTEGER) AS alternate,
    CAST(NULL AS INTEGER) AS alternate7, CAST(NULL AS INTEGER) AS alternate2, CAST(NULL AS INTEGER) AS cld_break,
    CAST(NULL AS INTEGER) AS cld_break_apch, CAST(NULL AS INTEGER) AS onscene_vfr, CAST(NULL AS INTEGER) AS apch_min,
    vfr_label AS label, vfr_ok AS ok
FROM vfr_rules
UNION ALL
SELECT scenario, NULL, NULL, NULL, NULL, NULL, night, vfr_label,
    ifr_limit, t7, t2, alternate, alternate7, alternate2, cld_break, cld_break_apch, onscene_vfr, apch_min, label, hems_ok
FROM ifr_rules
