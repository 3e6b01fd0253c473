ifr_rules_u AS (
    SELECT scenario, vfr_label, night, ifr_limit, t7, t2, alternate, alternate7, alternate2, cld_break, cld_break_apch, onscene_vfr, apch_min, min(label) AS label, arg_min(hems_ok, label) AS hems_ok
    FROM ifr_rules GROUP BY ALL
)
