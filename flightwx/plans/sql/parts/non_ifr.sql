non_ifr AS (
    SELECT w.sector, w.time, w.month, w.hour, w.vfr_label, w.night, false AS ifr_limit, false AS alternate, false AS t7, false AS alternate7, false AS t2, false AS alternate2, false AS cld_break, false AS cld_break_apch, false AS onscene_vfr, false AS apch_min
    FROM with_taf w JOIN conf c ON c.sector = w.sector AND NOT c.ifr
)
