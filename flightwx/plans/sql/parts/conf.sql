conf AS (
    SELECT trim(Sector_no) AS sector,
        coalesce(ifr_boolean = 1, false) AS ifr,
        coalesce(ifr_boolean = 1, false) AND coalesce(sect_apch_boolean = 1, false) AS apch,
        coalesce(use_taf, true) AS use_taf,
        upper(trim(dep_ifr)) AS dep_ifr, upper(trim(dest_ifr)) AS dest_ifr, upper(trim(sect_wx)) AS scene,
        upper(trim(sect_apch_wx)) AS apch_wx, taf_ifr_dest_h AS dest_h, taf_ifr_alt_h AS alt_h,
        cld_ceiling, cloud_break_min_ft, sect_apch_wx_vis_m AS apch_vis_m, sect_apch_wx_ceiling_ft AS apch_ceiling_ft
    FROM sectors
)
