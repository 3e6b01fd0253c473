-- Typed sector configuration: station lists as arrays, IFR and approach settings only where they apply,
-- and the position of the first route station.
WITH s AS (
    SELECT *,
        coalesce(ifr_boolean = 1, false) AS ifr,
        coalesce(ifr_boolean = 1, false) AND coalesce(sect_apch_boolean = 1, false) AS apch,
        list_filter(list_transform(string_split(coalesce(vfr_wx, ''), ';'), lambda e: upper(trim(e))), lambda e: e <> '') AS route
    FROM sectors
),
pos AS (SELECT upper(trim(icao)) AS icao, lat, lon FROM stations)
SELECT
    trim(s.Sector_no) AS sector,
    s.route,
    CAST(len(s.route) AS INTEGER) AS n_route,
    nullif(upper(trim(s.sect_wx)), '') AS scene,
    nullif(upper(trim(s.dep_vfr)), '') AS dep_vfr,
    nullif(upper(trim(s.dest_vfr)), '') AS dest_vfr,
    s.ifr,
    CASE WHEN s.ifr THEN nullif(upper(trim(s.dep_ifr)), '') END AS dep_ifr,
    CASE WHEN s.ifr THEN nullif(upper(trim(s.dest_ifr)), '') END AS dest_ifr,
    CASE WHEN s.ifr THEN list_filter(list_transform(string_split(coalesce(s.alt_ifr, ''), ';'), lambda e: upper(trim(e))), lambda e: e <> '') END AS alternates,
    CASE WHEN s.ifr THEN CAST(s.taf_ifr_dest_h AS INTEGER) END AS dest_h,
    CASE WHEN s.ifr THEN CAST(s.taf_ifr_alt_h AS INTEGER) END AS alt_h,
    CASE WHEN s.ifr THEN CAST(s.cld_ceiling AS INTEGER) END AS cld_ceiling,
    CASE WHEN s.ifr THEN CAST(s.cloud_break_min_ft AS INTEGER) END AS cloud_break_min_ft,
    s.apch,
    CASE WHEN s.apch THEN nullif(upper(trim(s.sect_apch_wx)), '') END AS apch_wx,
    CASE WHEN s.apch THEN CAST(s.sect_apch_wx_vis_m AS INTEGER) END AS apch_vis_m,
    CASE WHEN s.apch THEN CAST(s.sect_apch_wx_ceiling_ft AS INTEGER) END AS apch_ceiling_ft,
    coalesce(s.use_taf, true) AS use_taf,
    p.lat,
    p.lon
FROM s LEFT JOIN pos p ON p.icao = s.route[1]
