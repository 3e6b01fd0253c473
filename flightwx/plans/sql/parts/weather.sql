weather AS (
    SELECT l.icao, l.time, l.v.temp AS temp, l.v.vis AS metar_vis, l.v.rvr AS metar_rvr, l.v.ceil AS metar_ceil,
        l.v.base AS metar_base, w.taf0h_vis, w.taf0h_ceil, w.taf0h_base, w.taf1h_vis, w.taf1h_ceil, w.taf1h_base, w.taf2h_vis, w.taf2h_ceil, w.taf2h_base, w.taf3h_vis, w.taf3h_ceil, w.taf3h_base, w.taf4h_vis, w.taf4h_ceil, w.taf4h_base, w.taf5h_vis, w.taf5h_ceil, w.taf5h_base, d.time_of_day, l.v.metar_msg AS metar_msg, w.taf_msg
    FROM latest l
    LEFT JOIN daylight d ON d.icao = l.icao AND d.time = l.time
    LEFT JOIN forecasts w ON w.icao = l.icao AND w.time = l.time
)
