obs_table AS (
    SELECT l.icao, l.time, l.v.temp AS temp, l.v.vis AS vis, l.v.rvr AS rvr, l.v.ceil AS ceil, l.v.base AS base,
        d.time_of_day, l.v.metar_msg AS metar_msg
    FROM latest l LEFT JOIN daylight d ON d.icao = l.icao AND d.time = l.time
)
