alt_weather AS (
    SELECT w.icao, w.time, w.temp, w.metar_rvr AS rvr, w.metar_ceil AS ceil, w.taf3h_vis AS taf_vis
    FROM weather w
    WHERE w.icao IN (SELECT a.icao FROM roles a JOIN conf c ON c.sector = a.sector AND c.ifr WHERE a.role = 'alternate')
      AND w.temp IS NOT NULL AND w.metar_rvr IS NOT NULL AND w.metar_ceil IS NOT NULL AND w.taf3h_vis IS NOT NULL
)
