positions AS (
    SELECT DISTINCT upper(trim(icao)) AS icao, lat, lon FROM stations
)
