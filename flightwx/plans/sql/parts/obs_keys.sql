obs_keys AS (
    SELECT DISTINCT icao, time FROM latest
)
