ticks AS (
    SELECT icao, unnest(generate_series(first_tick, last_t, INTERVAL 10 MINUTE)) AS time FROM spans WHERE first_tick <= last_t
)
