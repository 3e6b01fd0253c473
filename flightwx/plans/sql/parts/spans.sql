spans AS (
    SELECT icao,
        to_timestamp(ceil(epoch(min(time)) / 600) * 600)::TIMESTAMP AS first_tick, max(time) AS last_t
    FROM latest GROUP BY icao
)
