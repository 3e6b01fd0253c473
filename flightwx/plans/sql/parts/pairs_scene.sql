pairs_scene AS (
    SELECT x.*, CASE WHEN p.icao IS NULL THEN NULL
                WHEN NOT (degrees(asin(sin(radians(p.lat)) * sin(asin(sin(radians(23.439 - 0.0000004 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))) + cos(radians(p.lat)) * cos(asin(sin(radians(23.439 - 0.0000004 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))) * cos(radians((((280.46061837 + 360.98564736629 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0) + p.lon) % 360.0) + 360.0) % 360.0) - atan2(cos(radians(23.439 - 0.0000004 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))), cos((radians(280.460 + 0.9856474 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))))) >= -6.0) THEN 2
                WHEN degrees(asin(sin(radians(p.lat)) * sin(asin(sin(radians(23.439 - 0.0000004 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))) + cos(radians(p.lat)) * cos(asin(sin(radians(23.439 - 0.0000004 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))) * cos(radians((((280.46061837 + 360.98564736629 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0) + p.lon) % 360.0) + 360.0) % 360.0) - atan2(cos(radians(23.439 - 0.0000004 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))), cos((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 60 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))))) >= -6.0 THEN 0
                WHEN degrees(asin(sin(radians(p.lat)) * sin(asin(sin(radians(23.439 - 0.0000004 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))) + cos(radians(p.lat)) * cos(asin(sin(radians(23.439 - 0.0000004 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))) * cos(radians((((280.46061837 + 360.98564736629 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0) + p.lon) % 360.0) + 360.0) % 360.0) - atan2(cos(radians(23.439 - 0.0000004 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) * sin((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))), cos((radians(280.460 + 0.9856474 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0)) + radians(1.915) * sin(radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))) + radians(0.020) * sin(2 * radians(357.528 + 0.9856003 * ((epoch(x.time + INTERVAL 30 MINUTE) - epoch(TIMESTAMP '2000-01-01 12:00:00')) / 86400.0))))))))) >= -6.0 THEN 1
                ELSE 2 END AS scene_tod FROM pairs x LEFT JOIN positions p ON p.icao = x.scene
)
