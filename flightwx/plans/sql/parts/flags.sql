flags AS (
    SELECT icao, time,
        (metar_vis >= 3000 AND metar_ceil >= 300) AS vfr_3000,
        (metar_vis >= 2000 AND metar_ceil >= 400) AS vfr_2000,
        (metar_vis >= 500 AND metar_ceil >= 500) AS vfr_500,
        (metar_vis >= 3000 AND metar_ceil >= 1200) AS vfr_night,
        (metar_vis >= 3000 AND metar_ceil >= 1200 AND metar_base < 1200) AS vfr_night_few_cloud,
        (taf0h_vis >= 3000 AND taf0h_ceil >= 300) AS taf_vfr_3000,
        (taf0h_vis >= 2000 AND taf0h_ceil >= 400) AS taf_vfr_2000,
        (taf0h_vis >= 500 AND taf0h_ceil >= 500) AS taf_vfr_500,
        (taf0h_vis >= 3000 AND taf0h_ceil >= 1200) AS taf_vfr_night,
        (taf0h_vis >= 3000 AND taf0h_ceil >= 1200 AND taf0h_base < 1200) AS taf_vfr_night_few_cloud,
        time_of_day
    FROM weather
    WHERE metar_vis IS NOT NULL AND metar_ceil IS NOT NULL AND metar_base IS NOT NULL
)
