-- Each labelled sector decision beside every route station's evidence.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@with_taf@
SELECT DISTINCT d.sector, d.time, w.icao, w.metar_vis AS vis, w.metar_ceil AS ceil, w.metar_base AS base, w.metar_msg, d.night,
    d.vfr_3000, d.vfr_2000, d.vfr_500, d.vfr_night, d.vfr_night_few_cloud, d.vfr_label
FROM with_taf d
JOIN roles r ON r.sector = d.sector AND r.role = 'route'
JOIN weather w ON w.icao = r.icao AND w.time = d.time
WHERE d.vfr_label IS NOT NULL AND w.metar_vis IS NOT NULL AND w.metar_ceil IS NOT NULL AND w.metar_base IS NOT NULL
