-- Each station's observations on a 10-minute clock grid from its first observation (rounded up) to its last,
-- each tick taking the latest observation at or before it.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@spans@,
@ticks@
SELECT t.icao, t.time, l.time AS obs_time, l.v.vis AS vis, l.v.ceil AS ceil, l.v.base AS base, l.v.metar_msg AS metar_msg
FROM ticks t ASOF JOIN latest l ON l.icao = t.icao AND t.time >= l.time
