-- Each IFR sector's distinct alternates tested against alternate minima and the 7 and 2 degree icing limits.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@roles@,
@conf@,
@alt_flags@
SELECT sector, icao, time, time_of_day, alt_min, t7, t7 AND alt_min AS alt_min7, t2, t2 AND alt_min AS alt_min2 FROM alt_flags
