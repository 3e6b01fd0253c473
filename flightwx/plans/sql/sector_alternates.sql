-- Whether any alternate of an IFR sector meets minima, with and without each icing limit, when all report.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@roles@,
@conf@,
@alt_flags@,
@alternates@
SELECT sector, time, month, hour, n, night, alt_min, t7, alt_min7, t2, alt_min2 FROM alternates
