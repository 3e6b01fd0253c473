-- First matching visual class per sector and time, day, sunset or night from the sun at the terminal.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@roles@,
@conf@,
@positions@,
@pairs@,
@pairs_tod@,
@cascade_vfr@
SELECT * FROM cascade_vfr
