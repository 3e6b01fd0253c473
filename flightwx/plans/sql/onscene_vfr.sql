-- The VFR0 label at each sector's scene station, with night from the sector's observed decision.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@observed@,
@onscene@
SELECT * FROM onscene
