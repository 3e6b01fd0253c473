-- Sector visual-flight tiers held at every route station in observation and 0-hour forecast, labelled by VFR0.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@with_taf@
SELECT * FROM with_taf
