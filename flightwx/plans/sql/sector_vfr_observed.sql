-- Sector visual-flight tiers held at every route station from observations alone, labelled by VFR0.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@observed@
SELECT * FROM observed
