-- Observation-only sector decision keeping day, sunset and night apart, labelled by VFR0_3STATE.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@three_state@
SELECT * FROM three_state
