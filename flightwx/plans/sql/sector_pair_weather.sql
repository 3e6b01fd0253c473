-- Each sector's terminal and scene observations at the same time with the terminal's 3-hour forecast visibility.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@pairs@
SELECT * FROM pairs
