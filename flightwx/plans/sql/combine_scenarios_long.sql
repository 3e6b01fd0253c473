-- The combined reports melted to one row per scenario, sector, month, hour and non-zero class.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@conf@,
@with_taf@,
@observed@,
@alt_flags@,
@alternates@,
@onscene@,
@criteria@,
@non_ifr@,
@all_criteria@,
@ifr_rules_u@,
@labelled@,
@chosen@,
@stacked@,
@wide@,
@long_rows@
SELECT * FROM long_rows
