-- Flyable share per scenario, helicopter base and month over all sectors and hours.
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
@wide@
SELECT scenario, base, month, CAST(sum(n) AS BIGINT) AS n, CAST(sum(n_HEMS_OK) AS BIGINT) AS n_HEMS_OK, CAST(sum(n_HEMS_OK) AS DOUBLE) / sum(n) AS HEMS_OK FROM wide GROUP BY ALL
