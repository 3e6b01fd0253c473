-- Rows per scenario, sector, month, hour and label (NULL for unlabelled rows).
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
@labelled@
SELECT scenario, sector, month, hour, label, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY ALL
