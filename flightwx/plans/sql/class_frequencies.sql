-- Rows per cascade class per sector, overall and per month and hour, ranked by count then name.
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
@cascade_vfr@,
@per_cell@,
@both_levels@
SELECT sector, month, hour, vfr_class, n, CAST(row_number() OVER (PARTITION BY sector, month, hour ORDER BY n DESC, vfr_class) AS INTEGER) AS class_rank FROM both_levels
