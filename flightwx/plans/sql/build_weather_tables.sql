-- Rows stored per table and station when both weather tables are built for all stations.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@obs_table@
SELECT 'observations' AS target, icao, CAST(count(*) AS BIGINT) AS row_count FROM obs_table GROUP BY icao
UNION ALL
SELECT 'forecasts', icao, CAST(count(*) AS BIGINT) FROM forecasts GROUP BY icao
