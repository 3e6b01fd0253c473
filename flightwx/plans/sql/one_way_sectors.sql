-- Sectors whose VFR departure and destination differ or are not both given.
SELECT Sector_no AS sector, dep_vfr, dest_vfr
FROM sectors
WHERE NOT coalesce(trim(dep_vfr) = trim(dest_vfr), false)
