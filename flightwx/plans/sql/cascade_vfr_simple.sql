-- Day or night VFR or no VFR per sector and time from observations alone; night from the sun at the scene.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@positions@,
@pairs@,
@pairs_scene@
SELECT sector, time,
    CASE WHEN coalesce(scene_tod, 0) <> 0 THEN
             CASE WHEN term_vis >= 3000 AND scene_vis >= 3000 AND term_base >= 1200 AND scene_base >= 1200 THEN 'NIGHT HEMS VFR' ELSE 'NIGHT NO VFR' END
         WHEN (term_vis >= 3000 AND scene_vis >= 3000)
           OR (term_vis >= 2000 AND scene_vis >= 2000 AND term_ceil >= 400 AND scene_ceil >= 400)
           OR (term_vis >= 500 AND scene_vis >= 500 AND term_ceil >= 500 AND scene_ceil >= 500) THEN 'DAY HEMS VFR'
         ELSE 'DAY NO VFR' END AS vfr_class
FROM pairs_scene
