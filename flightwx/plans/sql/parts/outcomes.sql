outcomes AS (
    SELECT v.sector, v.time, v.vfr_class, i.ifr_class,
        CASE WHEN v.vfr_class IN ('DAY HEMS VFR', 'SUNDOWN HEMS VFR', 'NIGHT HEMS VFR') THEN 'VFR'
             WHEN suffix(i.ifr_class, 'HEMS IFR') OR i.ifr_class = 'DAY HEMS VFR RETURN NIGHT IFR' THEN 'IFR'
             WHEN suffix(i.ifr_class, 'IFR ICING') THEN 'NO FLY ICING'
             ELSE 'NO FLY' END AS outcome
    FROM cascade_vfr v LEFT JOIN cascade_ifr i ON i.sector = v.sector AND i.time = v.time
)
