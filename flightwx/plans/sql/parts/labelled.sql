labelled AS (
    SELECT x.*, r.label, r.hems_ok
    FROM (SELECT c.*, unnest(['IFR0', 'IFR3', 'IFR3.1', 'IFR3.2']) AS scenario FROM all_criteria c) x
    LEFT JOIN ifr_rules_u r ON r.scenario = x.scenario AND r.vfr_label = x.vfr_label AND r.night = CAST(x.night AS INTEGER)
        AND CASE x.scenario
            WHEN 'IFR0' THEN r.ifr_limit = CAST(x.ifr_limit AS INTEGER) AND r.t7 = CAST(x.t7 AS INTEGER) AND r.alternate7 = CAST(x.alternate7 AS INTEGER) AND r.cld_break = CAST(x.cld_break AS INTEGER)
            WHEN 'IFR3' THEN r.ifr_limit = CAST(x.ifr_limit AS INTEGER) AND r.t7 = CAST(x.t7 AS INTEGER) AND r.alternate7 = CAST(x.alternate7 AS INTEGER) AND r.cld_break_apch = CAST(x.cld_break_apch AS INTEGER) AND r.onscene_vfr = CAST(x.onscene_vfr AS INTEGER) AND r.apch_min = CAST(x.apch_min AS INTEGER)
            WHEN 'IFR3.1' THEN r.ifr_limit = CAST(x.ifr_limit AS INTEGER) AND r.t2 = CAST(x.t2 AS INTEGER) AND r.alternate2 = CAST(x.alternate2 AS INTEGER) AND r.cld_break_apch = CAST(x.cld_break_apch AS INTEGER) AND r.onscene_vfr = CAST(x.onscene_vfr AS INTEGER) AND r.apch_min = CAST(x.apch_min AS INTEGER)
            WHEN 'IFR3.2' THEN r.ifr_limit = CAST(x.ifr_limit AS INTEGER) AND r.alternate = CAST(x.alternate AS INTEGER) AND r.cld_break_apch = CAST(x.cld_break_apch AS INTEGER) AND r.onscene_vfr = CAST(x.onscene_vfr AS INTEGER) AND r.apch_min = CAST(x.apch_min AS INTEGER)
        END
)
