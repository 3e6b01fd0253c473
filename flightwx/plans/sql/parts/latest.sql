latest AS (
    SELECT icao, time,
        arg_max(struct_pack(temp := temp, vis := vis, rvr := rvr, ceil := ceil, base := base, metar_msg := metar_msg),
                CAST(regexp_extract(file_name, '_(\d{4})_', 1) AS BIGINT) * 1000000000000 + seq) AS v
    FROM decoded
    GROUP BY icao, time
)
