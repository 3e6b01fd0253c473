-- NULL counts per column of the decoded observation table (every readable line, repeats kept).
WITH decoded_rows AS (
    WITH readable AS (
        SELECT file_name, CAST(line_no AS BIGINT) AS seq, CAST(strptime(ttime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time, content
        FROM metar_raw
        WHERE content IS NOT NULL AND trim(content) <> ''
          AND regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
          AND try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ),
    tokens AS (
        SELECT *,
            list_filter(string_split_regex(trim(replace(content, '=', ' ')), '\s+'), lambda t: t <> '') AS all_tokens
        FROM readable
    ),
    obs AS (
        SELECT *,
            CASE WHEN list_position(list_transform(all_tokens, lambda t: t IN ('TEMPO', 'BECMG', 'NOSIG', 'RMK')), true) IS NULL
                 THEN all_tokens
                 ELSE all_tokens[1 : list_position(list_transform(all_tokens, lambda t: t IN ('TEMPO', 'BECMG', 'NOSIG', 'RMK')), true) - 1]
            END AS tk
        FROM tokens
    ),
    measures AS (
        SELECT file_name, seq, time, content,
            regexp_extract(content, '^\s*([^\s=]+)', 1) AS icao,
            list_filter(tk, lambda t: regexp_full_match(t, 'M?\d{2}/(M?\d{2}|//)?'))[1] AS temp_tok,
            list_filter(tk, lambda t: regexp_full_match(t, '\d{4}(NDV)?'))[1] AS vis_tok,
            list_contains(tk, 'CAVOK') AS cavok,
            list_max(list_transform(list_filter(tk, lambda t: regexp_matches(t, '^R\d{2}[LRC]?/[PM]?\d{4}')),
                                    lambda t: CAST(regexp_extract(t, '^R\d{2}[LRC]?/[PM]?(\d{4})', 1) AS INTEGER))) AS rvr_max,
            list_min(list_transform(list_filter(tk, lambda t: regexp_matches(t, '^(BKN|OVC|VV)(\d{3}|///)(CB|TCU|///|$)')),
                                    lambda t: coalesce(TRY_CAST(regexp_extract(t, '^(BKN|OVC|VV)(\d{3}|///)', 2) AS INTEGER) * 100, 0))) AS layer_min,
            list_min(list_transform(list_filter(tk, lambda t: regexp_matches(t, '^(FEW|SCT)(\d{3}|///)(CB|TCU|///|$)')),
                                    lambda t: coalesce(TRY_CAST(regexp_extract(t, '^(FEW|SCT)(\d{3}|///)', 2) AS INTEGER) * 100, 0))) AS low_min,
            len(list_filter(tk, lambda t: t IN ('CAVOK', 'SKC', 'CLR', 'NSC', 'NCD') OR regexp_matches(t, '^(FEW|SCT)(\d{3}|///)(CB|TCU|///|$)'))) > 0 AS clear
        FROM obs
    ),
    decoded AS (
        SELECT file_name, seq, icao, time,
            CASE WHEN temp_tok IS NULL THEN NULL
                 WHEN temp_tok LIKE 'M%' THEN -CAST(substr(temp_tok, 2, 2) AS INTEGER)
                 ELSE CAST(substr(temp_tok, 1, 2) AS INTEGER) END AS temp,
            CASE WHEN vis_tok IS NOT NULL AND CAST(substr(vis_tok, 1, 4) AS INTEGER) = 9999 THEN 10000
                 WHEN vis_tok IS NOT NULL THEN CAST(substr(vis_tok, 1, 4) AS INTEGER)
                 WHEN cavok THEN 10000 END AS vis,
            coalesce(rvr_max, 2001) AS rvr,
            CASE WHEN clear AND layer_min IS NOT NULL THEN least(9999, layer_min)
                 WHEN clear THEN 9999
                 ELSE layer_min END AS ceil,
            low_min,
            content AS metar_msg
        FROM measures
    )
    SELECT file_name, seq, icao, time, temp, vis, rvr, ceil,
        CASE WHEN ceil IS NULL THEN low_min WHEN low_min IS NULL THEN ceil ELSE least(ceil, low_min) END AS base,
        metar_msg
    FROM decoded
)
SELECT 'file_name' AS column_name, CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'seq' AS column_name, CAST(count(*) FILTER (WHERE seq IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'icao' AS column_name, CAST(count(*) FILTER (WHERE icao IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'time' AS column_name, CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'temp' AS column_name, CAST(count(*) FILTER (WHERE temp IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'vis' AS column_name, CAST(count(*) FILTER (WHERE vis IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'rvr' AS column_name, CAST(count(*) FILTER (WHERE rvr IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'ceil' AS column_name, CAST(count(*) FILTER (WHERE ceil IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'base' AS column_name, CAST(count(*) FILTER (WHERE base IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
UNION ALL
SELECT 'metar_msg' AS column_name, CAST(count(*) FILTER (WHERE metar_msg IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS row_count FROM decoded_rows
