-- Raw lines that cannot be decoded, with the first reason that holds.
WITH lines AS (
    SELECT file_name, line_no, ttime, content FROM metar_raw
    UNION ALL
    SELECT file_name, line_no, ttime, content FROM taf_raw
),
reasoned AS (
    SELECT
        regexp_extract(file_name, '_(METAR|TAF)\.dat$', 1) AS kind,
        file_name,
        CAST(line_no AS BIGINT) AS seq,
        ttime,
        content,
        CASE
            WHEN content IS NULL OR trim(content) = '' THEN 'no_content'
            WHEN ttime IS NULL
                OR NOT regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                OR try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
            WHEN regexp_full_match(content, '\s*\S+\s+\S+\s+NIL\s*=?\s*') THEN 'nil'
            WHEN NOT suffix(trim(content), '=') THEN 'truncated'
        END AS reason
    FROM lines
)
SELECT * FROM reasoned WHERE reason IS NOT NULL
