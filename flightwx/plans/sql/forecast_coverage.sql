-- Coverage grade (0 none, 1 part, 2 all) of every kept forecast group for flights of 0 to 5 hours from every
-- grid tick, per visibility and ceiling; NULL where the group states no such value.
WITH readable AS (
    SELECT
        regexp_extract(file_name, '^([^_]+)_(\d{4})_', 1) AS icao,
        CAST(regexp_extract(file_name, '^([^_]+)_(\d{4})_', 2) AS INTEGER) AS year,
        line_no,
        CAST(strptime(ttime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time,
        content
    FROM taf_raw
    WHERE content IS NOT NULL AND trim(content) <> ''
      AND regexp_full_match(ttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
latest AS (
    SELECT icao, time, arg_max(content, year * 1000000000000 + line_no) AS content
    FROM readable GROUP BY icao, time
),
span AS (
    SELECT icao, min(time) AS first_t, max(time) AS last_t FROM latest GROUP BY icao
),
on_grid AS (
    SELECT l.icao, l.time AS issued, l.content
    FROM latest l JOIN span s USING (icao)
    WHERE (epoch(l.time) - epoch(s.first_t)) % 600 = 0
),
ticks AS (
    SELECT icao, unnest(generate_series(first_t, last_t, INTERVAL 10 MINUTE)) AS time FROM span
),
grid AS (
    SELECT t.icao, t.time, g.issued, g.content
    FROM ticks t ASOF JOIN on_grid g ON t.icao = g.icao AND t.time >= g.issued
    WHERE t.time - g.issued <= INTERVAL 2000 MINUTE
),
lines AS (SELECT DISTINCT content FROM grid),
tok AS (
    SELECT content, t.tok, t.i
    FROM lines, unnest(string_split_regex(trim(regexp_replace(content, '[=\s]+$', '')), '\s+')) WITH ORDINALITY AS t(tok, i)
),
marked AS (
    SELECT content, tok, i,
        CASE WHEN i > 1 AND regexp_full_match(tok, 'TEMPO|BECMG|PROB[34]0|FM\d{6}')
                  AND NOT (tok = 'TEMPO' AND regexp_full_match(coalesce(lag(tok) OVER (PARTITION BY content ORDER BY i), ''), 'PROB[34]0'))
             THEN 1 ELSE 0 END AS starts
    FROM tok
),
numbered AS (
    SELECT content, tok, i, sum(starts) OVER (PARTITION BY content ORDER BY i ROWS UNBOUNDED PRECEDING) AS gno
    FROM marked
),
raw_groups AS (
    SELECT content, gno, list(tok ORDER BY i) AS toks FROM numbered GROUP BY content, gno
),
kinds AS (
    SELECT content, gno, toks,
        CASE WHEN gno = 0 THEN 'MAIN'
             WHEN toks[1] = 'TEMPO' OR (regexp_full_match(toks[1], 'PROB[34]0') AND toks[2] = 'TEMPO') THEN 'TEMPO'
             WHEN toks[1] = 'BECMG' THEN 'BECMG' END AS kind
    FROM raw_groups
),
kept AS (
    SELECT content, kind, toks, CAST(row_number() OVER (PARTITION BY content ORDER BY gno) - 1 AS INTEGER) AS pos
    FROM kinds WHERE kind IS NOT NULL
),
measured AS (
    SELECT content, pos, kind,
        list_filter(toks, lambda t: regexp_full_match(t, '\d{4}/\d{4}'))[1] AS vtok,
        CASE WHEN list_filter(toks, lambda t: regexp_full_match(t, '\d{4}'))[1] = '9999' THEN 10000
             WHEN list_filter(toks, lambda t: regexp_full_match(t, '\d{4}'))[1] IS NOT NULL
                 THEN CAST(list_filter(toks, lambda t: regexp_full_match(t, '\d{4}'))[1] AS INTEGER)
             WHEN list_contains(toks, 'CAVOK') THEN 10000 END AS vis,
        least(
            CASE WHEN len(list_filter(toks, lambda t: regexp_matches(t, '^(CAVOK|SKC|NSC|NCD|(FEW|SCT)(\d{3}|///))'))) > 0 THEN 9999 END,
            list_min(list_transform(list_filter(toks, lambda t: regexp_matches(t, '^(BKN|OVC)\d{3}')), lambda t: CAST(substr(t, 4, 3) AS INTEGER) * 100)),
            list_min(list_filter(list_transform(list_filter(toks, lambda t: regexp_matches(t, '^VV\d{3}')), lambda t: CAST(substr(t, 3, 3) AS INTEGER) * 100), lambda v: v > 0))
        ) AS ceil,
        list_min(list_transform(list_filter(toks, lambda t: regexp_matches(t, '^(FEW|SCT)(\d{3}|///)')),
                                lambda t: coalesce(TRY_CAST(substr(t, 4, 3) AS INTEGER) * 100, 0))) AS low
    FROM kept
),
groups AS (
    SELECT m.content, m.pos, m.kind, m.vis, m.ceil, m.low,
        CAST(substr(m.vtok, 1, 2) AS INTEGER) AS sd, CAST(substr(m.vtok, 3, 2) AS INTEGER) AS sh,
        CAST(substr(m.vtok, 6, 2) AS INTEGER) AS ed, CAST(substr(m.vtok, 8, 2) AS INTEGER) AS eh
    FROM measured m
    WHERE m.content IN (SELECT content FROM measured WHERE pos = 0 AND vtok IS NOT NULL)
),
tick_groups AS (
    SELECT g.icao, g.time AS t, hz.h, x.pos, x.kind, x.vis, x.ceil, x.low, x.sd, x.sh, x.ed, x.eh,
        main.vis AS main_vis, main.ceil AS main_ceil, main.low AS main_low
    FROM grid g
    JOIN groups x ON x.content = g.content
    JOIN groups main ON main.content = g.content AND main.pos = 0
    JOIN (SELECT unnest(range(0, 6)) AS h) hz ON true
),
start_keys AS (SELECT DISTINCT date_trunc('hour', t) AS t0, sd, sh FROM tick_groups),
start_res AS (
    SELECT t0, sd, sh, min(c) AS s
    FROM (SELECT t0, sd, sh, t0 + k * INTERVAL 1 HOUR AS c FROM start_keys, range(-29, 30) AS r(k))
    WHERE day(c) = sd AND hour(c) = sh
    GROUP BY t0, sd, sh
),
end_keys AS (
    SELECT DISTINCT r.s, tg.ed, tg.eh
    FROM tick_groups tg JOIN start_res r ON r.t0 = date_trunc('hour', tg.t) AND r.sd = tg.sd AND r.sh = tg.sh
),
end_res AS (
    SELECT s, ed, eh, min(c) AS e
    FROM (SELECT s, ed, eh, s + k * INTERVAL 1 HOUR AS c FROM end_keys, range(0, 24 * 62) AS r(k))
    WHERE (eh < 24 AND day(c) = ed AND hour(c) = eh) OR (eh = 24 AND hour(c) = 0 AND day(c - INTERVAL 1 DAY) = ed)
    GROUP BY s, ed, eh
),
resolved AS (
    SELECT tg.*, sr.s, er.e, tg.t + tg.h * INTERVAL 1 HOUR AS u
    FROM tick_groups tg
    LEFT JOIN start_res sr ON sr.t0 = date_trunc('hour', tg.t) AND sr.sd = tg.sd AND sr.sh = tg.sh
    LEFT JOIN end_res er ON er.s = sr.s AND er.ed = tg.ed AND er.eh = tg.eh
),
graded AS (
    SELECT *,
        CASE WHEN vis IS NULL THEN NULL
             WHEN s IS NULL OR e IS NULL THEN 0
             WHEN kind = 'MAIN' OR (kind = 'TEMPO' AND vis < coalesce(main_vis, 10001)) THEN
                 CASE WHEN s <= t AND e >= u THEN 2 WHEN (s < u AND e > t) OR (s >= t AND e <= u) THEN 1 ELSE 0 END
             WHEN kind = 'TEMPO' THEN 0
             WHEN e <= t THEN 2
             WHEN vis < coalesce(main_vis, 10001) AND s < u THEN 1 ELSE 0 END AS g_vis,
        CASE WHEN ceil IS NULL THEN NULL
             WHEN s IS NULL OR e IS NULL THEN 0
             WHEN kind = 'MAIN' OR (kind = 'TEMPO' AND ceil < coalesce(main_ceil, 10001)) THEN
                 CASE WHEN s <= t AND e >= u THEN 2 WHEN (s < u AND e > t) OR (s >= t AND e <= u) THEN 1 ELSE 0 END
             WHEN kind = 'TEMPO' THEN 0
             WHEN e <= t THEN 2
             WHEN ceil < coalesce(main_ceil, 10001) AND s < u THEN 1 ELSE 0 END AS g_ceil
    FROM resolved
)
SELECT icao, t AS time, CAST(h AS INTEGER) AS h, pos, kind, CAST(g_vis AS INTEGER) AS grade_vis, CAST(g_ceil AS INTEGER) AS grade_ceil
FROM graded
