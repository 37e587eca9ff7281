-- Normalized phones held by two or more master leads (DuckDB dialect), written
-- independently of the DataFrame job as a check of it.  Reads master_leads and
-- dial_plan registered as views.  A phone is normalized as in the cleaning
-- stages: separators removed, then an international number checked against
-- the plan's country code, trunk prefix and national pattern, or a domestic
-- one tried as it is, without a leading 0, and without a leading 91.
WITH stripped AS (
    SELECT master_seq, status, regexp_replace(phone, '[\t\n\x{0b}\f\r\x{85}\p{Z}().-]', '', 'g') AS s
    FROM master_leads
),
normalized AS (
    SELECT master_seq,
           coalesce(nullif(lower(regexp_replace(status, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')), ''),
                    'unknown') AS status_key,
           CASE WHEN regexp_matches(s, '^(\+|00)') THEN (
                SELECT min('+' || p.country_code || t.national)
                FROM dial_plan p,
                     LATERAL (SELECT regexp_replace(s, '^(\+|00)', '') AS rest) r,
                     LATERAL (SELECT CASE WHEN p.trunk_prefix <> ''
                                           AND starts_with(substr(r.rest, length(p.country_code) + 1), p.trunk_prefix)
                                          THEN substr(r.rest, length(p.country_code) + length(p.trunk_prefix) + 1)
                                          ELSE substr(r.rest, length(p.country_code) + 1) END AS national) t
                WHERE regexp_full_match(r.rest, '[0-9]+') AND starts_with(r.rest, p.country_code)
                  AND regexp_full_match(t.national, p.national_pattern))
           ELSE (
                SELECT '+91' || c.cand
                FROM (VALUES (1, s),
                             (2, CASE WHEN starts_with(s, '0') THEN substr(s, 2) END),
                             (3, CASE WHEN starts_with(s, '91') THEN substr(s, 3) END)) c(pri, cand)
                WHERE regexp_full_match(s, '[0-9]+') AND c.cand IS NOT NULL
                  AND EXISTS (SELECT 1 FROM dial_plan p
                              WHERE p.region = 'IN' AND regexp_full_match(c.cand, p.national_pattern))
                ORDER BY c.pri LIMIT 1)
           END AS phone
    FROM stripped
)
SELECT phone, count(*) AS rows, min(master_seq) AS first_seq, list_sort(list_distinct(list(status_key))) AS statuses
FROM normalized WHERE phone IS NOT NULL
GROUP BY phone HAVING count(*) >= 2
