-- Distinct Indian mobile numbers in each stored page's raw HTML, separators
-- removed, in order of first occurrence (DuckDB dialect), written
-- independently of the DataFrame job as a check of it.  Reads web_pages
-- registered as a view.  Whitespace is the Unicode White_Space property.
WITH found AS (
    SELECT page_id,
           regexp_extract_all(coalesce(html, ''),
                              '(?:\+91[-\t\n\x{0b}\f\r\x{85}\p{Z}]?)?(?:0)?[6-9][0-9]{4}[-\t\n\x{0b}\f\r\x{85}\p{Z}]?[0-9]{5}') AS m
    FROM web_pages
),
items AS (
    SELECT page_id, i, regexp_replace(m[i], '[\t\n\x{0b}\f\r\x{85}\p{Z}()-]', '', 'g') AS p
    FROM found, range(1, len(m) + 1) AS t(i)
),
kept AS (
    SELECT page_id, p, min(i) AS first_i FROM items WHERE length(p) >= 10 GROUP BY page_id, p
)
SELECT w.page_id, coalesce(list(k.p ORDER BY k.first_i) FILTER (WHERE k.p IS NOT NULL), []) AS phones
FROM web_pages w LEFT JOIN kept k ON k.page_id = w.page_id
GROUP BY w.page_id
