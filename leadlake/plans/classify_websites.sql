-- Website classification of every master lead (DuckDB dialect), written
-- independently of the DataFrame job as a check of it.  A stored value is a
-- real website unless, trimmed of Unicode whitespace, it is blank, a
-- "no value" token, shorter than five characters, or contains a social,
-- chat, short-link, map, aggregator or app-store host.
WITH trimmed AS (
    SELECT master_seq, website,
           regexp_replace(website, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g') AS w
    FROM master_leads
),
classified AS (
    SELECT *,
           coalesce(w NOT IN ('', 'None', 'none', 'N/A') AND length(w) >= 5
                    AND NOT regexp_matches(lower(w), 'instagram\.com|facebook\.com|fb\.com|wa\.me|api\.whatsapp\.com|whatsapp\.com|youtube\.com|youtu\.be|twitter\.com|x\.com|linkedin\.com|tiktok\.com|linktr\.ee|linktree\.com|bit\.ly|g\.page|maps\.google\.com|goo\.gl|maps\.app\.goo\.gl|zomato\.com|swiggy\.com|justdial\.com|play\.google\.com|apps\.apple\.com'),
                    false) AS real
    FROM trimmed
)
SELECT master_seq, CASE WHEN real THEN 'YES' ELSE 'NO' END, CASE WHEN real THEN website ELSE '' END
FROM classified
