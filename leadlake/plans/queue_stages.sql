-- The stages of the outreach queue (DuckDB dialect), written independently of
-- the DataFrame jobs as a check of them: eligible leads, dial keys, the first
-- lead per dial key, website classification and the queue fields.  Reads the
-- master table registered as a view under its own name.  This is only the
-- WITH clause; each check appends its own SELECT.
--
-- Whitespace is the Unicode White_Space property: tab through carriage return,
-- U+0085 and the separator categories.
WITH eligible AS (
    SELECT * FROM master_leads
    WHERE status = 'New'
      AND length(regexp_replace(phone, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')) >= 8
),
digits AS (
    SELECT *, regexp_replace(phone, '[^0-9+]', '', 'g') AS p FROM eligible
),
keyed AS (
    SELECT *, CASE WHEN starts_with(p, '+91') THEN substr(p, 2)
                   WHEN starts_with(p, '0') THEN '91' || substr(p, 2)
                   WHEN NOT starts_with(p, '91') AND length(p) = 10 THEN '91' || p
                   ELSE p END AS clean_phone
    FROM digits
),
dialable AS (
    SELECT * FROM keyed WHERE length(clean_phone) >= 12
),
first_per_key AS (
    SELECT * FROM dialable QUALIFY row_number() OVER (PARTITION BY clean_phone ORDER BY master_seq) = 1
),
trimmed AS (
    SELECT *, regexp_replace(website, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g') AS w
    FROM first_per_key
),
classified AS (
    SELECT *,
           -- Social, chat, short-link, map, aggregator and app-store hosts, matched as substrings.
           coalesce(w NOT IN ('', 'None', 'none', 'N/A') AND length(w) >= 5
                    AND NOT regexp_matches(lower(w), 'instagram\.com|facebook\.com|fb\.com|wa\.me|api\.whatsapp\.com|whatsapp\.com|youtube\.com|youtu\.be|twitter\.com|x\.com|linkedin\.com|tiktok\.com|linktr\.ee|linktree\.com|bit\.ly|g\.page|maps\.google\.com|goo\.gl|maps\.app\.goo\.gl|zomato\.com|swiggy\.com|justdial\.com|play\.google\.com|apps\.apple\.com'),
                    false) AS real
    FROM trimmed
),
queue AS (
    SELECT master_seq,
           CASE WHEN business_name IS NULL
                  OR regexp_full_match(business_name, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN 'Business'
                ELSE business_name END AS business_name,
           coalesce(category, '') AS category, coalesce(city, '') AS city, coalesce(phone, '') AS phone,
           coalesce(email, '') AS email, CASE WHEN real THEN website ELSE '' END AS website,
           CASE WHEN real THEN 'YES' ELSE 'NO' END AS has_website,
           coalesce(google_maps_url, '') AS google_maps_url, coalesce(rating, '') AS rating, clean_phone
    FROM classified
)
