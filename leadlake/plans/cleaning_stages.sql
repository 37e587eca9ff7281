-- The stages of the cleaning job (DuckDB dialect), written independently of
-- the DataFrame job as a check of it: raw union, normalized contacts,
-- reachable rows and the three keep-first passes.  Reads the three raw feeds
-- and the numbering plan, registered as views under their own names.  This is
-- only the WITH clause; each check appends its own SELECT.
--
-- Whitespace is the Unicode White_Space property: tab through carriage return,
-- U+0085 and the separator categories.
WITH raw AS (
    SELECT 'map' AS feed, 0 AS feed_rank, row_id, business_name, category, city, phone,
           CAST(NULL AS VARCHAR) AS email, website, google_maps_url, address, rating, source,
           search_keyword, scraped_at, CAST(NULL AS VARCHAR) AS search_query, CAST(NULL AS VARCHAR) AS is_linkedin
    FROM map_listings
    UNION ALL
    SELECT 'search', 1, row_id, business_name, NULL, city, phone, email, website, NULL, NULL, NULL, source,
           NULL, scraped_at, search_query, is_linkedin
    FROM search_leads
    UNION ALL
    SELECT 'directory', 2, row_id, business_name, category, city, phone, NULL, website, NULL, address, rating,
           source, search_keyword, scraped_at, NULL, NULL
    FROM directory_leads
),
stripped AS (
    SELECT *,
           regexp_replace(phone, '[\t\n\x{0b}\f\r\x{85}\p{Z}().-]', '', 'g') AS s,
           rtrim(lower(regexp_replace(email, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')), '.') AS e
    FROM raw
),
normalized AS (
    SELECT feed, feed_rank, row_id, phone AS phone_raw, email AS email_raw, business_name AS name_raw,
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
           END AS phone,
           CASE WHEN regexp_full_match(e, '[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9-.]+')
                 AND NOT (contains(e, 'example.com') OR contains(e, 'test.com') OR contains(e, 'domain.com')
                          OR contains(e, 'yourname@') OR contains(e, 'email@email') OR contains(e, 'noreply')
                          OR contains(e, 'no-reply') OR contains(e, 'donotreply') OR contains(e, 'sentry.io')
                          OR contains(e, 'wixpress.com') OR contains(e, 'w3.org') OR contains(e, 'schema.org')
                          OR contains(e, 'googleapis.com') OR contains(e, 'gstatic.com'))
                THEN e END AS email,
           CASE WHEN NOT regexp_full_match(business_name, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN business_name END AS business_name,
           CASE WHEN NOT regexp_full_match(category, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN category END AS category,
           CASE WHEN NOT regexp_full_match(city, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN city END AS city,
           CASE WHEN NOT regexp_full_match(website, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN website END AS website,
           CASE WHEN NOT regexp_full_match(google_maps_url, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN google_maps_url END AS google_maps_url,
           CASE WHEN NOT regexp_full_match(address, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN address END AS address,
           CASE WHEN NOT regexp_full_match(rating, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN rating END AS rating,
           CASE WHEN NOT regexp_full_match(source, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN source END AS source,
           CASE WHEN NOT regexp_full_match(search_keyword, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN search_keyword END AS search_keyword,
           CASE WHEN NOT regexp_full_match(scraped_at, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN scraped_at END AS scraped_at,
           CASE WHEN NOT regexp_full_match(search_query, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN search_query END AS search_query,
           CASE WHEN NOT regexp_full_match(is_linkedin, '[\t\n\x{0b}\f\r\x{85}\p{Z}]*') THEN is_linkedin END AS is_linkedin
    FROM stripped
),
reachable AS (
    SELECT * FROM normalized
    WHERE phone IS NOT NULL OR email IS NOT NULL OR website IS NOT NULL OR google_maps_url IS NOT NULL
),
after_phone AS (
    SELECT * FROM reachable
    QUALIFY phone IS NULL OR row_number() OVER (PARTITION BY phone ORDER BY feed_rank, row_id) = 1
),
after_email AS (
    SELECT * FROM after_phone
    QUALIFY email IS NULL
         OR row_number() OVER (PARTITION BY email ORDER BY phone IS NULL, feed_rank, row_id) = 1
),
after_name AS (
    SELECT * FROM after_email
    QUALIFY business_name IS NULL OR city IS NULL
         OR row_number() OVER (PARTITION BY business_name, city
                               ORDER BY email IS NULL, phone IS NULL, feed_rank, row_id) = 1
)
