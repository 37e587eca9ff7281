-- Distinct plausible email addresses in each stored page's raw HTML, lowercased,
-- in order of first occurrence (DuckDB dialect), written independently of the
-- DataFrame job as a check of it.  Reads web_pages registered as a view.
WITH found AS (
    SELECT page_id, regexp_extract_all(coalesce(html, ''), '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+') AS m
    FROM web_pages
),
items AS (
    SELECT page_id, i, rtrim(lower(m[i]), '.') AS e FROM found, range(1, len(m) + 1) AS t(i)
),
plausible AS (
    SELECT page_id, e, min(i) AS first_i FROM items
    -- Placeholder, system and platform domains, and no-reply style local parts.
    WHERE split_part(e, '@', 2) NOT IN ('example.com', 'test.com', 'domain.com', 'email.com', 'sentry.io',
                                        'wixpress.com', 'w3.org', 'schema.org', 'googleapis.com', 'gstatic.com',
                                        'facebook.com', 'twitter.com', 'instagram.com', 'google.com')
      AND NOT (contains(e, 'noreply') OR contains(e, 'no-reply') OR contains(e, 'donotreply')
               OR contains(e, 'yourname') OR contains(e, 'user@'))
      AND length(e) BETWEEN 6 AND 100
    GROUP BY page_id, e
)
SELECT w.page_id, coalesce(list(p.e ORDER BY p.first_i) FILTER (WHERE p.e IS NOT NULL), []) AS emails
FROM web_pages w LEFT JOIN plausible p ON p.page_id = w.page_id
GROUP BY w.page_id
