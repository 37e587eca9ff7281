-- Provenance of each place, cards and search-result page (DuckDB dialect),
-- written independently of the DataFrame job as a check of it.  Reads
-- web_pages registered as a view.  The capture time becomes ISO text, with
-- the fraction of a second only when it is not zero.
SELECT page_id, city,
       CASE WHEN kind = 'place' THEN 'google_maps' WHEN kind = 'cards' THEN 'justdial'
            WHEN query_family = 'business' THEN 'google_search' WHEN query_family = 'smm' THEN 'google_search_smm'
       END AS source,
       CASE WHEN kind <> 'serp' THEN keyword END AS search_keyword,
       CASE WHEN kind = 'serp' THEN substr(query, 1, 100) END AS search_query,
       CASE WHEN epoch_us(captured_at) % 1000000 = 0 THEN strftime(captured_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(captured_at, '%Y-%m-%dT%H:%M:%S.%f') END AS scraped_at
FROM web_pages
WHERE kind IN ('place', 'cards', 'serp')
