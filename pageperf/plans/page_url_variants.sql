-- Per clean path: rows, distinct raw URLs, URLs with a query, and paths differing only by case or trailing slash.
WITH x AS (SELECT list_filter(event_params, lambda p: p.key = 'page_location_clean')[1].value.string_value AS page_location_clean, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM vitals_events),
p AS (SELECT page_location_clean, count(*)::BIGINT AS rows, count(DISTINCT page_location)::BIGINT AS raw_urls,
             count(*) FILTER (WHERE strpos(page_location, '?') > 0)::BIGINT AS with_query,
             lower(CASE WHEN page_location_clean != '/' AND suffix(page_location_clean, '/') THEN substr(page_location_clean, 1, length(page_location_clean) - 1) ELSE page_location_clean END) AS variant_group
      FROM x WHERE page_location_clean IS NOT NULL GROUP BY page_location_clean)
SELECT *, count(*) OVER (PARTITION BY variant_group)::BIGINT AS variants FROM p
