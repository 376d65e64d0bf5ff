-- Each stored event name, its rows, the metric it matches ignoring case and surrounding space, and whether exactly.
WITH n AS (SELECT event_name, count(*)::BIGINT AS rows FROM vitals_events GROUP BY event_name),
m AS (SELECT *, upper(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS f FROM n)
SELECT event_name, rows, CASE WHEN f IN ('LCP', 'INP', 'CLS') THEN f END AS metric,
       CASE WHEN f IN ('LCP', 'INP', 'CLS') THEN event_name = f END AS exact
FROM m
