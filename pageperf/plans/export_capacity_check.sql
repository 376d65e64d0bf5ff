-- Events and metric events per day after shard resolution, against the one-million export limit.
WITH resolved AS (
    SELECT * FROM vitals_events
    WHERE NOT (table_suffix LIKE 'intraday\_%' ESCAPE '\'
               AND substr(table_suffix, 10) IN (SELECT table_suffix FROM vitals_events WHERE regexp_matches(table_suffix, '^[0-9]{8}$')))
),
d AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, count(*)::BIGINT AS all_events,
             count(*) FILTER (WHERE event_name IN ('LCP', 'INP', 'CLS'))::BIGINT AS metric_events FROM resolved GROUP BY 1)
SELECT event_date, all_events, metric_events, all_events > 1000000 AS over_limit,
       CASE WHEN metric_events > 1000000 THEN 'report' ELSE 'export' END AS route FROM d
