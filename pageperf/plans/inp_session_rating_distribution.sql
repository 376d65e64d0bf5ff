-- Per day of a session's first report and device: INP activity sessions (per browser and device, split by gaps over 30 minutes) by the rating of their highest report, and their share of the day's sessions.
WITH resolved AS (
    SELECT * FROM vitals_events
    WHERE NOT (table_suffix LIKE 'intraday\_%' ESCAPE '\'
               AND substr(table_suffix, 10) IN (SELECT table_suffix FROM vitals_events WHERE regexp_matches(table_suffix, '^[0-9]{8}$')))
),
d AS (SELECT DISTINCT * FROM resolved WHERE event_name = 'INP'),
flat AS (
    SELECT
        strptime(event_date, '%Y%m%d')::DATE AS event_date,
        event_timestamp,
        user_pseudo_id,
        device.category AS device,
        list_filter(event_params, lambda p: p.key = 'metric_id')[1].value.string_value AS metric_id,
        (CASE WHEN isnan(coalesce(list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.int_value::DOUBLE)) THEN NULL ELSE coalesce(list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.int_value::DOUBLE) END) AS metric_value
    FROM d
),
v AS (SELECT * FROM flat WHERE metric_id IS NOT NULL AND metric_value IS NOT NULL AND user_pseudo_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM v WINDOW w AS (PARTITION BY user_pseudo_id, device ORDER BY event_timestamp)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_pseudo_id, device ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS session FROM g),
sessions AS (
    SELECT user_pseudo_id, device, session, min(event_date) AS event_date, max(metric_value) / 1000 AS worst_inp
    FROM s GROUP BY user_pseudo_id, device, session
),
rated AS (
    SELECT event_date, device,
           CASE WHEN worst_inp <= b.good_max THEN 'GOOD' WHEN worst_inp <= b.poor_above THEN 'NEEDS IMPROVEMENT' WHEN worst_inp > b.poor_above THEN 'POOR' END AS rating
    FROM sessions LEFT JOIN rating_bounds b ON b.metric = 'INP'
),
counts AS (SELECT event_date, device, rating, count(*)::BIGINT AS sessions FROM rated GROUP BY event_date, device, rating)
SELECT event_date, device, rating, sessions, sessions / sum(sessions) OVER (PARTITION BY event_date, device) AS share FROM counts
