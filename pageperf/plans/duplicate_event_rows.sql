-- Rows, distinct rows and repeats per stored day and shard.
WITH d AS (SELECT event_date, table_suffix, count(*) AS c FROM (SELECT DISTINCT * FROM vitals_events) GROUP BY ALL),
r AS (SELECT event_date, table_suffix, count(*) AS rows FROM vitals_events GROUP BY ALL)
SELECT r.event_date, r.table_suffix, r.rows::BIGINT AS rows, d.c::BIGINT AS distinct_rows, (r.rows - d.c)::BIGINT AS repeated_rows
FROM r JOIN d ON r.event_date = d.event_date AND r.table_suffix = d.table_suffix
