-- Rows and largest delay in whole seconds per stored day and delay bucket.
WITH x AS (SELECT event_date, epoch_us(server_received_at) - epoch_us(event_timestamp) AS d FROM vitals_events)
SELECT event_date,
       CASE WHEN d < 60000000 THEN 'under_1m' WHEN d < 3600000000 THEN '1m_1h' WHEN d < 86400000000 THEN '1h_1d'
            WHEN d < 259200000000 THEN '1d_3d' ELSE 'over_3d' END AS bucket,
       count(*)::BIGINT AS rows, floor(max(d) / 1000000)::BIGINT AS max_delay_s
FROM x GROUP BY ALL
