-- Metric events per problem of the metric_value parameter, with the share of the metric's rows.
WITH x AS (
    SELECT event_name, list_filter(event_params, lambda p: p.key = 'metric_value')[1].value AS v,
           coalesce(len(list_filter(event_params, lambda p: p.key = 'metric_value')), 0) AS c
    FROM vitals_events WHERE event_name IN ('LCP', 'INP', 'CLS')
),
t AS (SELECT event_name, count(*) AS total FROM x GROUP BY event_name),
p AS (
    SELECT event_name, 'missing' AS problem, count(*) FILTER (WHERE c = 0) AS rows FROM x GROUP BY event_name
    UNION ALL SELECT event_name, 'text_only', count(*) FILTER (WHERE v.string_value IS NOT NULL AND v.int_value IS NULL AND v.double_value IS NULL) FROM x GROUP BY event_name
    UNION ALL SELECT event_name, 'both_slots', count(*) FILTER (WHERE v.int_value IS NOT NULL AND v.double_value IS NOT NULL) FROM x GROUP BY event_name
    UNION ALL SELECT event_name, 'nan', count(*) FILTER (WHERE isnan(v.double_value)) FROM x GROUP BY event_name
    UNION ALL SELECT event_name, 'repeated', count(*) FILTER (WHERE c >= 2) FROM x GROUP BY event_name
)
SELECT p.event_name, p.problem, p.rows::BIGINT AS rows, p.rows / t.total AS share FROM p JOIN t ON p.event_name = t.event_name WHERE p.rows > 0
