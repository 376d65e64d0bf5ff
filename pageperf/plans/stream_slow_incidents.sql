-- Runs of hours with at least 10 distinct reports of a metric, over a quarter of them POOR.
WITH flat AS (
    SELECT
        strptime(event_date, '%Y%m%d')::DATE AS event_date,
        event_timestamp,
        event_name,
        list_filter(event_params, lambda p: p.key = 'metric_id')[1].value.string_value AS metric_id,
        (CASE WHEN isnan(coalesce(list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.int_value::DOUBLE)) THEN NULL ELSE coalesce(list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'metric_value')[1].value.int_value::DOUBLE) END) AS metric_value,
        (CASE WHEN isnan(coalesce(list_filter(event_params, lambda p: p.key = 'metric_delta')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'metric_delta')[1].value.int_value::DOUBLE)) THEN NULL ELSE coalesce(list_filter(event_params, lambda p: p.key = 'metric_delta')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'metric_delta')[1].value.int_value::DOUBLE) END) AS metric_delta,
        list_filter(event_params, lambda p: p.key = 'page_location_clean')[1].value.string_value AS page_location_clean,
        list_filter(event_params, lambda p: p.key = 'element')[1].value.string_value AS element,
        list_filter(event_params, lambda p: p.key = 'element_url')[1].value.string_value AS element_url,
        (CASE WHEN isnan(coalesce(list_filter(event_params, lambda p: p.key = 'element_render_delay')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'element_render_delay')[1].value.int_value::DOUBLE)) THEN NULL ELSE coalesce(list_filter(event_params, lambda p: p.key = 'element_render_delay')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'element_render_delay')[1].value.int_value::DOUBLE) END) AS element_render_delay,
        (CASE WHEN isnan(coalesce(list_filter(event_params, lambda p: p.key = 'element_time_to_first_byte')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'element_time_to_first_byte')[1].value.int_value::DOUBLE)) THEN NULL ELSE coalesce(list_filter(event_params, lambda p: p.key = 'element_time_to_first_byte')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'element_time_to_first_byte')[1].value.int_value::DOUBLE) END) AS element_time_to_first_byte,
        list_filter(event_params, lambda p: p.key = 'event_target')[1].value.string_value AS event_target,
        list_filter(event_params, lambda p: p.key = 'largest_shift_target')[1].value.string_value AS largest_shift_target,
        (CASE WHEN isnan(coalesce(list_filter(event_params, lambda p: p.key = 'largest_shift_time')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'largest_shift_time')[1].value.int_value::DOUBLE)) THEN NULL ELSE coalesce(list_filter(event_params, lambda p: p.key = 'largest_shift_time')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'largest_shift_time')[1].value.int_value::DOUBLE) END) AS largest_shift_time,
        device.web_info.browser AS browser,
        device.category AS device,
        traffic_source.medium AS source_medium,
        traffic_source.source AS search_engine,
        user_pseudo_id,
        table_suffix
    FROM vitals_events
    WHERE event_name IN ('LCP', 'INP', 'CLS')
),
reports AS (
    SELECT DISTINCT event_name, metric_id, event_timestamp, metric_value FROM flat WHERE metric_id IS NOT NULL AND metric_value IS NOT NULL
),
slow AS (
    SELECT event_name, date_trunc('hour', event_timestamp) AS hour, count(*) AS n, max(metric_value / 1000) AS worst,
           count(*) FILTER (WHERE metric_value / 1000 > poor_above) AS poor
    FROM reports JOIN rating_bounds ON event_name = metric
    GROUP BY ALL HAVING n >= 10 AND poor > n / 4
),
-- A slow hour starts an incident unless the hour before is slow, too.
starts AS (
    SELECT a.event_name, a.hour FROM slow a ANTI JOIN slow b ON a.event_name = b.event_name AND a.hour = b.hour + INTERVAL 1 HOUR
)
SELECT event_name, start AS incident_start, max(hour) + INTERVAL 1 HOUR AS incident_end,
       sum(n)::BIGINT AS reports, sum(poor)::BIGINT AS poor_reports, max(worst) AS worst_value
FROM (SELECT slow.*, (SELECT max(s.hour) FROM starts s WHERE s.event_name = slow.event_name AND s.hour <= slow.hour) AS start FROM slow)
GROUP BY event_name, start
