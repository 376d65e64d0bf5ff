-- How many ids got each number of reports, per metric, over distinct resolved rows.
WITH resolved AS (
    SELECT * FROM vitals_events
    WHERE NOT (table_suffix LIKE 'intraday\_%' ESCAPE '\'
               AND substr(table_suffix, 10) IN (SELECT table_suffix FROM vitals_events WHERE regexp_matches(table_suffix, '^[0-9]{8}$')))
),
d AS (SELECT DISTINCT * FROM resolved),
flat AS (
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
    FROM d
    WHERE event_name IN ('LCP', 'INP', 'CLS')
),
per_id AS (SELECT event_name, metric_id, count(*) AS reports FROM flat WHERE metric_id IS NOT NULL GROUP BY ALL)
SELECT event_name, reports::BIGINT AS reports, count(*)::BIGINT AS ids, (count(*) * reports)::BIGINT AS rows FROM per_id GROUP BY event_name, reports
