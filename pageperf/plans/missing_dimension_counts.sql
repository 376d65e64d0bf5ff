-- Metric events per day and metric, and how many lack id, value, page, device or browser.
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
)
SELECT event_date, event_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE metric_id IS NULL)::BIGINT AS null_metric_id, count(*) FILTER (WHERE metric_value IS NULL)::BIGINT AS null_metric_value,
       count(*) FILTER (WHERE page_location_clean IS NULL)::BIGINT AS null_page, count(*) FILTER (WHERE device IS NULL)::BIGINT AS null_device,
       count(*) FILTER (WHERE browser IS NULL)::BIGINT AS null_browser
FROM flat GROUP BY event_date, event_name
