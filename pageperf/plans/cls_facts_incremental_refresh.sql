-- After every run has been applied, the CLS facts equal a full rebuild.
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
    WHERE event_name = 'CLS'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC NULLS LAST, event_date ASC NULLS LAST, page_location_clean ASC NULLS LAST, largest_shift_target ASC NULLS LAST, browser ASC NULLS LAST, device ASC NULLS LAST, source_medium ASC NULLS LAST, search_engine ASC NULLS LAST, largest_shift_time ASC NULLS LAST) AS is_last_received_value
    FROM flat
),
candidates AS (
    SELECT * FROM ranked
    WHERE is_last_received_value = 1
      AND event_date IS NOT NULL AND page_location_clean IS NOT NULL AND metric_value IS NOT NULL
),
ordered AS (
    SELECT event_date, page_location_clean, metric_value,
           row_number() OVER (PARTITION BY event_date, page_location_clean ORDER BY metric_value) AS rn,
           count(*) OVER (PARTITION BY event_date, page_location_clean) AS n
    FROM candidates
),
thresholds AS (
    SELECT event_date, page_location_clean, metric_value AS p90 FROM ordered WHERE rn = ceil(0.9 * n)
),
kept AS (
    SELECT c.* FROM candidates c
    JOIN thresholds t ON c.event_date = t.event_date AND c.page_location_clean = t.page_location_clean
    WHERE c.metric_value <= t.p90
)
SELECT event_date, event_name, metric_id, largest_shift_target, page_location_clean, browser, device, source_medium, search_engine, round(metric_value, 0) / 1000 AS metric_value, round(largest_shift_time, 0) / 1000 AS largest_shift_time FROM kept
