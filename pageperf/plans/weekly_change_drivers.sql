-- The change of each metric's weekly mean, split by segment into changed values and a changed mix.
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
fm_lcp AS (
    SELECT event_name, metric_id, event_date, page_location_clean, element AS element, browser, device, source_medium, search_engine,
           metric_value / 1000 AS value, element_render_delay / 1000 AS render_delay, element_time_to_first_byte / 1000 AS ttfb, NULL::DOUBLE AS shift_time, reports
    FROM (SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC, event_date ASC NULLS LAST, page_location_clean ASC NULLS LAST, element ASC NULLS LAST, element_url ASC NULLS LAST, browser ASC NULLS LAST, device ASC NULLS LAST, source_medium ASC NULLS LAST, search_engine ASC NULLS LAST, element_render_delay ASC NULLS LAST, element_time_to_first_byte ASC NULLS LAST) AS r,
                 count(*) OVER (PARTITION BY metric_id) AS reports
          FROM flat WHERE event_name = 'LCP' AND metric_id IS NOT NULL AND metric_value IS NOT NULL)
    WHERE r = 1
),
fm_inp AS (
    SELECT event_name, metric_id, event_date, page_location_clean, event_target AS element, browser, device, source_medium, search_engine,
           metric_value / 1000 AS value, NULL::DOUBLE AS render_delay, NULL::DOUBLE AS ttfb, NULL::DOUBLE AS shift_time, reports
    FROM (SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC, event_date ASC NULLS LAST, page_location_clean ASC NULLS LAST, event_target ASC NULLS LAST, browser ASC NULLS LAST, device ASC NULLS LAST, source_medium ASC NULLS LAST, search_engine ASC NULLS LAST) AS r,
                 count(*) OVER (PARTITION BY metric_id) AS reports
          FROM flat WHERE event_name = 'INP' AND metric_id IS NOT NULL AND metric_value IS NOT NULL)
    WHERE r = 1
),
fm_cls AS (
    SELECT event_name, metric_id, event_date, page_location_clean, largest_shift_target AS element, browser, device, source_medium, search_engine,
           metric_value / 1000 AS value, NULL::DOUBLE AS render_delay, NULL::DOUBLE AS ttfb, largest_shift_time / 1000 AS shift_time, reports
    FROM (SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC, event_date ASC NULLS LAST, page_location_clean ASC NULLS LAST, largest_shift_target ASC NULLS LAST, browser ASC NULLS LAST, device ASC NULLS LAST, source_medium ASC NULLS LAST, search_engine ASC NULLS LAST, largest_shift_time ASC NULLS LAST) AS r,
                 count(*) OVER (PARTITION BY metric_id) AS reports
          FROM flat WHERE event_name = 'CLS' AND metric_id IS NOT NULL AND metric_value IS NOT NULL)
    WHERE r = 1
),
fm AS (SELECT * FROM fm_lcp UNION ALL SELECT * FROM fm_inp UNION ALL SELECT * FROM fm_cls),
long AS (
    SELECT date_trunc('week', event_date)::DATE AS week, event_name, value, unnest(['device', 'browser', 'source_medium', 'page_location_clean']) AS dimension,
           unnest([device, browser, source_medium, page_location_clean]) AS segment
    FROM fm
),
site AS (SELECT date_trunc('week', event_date)::DATE AS week, event_name, count(*) AS n, avg(value) AS m FROM fm GROUP BY ALL),
weeks AS (
    SELECT a.week, a.event_name, a.n AS all1, b.n AS all0, b.m AS mean0 FROM site a JOIN site b ON a.event_name = b.event_name AND b.week = a.week - 7
),
segments AS (SELECT week, event_name, dimension, segment, count(*) AS n, avg(value) AS m FROM long GROUP BY ALL),
wanted AS (
    SELECT DISTINCT weeks.*, dimension, segment FROM weeks JOIN segments s ON s.event_name = weeks.event_name AND s.week IN (weeks.week, weeks.week - 7)
),
sides AS (
    SELECT w.*, coalesce(a.n, 0) AS n1, coalesce(b.n, 0) AS n0, coalesce(a.m, b.m) AS m1, coalesce(b.m, a.m) AS m0
    FROM wanted w
    LEFT JOIN segments a ON a.week = w.week AND a.event_name = w.event_name AND a.dimension = w.dimension AND a.segment IS NOT DISTINCT FROM w.segment
    LEFT JOIN segments b ON b.week = w.week - 7 AND b.event_name = w.event_name AND b.dimension = w.dimension AND b.segment IS NOT DISTINCT FROM w.segment
)
SELECT week AS week_start, event_name, dimension, segment, n1::BIGINT AS measurements, n0::BIGINT AS prev_measurements,
       (m1 - m0) * (n1 / all1 + n0 / all0) / 2 AS value_effect, (n1 / all1 - n0 / all0) * ((m1 + m0) / 2 - mean0) AS mix_effect
FROM sides
