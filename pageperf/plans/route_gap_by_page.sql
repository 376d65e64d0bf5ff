-- Facts and mean value per metric and page on the export and report routes side by side.
WITH all_facts_lcp AS (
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
    WHERE event_name = 'LCP'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC NULLS LAST, event_date ASC NULLS LAST, page_location_clean ASC NULLS LAST, element ASC NULLS LAST, element_url ASC NULLS LAST, browser ASC NULLS LAST, device ASC NULLS LAST, source_medium ASC NULLS LAST, search_engine ASC NULLS LAST, element_render_delay ASC NULLS LAST, element_time_to_first_byte ASC NULLS LAST) AS is_last_received_value
    FROM flat
),
candidates AS (
    SELECT * FROM ranked
    WHERE TRUE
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
    SELECT event_date, event_name, metric_id, element, NULL::VARCHAR AS event_target, NULL::VARCHAR AS largest_shift_target, page_location_clean, element_url, browser, device, source_medium, search_engine, is_last_received_value::BIGINT AS is_last_received_value, round(metric_value, 0) / 1000 AS metric_value, round(element_render_delay, 0) / 1000 AS element_render_delay, round(element_time_to_first_byte, 0) / 1000 AS element_time_to_first_byte, NULL::DOUBLE AS largest_shift_time FROM kept
),
all_facts_inp AS (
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
    WHERE event_name = 'INP'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC NULLS LAST, event_date ASC NULLS LAST, page_location_clean ASC NULLS LAST, event_target ASC NULLS LAST, browser ASC NULLS LAST, device ASC NULLS LAST, source_medium ASC NULLS LAST, search_engine ASC NULLS LAST) AS is_last_received_value
    FROM flat
),
candidates AS (
    SELECT * FROM ranked
    WHERE TRUE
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
    SELECT event_date, event_name, metric_id, NULL::VARCHAR AS element, event_target, NULL::VARCHAR AS largest_shift_target, page_location_clean, NULL::VARCHAR AS element_url, browser, device, source_medium, search_engine, is_last_received_value::BIGINT AS is_last_received_value, round(metric_value, 0) / 1000 AS metric_value, NULL::DOUBLE AS element_render_delay, NULL::DOUBLE AS element_time_to_first_byte, NULL::DOUBLE AS largest_shift_time FROM kept
),
all_facts_cls AS (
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
    SELECT event_date, event_name, metric_id, NULL::VARCHAR AS element, NULL::VARCHAR AS event_target, largest_shift_target, page_location_clean, NULL::VARCHAR AS element_url, browser, device, source_medium, search_engine, NULL::BIGINT AS is_last_received_value, round(metric_value, 0) / 1000 AS metric_value, NULL::DOUBLE AS element_render_delay, NULL::DOUBLE AS element_time_to_first_byte, round(largest_shift_time, 0) / 1000 AS largest_shift_time FROM kept
),
all_facts AS (SELECT * FROM all_facts_lcp UNION ALL SELECT * FROM all_facts_inp UNION ALL SELECT * FROM all_facts_cls),
report_facts_lcp AS (
    WITH typed_raw AS (SELECT * FROM lcp_report WHERE event_name = 'LCP' AND regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL AND regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(metric_value AS DOUBLE)) AND regexp_matches(element_render_delay, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(element_render_delay AS DOUBLE)) AND regexp_matches(element_time_to_first_byte, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(element_time_to_first_byte AS DOUBLE))),
typed AS (SELECT event_name, strptime(event_date, '%Y%m%d')::DATE AS date, metric_id, device_category AS device, first_user_default_channel_group AS source_medium, browser, element, element_url, page_location_clean, CAST(metric_value AS DOUBLE) AS metric_value, CAST(element_render_delay AS DOUBLE) AS element_render_delay, CAST(element_time_to_first_byte AS DOUBLE) AS element_time_to_first_byte FROM typed_raw WHERE strptime(event_date, '%Y%m%d')::DATE >= DATE '2024-08-05'),
highest AS (
    SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC, date ASC, page_location_clean ASC, element ASC, element_url ASC, browser ASC, device ASC, source_medium ASC, element_render_delay ASC, element_time_to_first_byte ASC) AS r FROM typed) WHERE r = 1
),
ordered AS (
    SELECT date, page_location_clean, metric_value,
           row_number() OVER (PARTITION BY date, page_location_clean ORDER BY metric_value) - 1 AS i,
           count(*) OVER (PARTITION BY date, page_location_clean) AS n
    FROM highest
),
pos AS (SELECT DISTINCT date, page_location_clean, n, 0.9 * (n - 1) AS h FROM ordered),
thresholds AS (
    SELECT p.date, p.page_location_clean, p.n,
           lo.metric_value + (p.h - floor(p.h))::DOUBLE * (hi.metric_value - lo.metric_value) AS p90
    FROM pos p
    JOIN ordered lo ON lo.date = p.date AND lo.page_location_clean = p.page_location_clean AND lo.i = floor(p.h)
    JOIN ordered hi ON hi.date = p.date AND hi.page_location_clean = p.page_location_clean AND hi.i = ceil(p.h)
),
kept AS (
    SELECT h.* FROM highest h JOIN thresholds t ON h.date = t.date AND h.page_location_clean = t.page_location_clean
    WHERE h.metric_value <= t.p90
)
    SELECT event_name, date, metric_id, device, source_medium, browser, element, element_url, NULL::VARCHAR AS event_target, NULL::VARCHAR AS largest_shift_target, page_location_clean, element_render_delay, element_time_to_first_byte, NULL::DOUBLE AS largest_shift_time, metric_value FROM kept
),
report_facts_inp AS (
    WITH typed_raw AS (SELECT * FROM inp_report WHERE event_name = 'INP' AND regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL AND regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(metric_value AS DOUBLE))),
typed AS (SELECT event_name, strptime(event_date, '%Y%m%d')::DATE AS date, metric_id, device_category AS device, first_user_default_channel_group AS source_medium, browser, event_target, page_location_clean, CAST(metric_value AS DOUBLE) AS metric_value FROM typed_raw WHERE strptime(event_date, '%Y%m%d')::DATE >= DATE '2024-08-05'),
highest AS (
    SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC, date ASC, page_location_clean ASC, event_target ASC, browser ASC, device ASC, source_medium ASC) AS r FROM typed) WHERE r = 1
),
ordered AS (
    SELECT date, page_location_clean, metric_value,
           row_number() OVER (PARTITION BY date, page_location_clean ORDER BY metric_value) - 1 AS i,
           count(*) OVER (PARTITION BY date, page_location_clean) AS n
    FROM highest
),
pos AS (SELECT DISTINCT date, page_location_clean, n, 0.9 * (n - 1) AS h FROM ordered),
thresholds AS (
    SELECT p.date, p.page_location_clean, p.n,
           lo.metric_value + (p.h - floor(p.h))::DOUBLE * (hi.metric_value - lo.metric_value) AS p90
    FROM pos p
    JOIN ordered lo ON lo.date = p.date AND lo.page_location_clean = p.page_location_clean AND lo.i = floor(p.h)
    JOIN ordered hi ON hi.date = p.date AND hi.page_location_clean = p.page_location_clean AND hi.i = ceil(p.h)
),
kept AS (
    SELECT h.* FROM highest h JOIN thresholds t ON h.date = t.date AND h.page_location_clean = t.page_location_clean
    WHERE h.metric_value <= t.p90
)
    SELECT event_name, date, metric_id, device, source_medium, browser, NULL::VARCHAR AS element, NULL::VARCHAR AS element_url, event_target, NULL::VARCHAR AS largest_shift_target, page_location_clean, NULL::DOUBLE AS element_render_delay, NULL::DOUBLE AS element_time_to_first_byte, NULL::DOUBLE AS largest_shift_time, metric_value FROM kept
),
report_facts_cls AS (
    WITH typed_raw AS (SELECT * FROM cls_report WHERE event_name = 'CLS' AND regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL AND regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(metric_value AS DOUBLE)) AND regexp_matches(largest_shift_time, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(largest_shift_time AS DOUBLE))),
typed AS (SELECT event_name, strptime(event_date, '%Y%m%d')::DATE AS date, metric_id, device_category AS device, first_user_default_channel_group AS source_medium, browser, largest_shift_target, page_location_clean, CAST(metric_value AS DOUBLE) AS metric_value, CAST(largest_shift_time AS DOUBLE) AS largest_shift_time FROM typed_raw WHERE strptime(event_date, '%Y%m%d')::DATE >= DATE '2024-08-05'),
highest AS (
    SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY metric_value DESC, date ASC, page_location_clean ASC, largest_shift_target ASC, browser ASC, device ASC, source_medium ASC, largest_shift_time ASC) AS r FROM typed) WHERE r = 1
),
ordered AS (
    SELECT date, page_location_clean, metric_value,
           row_number() OVER (PARTITION BY date, page_location_clean ORDER BY metric_value) - 1 AS i,
           count(*) OVER (PARTITION BY date, page_location_clean) AS n
    FROM highest
),
pos AS (SELECT DISTINCT date, page_location_clean, n, 0.9 * (n - 1) AS h FROM ordered),
thresholds AS (
    SELECT p.date, p.page_location_clean, p.n,
           lo.metric_value + (p.h - floor(p.h))::DOUBLE * (hi.metric_value - lo.metric_value) AS p90
    FROM pos p
    JOIN ordered lo ON lo.date = p.date AND lo.page_location_clean = p.page_location_clean AND lo.i = floor(p.h)
    JOIN ordered hi ON hi.date = p.date AND hi.page_location_clean = p.page_location_clean AND hi.i = ceil(p.h)
),
kept AS (
    SELECT h.* FROM highest h JOIN thresholds t ON h.date = t.date AND h.page_location_clean = t.page_location_clean
    WHERE h.metric_value <= t.p90
)
    SELECT event_name, date, metric_id, device, source_medium, browser, NULL::VARCHAR AS element, NULL::VARCHAR AS element_url, NULL::VARCHAR AS event_target, largest_shift_target, page_location_clean, NULL::DOUBLE AS element_render_delay, NULL::DOUBLE AS element_time_to_first_byte, largest_shift_time, metric_value FROM kept
),
report_facts AS (SELECT * FROM report_facts_lcp UNION ALL SELECT * FROM report_facts_inp UNION ALL SELECT * FROM report_facts_cls),
export_side AS (SELECT event_name, page_location_clean, count(*)::BIGINT AS export_rows, CAST(sum(CAST(metric_value AS DECIMAL(38,9))) AS DOUBLE) / count(metric_value) AS export_avg FROM all_facts GROUP BY ALL),
report_side AS (SELECT event_name, page_location_clean, count(*)::BIGINT AS report_rows, CAST(sum(CAST(round(metric_value, 0) / 1000 AS DECIMAL(38,9))) AS DOUBLE) / count(round(metric_value, 0) / 1000) AS report_avg FROM report_facts GROUP BY ALL)
SELECT coalesce(e.event_name, r.event_name) AS event_name, coalesce(e.page_location_clean, r.page_location_clean) AS page_location_clean,
       coalesce(export_rows, 0)::BIGINT AS export_rows, coalesce(report_rows, 0)::BIGINT AS report_rows,
       export_avg, report_avg, report_avg - export_avg AS avg_gap
FROM export_side e FULL OUTER JOIN report_side r
  ON e.event_name = r.event_name AND e.page_location_clean IS NOT DISTINCT FROM r.page_location_clean
