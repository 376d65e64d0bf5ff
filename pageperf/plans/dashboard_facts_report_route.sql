-- Report-route facts in dashboard shape, values divided by 1000 and rounded to 3 decimals.
WITH report_facts_lcp AS (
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
dash AS (
    SELECT date AS event_date, event_name, metric_id, 1::BIGINT AS rank,
           CASE event_name WHEN 'LCP' THEN element WHEN 'INP' THEN event_target ELSE largest_shift_target END AS element,
           page_location_clean, browser, device, source_medium, NULL::VARCHAR AS search_engine,
           round(metric_value, 0) / 1000 AS metric_value
    FROM report_facts
)
SELECT * FROM dash
