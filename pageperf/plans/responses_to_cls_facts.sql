-- CLS report-route facts computed from the latest fetch with lines of each saved response page.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_name, page_offset ORDER BY fetched_at DESC, response_id DESC) AS r FROM report_responses WHERE len(rows) > 0) WHERE r = 1
),
lines AS (
    SELECT report_name, page_offset, dimensionHeaders, metricHeaders, unnest(rows) AS line FROM latest WHERE report_name = 'cls'
),
cls_lines AS (
    SELECT l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'eventName')].value AS event_name, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'date')].value AS event_date, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'customEvent:metric_id')].value AS metric_id, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'deviceCategory')].value AS device_category, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'firstUserDefaultChannelGroup')].value AS first_user_default_channel_group, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'browser')].value AS browser, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'customEvent:largest_shift_target')].value AS largest_shift_target, l.line.dimensionValues[list_position([x.name FOR x IN l.dimensionHeaders], 'customEvent:page_location_clean')].value AS page_location_clean, l.line.metricValues[list_position([x.name FOR x IN l.metricHeaders], 'customEvent:metric_value')].value AS metric_value, l.line.metricValues[list_position([x.name FOR x IN l.metricHeaders], 'customEvent:largest_shift_time')].value AS largest_shift_time FROM lines l
    WHERE len(l.line.dimensionValues) = len(l.dimensionHeaders) AND len(l.line.metricValues) = len(l.metricHeaders)
),
typed_raw AS (SELECT * FROM cls_lines WHERE event_name = 'CLS' AND regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL AND regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(metric_value AS DOUBLE)) AND regexp_matches(largest_shift_time, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(largest_shift_time AS DOUBLE))),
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
SELECT event_name, date, metric_id, device, source_medium, browser, largest_shift_target, page_location_clean, largest_shift_time, metric_value FROM kept
