-- Every flat-report date that is not a calendar date and measure that is not a finite decimal number.
SELECT 'lcp' AS report_name, 'event_date' AS column_name, event_date AS bad_value, metric_id FROM lcp_report WHERE event_date IS NOT NULL AND NOT (regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL)
UNION ALL
SELECT 'lcp', 'metric_value', metric_value, metric_id FROM lcp_report WHERE metric_value IS NOT NULL AND NOT (regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(metric_value AS DOUBLE)), false))
UNION ALL
SELECT 'lcp', 'element_render_delay', element_render_delay, metric_id FROM lcp_report WHERE element_render_delay IS NOT NULL AND NOT (regexp_matches(element_render_delay, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(element_render_delay AS DOUBLE)), false))
UNION ALL
SELECT 'lcp', 'element_time_to_first_byte', element_time_to_first_byte, metric_id FROM lcp_report WHERE element_time_to_first_byte IS NOT NULL AND NOT (regexp_matches(element_time_to_first_byte, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(element_time_to_first_byte AS DOUBLE)), false))
UNION ALL
SELECT 'inp' AS report_name, 'event_date' AS column_name, event_date AS bad_value, metric_id FROM inp_report WHERE event_date IS NOT NULL AND NOT (regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL)
UNION ALL
SELECT 'inp', 'metric_value', metric_value, metric_id FROM inp_report WHERE metric_value IS NOT NULL AND NOT (regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(metric_value AS DOUBLE)), false))
UNION ALL
SELECT 'cls' AS report_name, 'event_date' AS column_name, event_date AS bad_value, metric_id FROM cls_report WHERE event_date IS NOT NULL AND NOT (regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL)
UNION ALL
SELECT 'cls', 'metric_value', metric_value, metric_id FROM cls_report WHERE metric_value IS NOT NULL AND NOT (regexp_matches(metric_value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(metric_value AS DOUBLE)), false))
UNION ALL
SELECT 'cls', 'largest_shift_time', largest_shift_time, metric_id FROM cls_report WHERE largest_shift_time IS NOT NULL AND NOT (regexp_matches(largest_shift_time, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(largest_shift_time AS DOUBLE)), false))
