-- INP facts from the flat report: parsed lines from 2024-08-05, highest line per id, linear daily page p90 trim, unscaled.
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
SELECT event_name, date, metric_id, device, source_medium, browser, event_target, page_location_clean, metric_value FROM kept
