-- Per report: expected and delivered lines, repeated fetches, short lines, empty responses.
WITH per_page AS (
    SELECT report_name, page_offset, fetched_at, response_id, rowCount, coalesce(len(rows), 0) AS lines,
           coalesce(len(list_filter(rows, lambda r: r.dimensionValues IS NULL OR r.metricValues IS NULL
                OR len(r.dimensionValues) != len(dimensionHeaders) OR len(r.metricValues) != len(metricHeaders))), 0) AS short
    FROM report_responses
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_name, page_offset ORDER BY fetched_at DESC, response_id DESC) AS r FROM per_page WHERE lines > 0) WHERE r = 1
),
delivered AS (SELECT report_name, sum(lines)::BIGINT AS delivered_rows FROM latest GROUP BY report_name)
SELECT p.report_name, max(rowCount)::BIGINT AS expected_rows, coalesce(any_value(d.delivered_rows), 0) AS delivered_rows,
       (count(*) FILTER (WHERE lines > 0) - count(DISTINCT page_offset) FILTER (WHERE lines > 0))::BIGINT AS repeated_fetches,
       sum(short)::BIGINT AS short_lines, count(*) FILTER (WHERE lines = 0)::BIGINT AS empty_responses,
       coalesce(any_value(d.delivered_rows), 0) = max(rowCount) AS complete
FROM per_page p LEFT JOIN delivered d ON p.report_name = d.report_name
GROUP BY p.report_name
