-- Per event name and key: events, entries, repeats within a bag, and slot usage.
WITH e AS (
    SELECT event_name, u.i, u.e AS entry, event_params
    FROM vitals_events, (SELECT unnest(event_params) AS e, unnest(range(1, len(event_params) + 1)) AS i) u
),
x AS (
    SELECT event_name, entry.key AS key,
           len(list_filter(event_params[1:i - 1], lambda p: p.key IS NOT DISTINCT FROM entry.key)) = 0 AS first,
           len(list_filter(event_params, lambda p: p.key IS NOT DISTINCT FROM entry.key)) AS occ,
           entry.value.string_value IS NOT NULL AS s, entry.value.int_value IS NOT NULL AS iv, entry.value.double_value IS NOT NULL AS d
    FROM e
)
SELECT event_name, key, count(*) FILTER (WHERE first)::BIGINT AS events, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE first AND occ >= 2)::BIGINT AS repeated_in_bag,
       count(*) FILTER (WHERE s)::BIGINT AS string_slot, count(*) FILTER (WHERE iv)::BIGINT AS int_slot,
       count(*) FILTER (WHERE d)::BIGINT AS double_slot, count(*) FILTER (WHERE iv AND d)::BIGINT AS both_numeric
FROM x GROUP BY event_name, key
