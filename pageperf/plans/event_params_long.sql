-- One row per parameter entry with its zero-based position and event context.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, table_suffix, (u.i - 1)::BIGINT AS position,
       u.e.key AS key, u.e.value.string_value AS string_value, u.e.value.int_value AS int_value, u.e.value.double_value AS double_value
FROM vitals_events, (SELECT unnest(event_params) AS e, unnest(range(1, len(event_params) + 1)) AS i) u
