-- All rows except intraday copies of days that have a daily shard.
SELECT * FROM vitals_events
WHERE NOT (table_suffix LIKE 'intraday\_%' ESCAPE '\'
           AND substr(table_suffix, 10) IN (SELECT table_suffix FROM vitals_events WHERE regexp_matches(table_suffix, '^[0-9]{8}$')))
