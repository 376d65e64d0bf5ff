-- Every row of every shard, unchanged.
SELECT * FROM vitals_events
