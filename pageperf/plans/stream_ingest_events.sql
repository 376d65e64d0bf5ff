-- Each distinct row of the log once.
SELECT DISTINCT * FROM vitals_events
