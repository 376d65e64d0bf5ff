"""Structured Streaming jobs over the arriving event log.

* ``ingest``   -- raw table, exact repeats stored once.
* ``counts``   -- running per-day report and measurement counts.
* ``highest``  -- each measurement's highest report.
* ``hourly``   -- hourly per-page counts and means with a lateness watermark.
* ``sessions`` -- per-browser INP activity sessions.
"""
