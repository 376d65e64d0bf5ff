"""End-to-end jobs, from input DataFrames to result DataFrames.

* ``flatten``      -- metric events to typed flat rows, with quarantine.
* ``export``       -- export-route fact tables from the nested log.
* ``report``       -- report-route fact tables from flat reports and saved responses.
* ``dashboard``    -- the dashboard fact table and the tables behind its widgets.
* ``measurements`` -- final measurements and 75th-percentile field assessments.
* ``quality``      -- data-quality checks and diagnostics.
* ``refresh``      -- full, per-day and incremental table refresh.
"""
