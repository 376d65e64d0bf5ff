"""Spark-native analytics for browser page-performance measurements.

The package turns nested analytics event logs and flat analytics reports into
fact tables of three field metrics -- LCP (largest contentful paint), INP
(interaction to next paint) and CLS (cumulative layout shift) -- and into the
summary tables behind a performance dashboard.  Every job is a function from
DataFrames to a DataFrame, expressed with built-in Spark operators so that
Catalyst plans it and it scales with the cluster.

Sub-packages:

* ``sources``   -- typed readers for the event log, flat reports and saved
  report-API responses.
* ``sinks``     -- table writes: create-if-missing, full replace, per-day
  replace, stage profiles.
* ``functions`` -- column expressions: parameter lookup, parsing, scaling,
  ratings, exact means.
* ``operators`` -- DataFrame operators: ranking reports, exact and approximate
  group percentiles, the percentile trim.
* ``plans``     -- end-to-end jobs: export route, report route, dashboard
  tables, field assessments and data-quality checks.
* ``streaming`` -- Structured Streaming jobs over the arriving event log.
"""

from pageperf.specs import CLS, INP, LCP, METRICS, MetricSpec, spec_for

__all__ = ["CLS", "INP", "LCP", "METRICS", "MetricSpec", "spec_for"]
