"""Turning saved report-API response pages into flat report lines.

A report request returns pages of up to a few hundred lines.  Each page
holds two header lists (dimensions, then measures) and lines of positional
values.  Flattening pairs each header with the value at its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageperf.specs import MetricSpec

# Report-API header names of the dimensions that are not custom parameters,
# and the flat-report column each one becomes.
SERVICE_HEADERS = {
    "eventName": "event_name",
    "date": "event_date",
    "deviceCategory": "device_category",
    "firstUserDefaultChannelGroup": "first_user_default_channel_group",
    "browser": "browser",
}
CUSTOM_PREFIX = "customEvent:"


def header_for(column: str) -> str:
    """The report-API header that carries a flat-report column."""
    for header, name in SERVICE_HEADERS.items():
        if name == column:
            return header
    return CUSTOM_PREFIX + column


def column_for(header: str) -> str:
    """The flat-report column a report-API header becomes."""
    if header in SERVICE_HEADERS:
        return SERVICE_HEADERS[header]
    return header[len(CUSTOM_PREFIX):] if header.startswith(CUSTOM_PREFIX) else header


def latest_fetches(responses: DataFrame) -> DataFrame:
    """One saved page per (report, page offset): its latest fetch that has lines.

    A later fetch that came back empty replaces nothing.  A top-1 window lets each map task drop superseded fetches, payload
    included, before the shuffle.
    """
    w = Window.partitionBy("report_name", "page_offset").orderBy(
        F.desc_nulls_last("fetched_at"), F.desc_nulls_last("response_id")
    )
    return responses.where(F.size("rows") > 0).withColumn("_fetch", F.row_number().over(w)).where(F.col("_fetch") <= 1).drop("_fetch")


def concat_fields(a, b, field: str):
    """One field from each of two record lists, concatenated."""
    return F.concat(a.getField(field), b.getField(field))


def report_flatten(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten saved pages into report lines.

    Returns ``(lines, quarantine)``.  ``lines`` has ``report_name``,
    ``line_number`` (page offset plus position on the page) and ``fields``, a
    map from header name to the text value.  A line whose value count differs
    from its header count goes to ``quarantine`` with the reason.  Pages with
    an empty or NULL line list contribute nothing.
    """
    pages = latest_fetches(responses)
    exploded = pages.select(
        "report_name", "page_offset", "dimensionHeaders", "metricHeaders",
        F.posexplode("rows").alias("_pos", "_line"),
    )
    line = F.col("_line")
    dims_ok = F.size(line.getField("dimensionValues")) == F.size("dimensionHeaders")
    mets_ok = F.size(line.getField("metricValues")) == F.size("metricHeaders")
    checked = exploded.select(
        "report_name",
        (F.col("page_offset") + F.col("_pos")).cast("bigint").alias("line_number"),
        "dimensionHeaders", "metricHeaders", "_line",
        F.coalesce(dims_ok, F.lit(False)).alias("_dims_ok"),
        F.coalesce(mets_ok, F.lit(False)).alias("_mets_ok"),
    )
    ok = F.col("_dims_ok") & F.col("_mets_ok")
    good = checked.where(ok)
    # The map is built under the same check the filter applies: the optimizer
    # may merge later filters that read the map with this one, and conjuncts
    # are not evaluated in a fixed order.
    fields = F.when(ok, F.map_from_arrays(
        concat_fields(F.col("dimensionHeaders"), F.col("metricHeaders"), "name"),
        F.concat(line.getField("dimensionValues").getField("value"), line.getField("metricValues").getField("value")),
    ))
    lines = good.select("report_name", "line_number", fields.alias("fields"))
    reason = F.when(~F.col("_dims_ok"), F.lit("dimension value count differs from header count")).otherwise(
        F.lit("measure value count differs from header count")
    )
    quarantine = checked.where(~(F.col("_dims_ok") & F.col("_mets_ok"))).select(
        "report_name", "line_number", reason.alias("reason"), F.to_json("_line").alias("line")
    )
    return lines, quarantine


def response_lines_as_report(lines: DataFrame, spec: MetricSpec) -> DataFrame:
    """Read flattened lines of one report as rows of that metric's flat report."""
    columns = spec.report_dimensions + spec.report_measures
    own = lines.where(F.col("report_name") == F.lit(spec.report_name))
    return own.select(*[F.col("fields").getItem(header_for(c)).alias(c) for c in columns])
