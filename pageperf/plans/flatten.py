"""Flattening metric events into typed rows.

One metric event becomes one flat row: the date parsed, every parameter
looked up in the bag, and the nested device and traffic fields lifted to
top-level columns.  All lookups are row-local expressions: no explode, no
join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageperf.functions.params import param_number, param_string
from pageperf.functions.scalars import parse_compact_date
from pageperf.sinks.tables import replace_table
from pageperf.specs import METRICS, NUMBER_PARAMS, TEXT_PARAMS

METRIC_NAMES = tuple(s.name for s in METRICS)

# Column order of a flattened metric event.
FLAT_COLUMNS = (
    "event_date", "event_timestamp", "event_name", "metric_id", "metric_value",
    "metric_delta", "page_location_clean", "element", "element_url",
    "element_render_delay", "element_time_to_first_byte", "event_target",
    "largest_shift_target", "largest_shift_time", "browser", "device",
    "source_medium", "search_engine", "user_pseudo_id", "table_suffix",
)


def filter_event_name(df: DataFrame, names: str | Sequence[str]) -> DataFrame:
    """Keep the events of one or more metrics; names are compared exactly."""
    if isinstance(names, str):
        return df.where(F.col("event_name") == F.lit(names))
    return df.where(F.col("event_name").isin(list(names)))


def filter_date_range(df: DataFrame, start: str | None = None, end: str | None = None,
                      column: str = "event_date") -> DataFrame:
    """Keep rows whose ``YYYYMMDD`` text date lies in ``[start, end]``.

    Comparing the stored text keeps the predicate a plain range on the
    column, which Parquet row-group statistics and date partitioning prune.
    """
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start))
    if end is not None:
        df = df.where(c <= F.lit(end))
    return df


# Nested context fields and the flat column each is lifted to.
CONTEXT_FIELDS = {
    "browser": "device.web_info.browser",
    "device": "device.category",
    "source_medium": "traffic_source.medium",
    "search_engine": "traffic_source.source",
}


def project_context() -> dict[str, Column]:
    """Nested context lifted to ``browser``, ``device``, ``source_medium`` and
    ``search_engine`` (NULL when any enclosing struct is NULL)."""
    return {name: F.col(path).alias(name) for name, path in CONTEXT_FIELDS.items()}


def flatten_events(events: DataFrame, columns: Sequence[str] = FLAT_COLUMNS,
                   lenient_dates: bool = False, more: dict[str, Column] | None = None) -> DataFrame:
    """One typed flat row per event, with the requested columns and ``more`` of the caller's.

    Text parameters take the first matching entry's string slot; numeric
    parameters its double slot, else its integer slot (NaN gives NULL).
    """
    exprs: dict[str, Column] = {
        "event_date": parse_compact_date("event_date", lenient=lenient_dates).alias("event_date"),
        "event_timestamp": F.col("event_timestamp"),
        "event_name": F.col("event_name"),
        "user_pseudo_id": F.col("user_pseudo_id"),
        "table_suffix": F.col("table_suffix"),
    }
    for key in TEXT_PARAMS:
        exprs[key] = param_string("event_params", key).alias(key)
    for key in NUMBER_PARAMS:
        exprs[key] = param_number("event_params", key).alias(key)
    exprs.update(project_context())
    return events.select(*[exprs[c] for c in columns], *[c.alias(name) for name, c in (more or {}).items()])


def flatten_metric_events(events: DataFrame, names: Sequence[str] = METRIC_NAMES,
                          columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Flat rows of the metric events, before any validation."""
    return flatten_events(filter_event_name(events, names), columns)


def split_quarantine(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flat rows into valid rows and a quarantine with the reason.

    A row needs a ``metric_id`` and a ``metric_value`` to describe a
    measurement; rows lacking either are kept aside, not dropped silently.
    """
    no_id = F.col("metric_id").isNull()
    no_value = F.col("metric_value").isNull()
    reason = (
        F.when(no_id & no_value, F.lit("missing metric_id and metric_value"))
        .when(no_id, F.lit("missing metric_id"))
        .when(no_value, F.lit("missing metric_value"))
    )
    valid = flat.where(~no_id & ~no_value)
    quarantine = flat.where(no_id | no_value).withColumn("reason", reason)
    return valid, quarantine


def write_flat_metric_events(flat: DataFrame, target: str, quarantine_target: str) -> None:
    """Write valid rows partitioned by ``event_date`` and the quarantine beside them."""
    valid, quarantine = split_quarantine(flat)
    replace_table(valid, target, partition_by=["event_date"])
    replace_table(quarantine, quarantine_target)
