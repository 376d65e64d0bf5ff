"""Metric specifications and table schemas.

One frozen ``MetricSpec`` per metric replaces three near-identical copies of
every job: it names the metric's attribution strings, its measures, the order
in which report ties are broken, and the column order of its fact tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class MetricSpec:
    """What distinguishes one metric's jobs from another's."""

    name: str
    """Event name of the metric (``LCP``, ``INP`` or ``CLS``)."""

    attributes: tuple[str, ...]
    """Attribution strings, the first one being the page element."""

    measures: tuple[str, ...]
    """Numeric parameters; ``metric_value`` always comes first."""

    export_columns: tuple[str, ...]
    """Column order of the export-route fact table."""

    report_columns: tuple[str, ...]
    """Column order of the report-route fact table."""

    keep_all_ranks: bool
    """Whether the export route keeps every report of a measurement."""

    divisor: int = 1000
    """Export-route unit change: milliseconds (or score x 1000) to seconds."""

    @property
    def element(self) -> str:
        """The attribution column that names the page element."""
        return self.attributes[0]

    @property
    def other_measures(self) -> tuple[str, ...]:
        return tuple(m for m in self.measures if m != "metric_value")

    @property
    def export_tie_order(self) -> tuple[str, ...]:
        """Columns that break ties between equal values, export route."""
        return (
            ("event_date", "page_location_clean")
            + self.attributes
            + ("browser", "device", "source_medium", "search_engine")
            + self.other_measures
        )

    @property
    def report_tie_order(self) -> tuple[str, ...]:
        """Columns that break ties between equal values, report route."""
        return (
            ("date", "page_location_clean")
            + self.attributes
            + ("browser", "device", "source_medium")
            + self.other_measures
        )

    @property
    def report_name(self) -> str:
        """Lower-case name under which saved report responses are filed."""
        return self.name.lower()

    @property
    def report_dimensions(self) -> tuple[str, ...]:
        """Dimension columns of the flat report, in the service's order."""
        return (
            "event_name",
            "event_date",
            "metric_id",
            "device_category",
            "first_user_default_channel_group",
            "browser",
        ) + self.attributes + ("page_location_clean",)

    @property
    def report_measures(self) -> tuple[str, ...]:
        return self.measures


LCP = MetricSpec(
    name="LCP",
    attributes=("element", "element_url"),
    measures=("metric_value", "element_render_delay", "element_time_to_first_byte"),
    export_columns=(
        "event_date", "event_name", "metric_id", "element", "page_location_clean",
        "element_url", "browser", "device", "source_medium", "search_engine",
        "is_last_received_value", "metric_value", "element_render_delay",
        "element_time_to_first_byte",
    ),
    report_columns=(
        "event_name", "date", "metric_id", "device", "source_medium", "browser",
        "element", "element_url", "page_location_clean", "element_render_delay",
        "element_time_to_first_byte", "metric_value",
    ),
    keep_all_ranks=True,
)

INP = MetricSpec(
    name="INP",
    attributes=("event_target",),
    measures=("metric_value",),
    export_columns=(
        "event_date", "event_name", "metric_id", "event_target", "page_location_clean",
        "browser", "device", "source_medium", "search_engine",
        "is_last_received_value", "metric_value",
    ),
    report_columns=(
        "event_name", "date", "metric_id", "device", "source_medium", "browser",
        "event_target", "page_location_clean", "metric_value",
    ),
    keep_all_ranks=True,
)

CLS = MetricSpec(
    name="CLS",
    attributes=("largest_shift_target",),
    measures=("metric_value", "largest_shift_time"),
    export_columns=(
        "event_date", "event_name", "metric_id", "largest_shift_target",
        "page_location_clean", "browser", "device", "source_medium", "search_engine",
        "metric_value", "largest_shift_time",
    ),
    report_columns=(
        "event_name", "date", "metric_id", "device", "source_medium", "browser",
        "largest_shift_target", "page_location_clean", "largest_shift_time",
        "metric_value",
    ),
    keep_all_ranks=False,
)

METRICS: tuple[MetricSpec, ...] = (LCP, INP, CLS)


def spec_for(name: str) -> MetricSpec:
    """The spec of a metric by event name, case-insensitive."""
    for spec in METRICS:
        if spec.name == name.upper():
            return spec
    raise KeyError(f"unknown metric {name!r}; expected one of LCP, INP, CLS")


# Every text parameter and every numeric parameter a metric event can carry.
TEXT_PARAMS = (
    "metric_id", "page_location_clean", "element", "element_url", "event_target",
    "largest_shift_target",
)
NUMBER_PARAMS = (
    "metric_value", "metric_delta", "element_render_delay",
    "element_time_to_first_byte", "largest_shift_time",
)

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])
PARAM_ENTRY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(PARAM_ENTRY)),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("web_info", T.StructType([T.StructField("browser", T.StringType())])),
    ])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("medium", T.StringType()),
        T.StructField("source", T.StringType()),
    ])),
    T.StructField("server_received_at", T.TimestampType()),
    T.StructField("table_suffix", T.StringType()),
])
"""The nested event log as the warehouse export delivers it."""

_NAME = T.StructType([T.StructField("name", T.StringType())])
_VALUE = T.StructType([T.StructField("value", T.StringType())])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("report_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("rowCount", T.LongType()),
    T.StructField("dimensionHeaders", T.ArrayType(_NAME)),
    T.StructField("metricHeaders", T.ArrayType(_NAME)),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("dimensionValues", T.ArrayType(_VALUE)),
        T.StructField("metricValues", T.ArrayType(_VALUE)),
    ]))),
])
"""One saved page of a report-API response."""

RATING_BOUNDS_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("good_max", T.DoubleType()),
    T.StructField("poor_above", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])


def report_schema(spec: MetricSpec) -> T.StructType:
    """Flat report of one metric: every column is text."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in spec.report_dimensions + spec.report_measures]
    )


def _type_of(column: str) -> T.DataType:
    if column in ("event_date", "date"):
        return T.DateType()
    if column == "is_last_received_value":
        return T.LongType()
    if column in NUMBER_PARAMS:
        return T.DoubleType()
    return T.StringType()


def export_fact_schema(spec: MetricSpec) -> T.StructType:
    """Schema of a metric's export-route fact table."""
    return T.StructType([T.StructField(c, _type_of(c)) for c in spec.export_columns])


def report_fact_schema(spec: MetricSpec) -> T.StructType:
    """Schema of a metric's report-route fact table; every column is required."""
    return T.StructType(
        [T.StructField(c, _type_of(c), nullable=False) for c in spec.report_columns]
    )
