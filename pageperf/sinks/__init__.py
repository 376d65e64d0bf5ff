"""Table writes.

A table is a Parquet folder.  Jobs replace whole tables (so reruns never add
rows), replace only the date partitions a load covers, or create an empty
typed table when none exists.  Paths always come from the caller.
"""

from pageperf.sinks.tables import (
    conform_schema,
    create_if_missing,
    read_table,
    replace_partitions,
    replace_table,
    stage_profile,
)

__all__ = [
    "conform_schema",
    "create_if_missing",
    "read_table",
    "replace_partitions",
    "replace_table",
    "stage_profile",
]
