"""Reference SQL for the queries, used to check them against DuckDB.

Each ``<query>.sql`` file beside the plan modules states, in plain SQL over
views named after the input tables, what one query returns.  The SQL is a
second, independent formulation of the query (joins where the Spark job uses
windows, explicit ranks where it uses sketches), so agreement means the two
readings of the semantics match.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    folder = resources.files("pageperf.plans")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
