"""Lookups in the event parameter bag.

An event carries its parameters as ``array<struct<key, value<string_value,
int_value, double_value>>>``.  A lookup takes the *first* entry with the
requested key.  It is written with ``array_position`` over the array of keys
and ``get`` over the array of values, both of which stay inside whole-stage
code generation, instead of a ``filter`` lambda, which does not, or a map,
which fails on a repeated key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bag(params: str | Column) -> Column:
    return F.col(params) if isinstance(params, str) else params


def param_entry(params: str | Column, key: str) -> Column:
    """The value struct of the first entry named ``key``; NULL if absent.

    An empty or NULL bag, or a bag without the key, gives NULL.
    """
    bag = _bag(params)
    position = F.array_position(bag.getField("key"), F.lit(key))
    return F.get(bag.getField("value"), (position - F.lit(1)).cast("int"))


def param_count(params: str | Column, key: str) -> Column:
    """How many entries of the bag carry ``key`` (0 for an empty or NULL bag)."""
    bag = _bag(params)
    return F.coalesce(
        F.size(F.filter(bag.getField("key"), lambda k: k == F.lit(key))), F.lit(0)
    )


def param_string(params: str | Column, key: str) -> Column:
    """Text parameter: the string slot of the first entry named ``key``."""
    return param_entry(params, key).getField("string_value")


def coalesce_numeric(double_value: Column, int_value: Column) -> Column:
    """First non-null of the double and integer slots, as double; NaN becomes NULL.

    Spark orders NaN above every number, so a NaN left in place would win
    every "highest value" contest.
    """
    value = F.coalesce(double_value, int_value.cast("double"))
    return F.when(~F.isnan(value), value)


def param_number(params: str | Column, key: str) -> Column:
    """Numeric parameter: the double slot, else the integer slot, of the first
    entry named ``key``.  A number held only in the string slot gives NULL."""
    entry = param_entry(params, key)
    return coalesce_numeric(entry.getField("double_value"), entry.getField("int_value"))
