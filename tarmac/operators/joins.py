"""Joins against reference tables.

A reference side is broadcast only after its size is checked: a bounded count
(`limit(max_rows + 1).count()`) proves it small.  Beyond the bound the join is
left to Spark's shuffle join and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def small_side(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               bounded_by: DataFrame | None = None) -> DataFrame:
    """`dim` hinted for broadcast when it holds at most `max_rows` rows, else unchanged.

    `bounded_by` may name a table known to have at least as many rows as `dim`
    (for example the table `dim` was deduplicated from), when counting it is cheaper.
    """
    n = (dim if bounded_by is None else bounded_by).limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup(facts: DataFrame, dim: DataFrame, on, how: str = "left",
           max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a reference table, broadcasting the reference side when it is proven small."""
    return facts.join(small_side(dim, max_rows), on, how)
