"""Joins of large trip tables with small dimension tables.

A dimension is broadcast only after its row count is checked against a
bound; a larger one falls back to a shuffled join, so a dimension that grows
with the data can never exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have to be broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(df: DataFrame, dim: DataFrame, on, how: str = "left", max_rows: int = MAX_BROADCAST_ROWS,
                small: bool | None = None) -> DataFrame:
    """Join ``df`` with a dimension, broadcasting it when its size is within the bound.

    ``small=True`` states that the caller has already proven the bound (for
    example with ``small_table``), which saves the counting job.
    """
    if small is None:
        small = fits_broadcast(dim, max_rows)
    return df.join(F.broadcast(dim) if small else dim, on, how)


def small_table(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """The dimension as a driver-held local table when it has at most ``max_rows`` rows, else None.

    The rows are read once; joins against the result broadcast it without
    re-reading its files.
    """
    rows = dim.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return dim.sparkSession.createDataFrame(rows, dim.schema)
