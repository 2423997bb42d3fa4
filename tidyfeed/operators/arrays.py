"""Exploding arrays computed inside a row.

Spark infers a ``size(array) > 0`` filter for every inner ``explode`` and pushes it
below the projection that computes the array, inlining the expression. For arrays
that come from parsing a page, that means parsing the page again for the filter.
The outer generators carry no inferred filter, so these helpers use them and drop
the rows an empty array produces afterwards, filtering on the generated position
(a filter on the array itself would be pushed down and inline it again).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, array: Column | str, name: str, *keep: str | Column, position: str | None = None) -> DataFrame:
    """One row per element of ``array`` (none for an empty or null array), with ``keep`` columns."""
    arr = F.col(array) if isinstance(array, str) else array
    cols = list(keep) or ["*"]
    pos = position or "_pos"
    # Filter on the generator's own output, so the predicate cannot be pushed below it.
    out = df.select(*cols, F.posexplode_outer(arr).alias(pos, name)).where(F.col(pos).isNotNull())
    return out if position else out.drop(pos)
