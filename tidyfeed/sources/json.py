"""Records from landed JSON responses: one row per element of a top-level array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.operators.arrays import explode_array


def json_records(responses: DataFrame, body: str, field: str, element_schema: str, keep: list[str] | None = None,
                 position: str | None = None) -> DataFrame:
    """One row per element of the array ``field`` of each JSON body, its fields as columns.

    The body is parsed with a declared schema (no inference); a missing array gives
    no rows, missing fields are null. ``position`` names a column for the element's
    0-based place in its array.
    """
    keep = keep or []
    parsed = responses.select(*keep, F.from_json(F.col(body), f"struct<{field}: array<{element_schema}>>").alias("_j"))
    rows = explode_array(parsed.select(*keep, F.col(f"_j.{field}").alias("_a")), "_a", "_e", *keep, position=position)
    return rows.select(*keep, *([position] if position else []), "_e.*")


def array_length(body: Column, field: str) -> Column:
    """Length of the top-level array ``field`` of a JSON body; 0 when absent or not an array."""
    n = F.json_array_length(F.get_json_object(body, f"$.{field}"))
    return F.coalesce(n, F.lit(0)).cast("int")
