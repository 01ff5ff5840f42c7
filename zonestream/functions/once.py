"""Evaluate expensive columns once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds ``columns`` so that each is evaluated once per row.

    The optimizer moves filters below projections by substituting column
    definitions into the filter; an expensive definition (a JSON parse, a
    calendar conversion) referenced by many later rules would then be
    evaluated once per reference.  A generator's output cannot be substituted,
    so the columns are produced by ``inline`` over a one-element array.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
