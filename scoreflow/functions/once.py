"""Prevent predicate pushdown from re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so downstream filters read the computed column instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the projection's expressions. For a parser
    or a model, this repeats the full computation for every field the filter references. Filters on a
    generator's output are not pushed down, and this generator emits exactly one row per input row.
    """
    return F.explode(F.array(value))
