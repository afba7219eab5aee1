"""Helpers to control predicate pushdown and code generation for Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown on it to avoid recomputation.

    The optimizer inlines a regular column's expression into every filter that it pushes down.
    ``explode`` acts as an optimization barrier.
    """
    return df.withColumn(name, explode(array(value)))


def apply_without_codegen(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``func(value)`` without codegen. Use for large expressions that few rows need.

    Wrapping the expression in a lambda keeps it out of the stage's generated method. If that method
    exceeds 8,000 bytes, the JVM does not JIT-compile it, which slows down every row.
    """
    return transform(array(value), func)[0]
