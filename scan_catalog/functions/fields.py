"""Rewriting one column of a table with a user-supplied rule, as a field calculator does."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def calculate_field(
    df: DataFrame,
    column: str,
    fn: Callable[[Column], Column] | Callable[[Any], Any],
    python: bool = False,
    return_type: T.DataType | str = "string",
) -> DataFrame:
    """Return ``df`` with ``column`` replaced by ``fn`` of its value, keeping the column order.

    By default ``fn`` maps a Column to a Column (for example
    ``rewrite_extension``), so the rule stays a built-in expression inside
    whole-stage code generation. With ``python=True``, ``fn`` is a plain
    function of one value (``None`` for NULL) and runs as an Arrow-batched
    Python UDF; use that only for rules Spark expressions cannot state.
    """
    if python:
        rewritten = F.udf(fn, return_type, useArrow=True)(F.col(column))
    else:
        rewritten = fn(F.col(column))
        if not isinstance(rewritten, Column):
            raise TypeError("fn must return a Column; pass python=True for a plain Python function")
    return df.withColumn(column, rewritten)
