"""Evaluate an expensive per-row expression once, whatever filters follow."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(
    df: DataFrame, keep: list[str], value: Column, derive: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of ``derive(value)`` (a struct) to the ``keep`` columns.

    ``value`` (a document parse, a CSV parse) is computed once per row inside
    a one-element ``inline`` generator, and ``derive`` reads it through a
    lambda variable. The optimizer pushes filters through projections by
    substituting their expressions, so a filter on a field derived in a plain
    projection would parse every row again; a generator's output is not
    substituted, so each row is parsed exactly once.
    """
    return df.select(*keep, F.inline(F.transform(F.array(value), derive)))
