"""Small helpers for building Spark columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` mentions it.

    Unlike an extra column, the value never leaves the expression, so large arrays are not copied between steps.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
