"""Binding an expensive expression once inside a larger expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda-bound
    variable. Spark does not share common subexpressions inside CASE
    branches, so an expensive value (a regex extraction) used several times
    in ``body`` would otherwise be computed once per use."""
    return F.element_at(F.transform(F.array(value), body), 1)
