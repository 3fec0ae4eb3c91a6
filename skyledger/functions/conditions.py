"""Helpers for combining boolean column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
