"""Helpers for aliasing and selecting columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, in order: ``df.select(*alias_columns(job_num="jh_jobnum"))``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def optimizer_barrier(**columns: ColumnOrName) -> Column:
    """Emit the aliased columns through a generator so the optimizer cannot inline them into downstream filters."""
    return F.inline(F.array(F.struct(*alias_columns(**columns))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is reused or referenced in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def identity_mapping(*names: str) -> dict[str, str]:
    """Map each name to itself, for columns that :func:`alias_columns` should not rename."""
    return {name: name for name in names}


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def yes_no(flag: ColumnOrName) -> Column:
    """Return ``Y`` for true and ``N`` for false or null."""
    return F.when(as_column(flag), "Y").otherwise("N")
