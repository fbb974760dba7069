"""Helpers for filtering and sorting array-of-struct columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName
from quaybook.functions.keys import KeyOrder, natural_order

Test = Callable[[Column], Column]


def filter_and_sort_entries(
    entries: ColumnOrName,
    predicate: Test,
    *order: str,
    key_order: KeyOrder = natural_order
) -> Column:
    """Filter entries by ``predicate`` and stable-sort them by the ``order`` fields, with nulls last.

    The first field is the entry's key and is sorted using ``key_order``.
    """

    def with_sort_key(entry: Column, position: Column) -> Column:
        values = [key_order(entry[order[0]]), *(entry[name] for name in order[1:])]
        return F.struct(
            *(F.struct(value.isNull(), value) for value in values),
            position,
            entry.alias("entry")
        )

    return F.sort_array(F.transform(F.filter(entries, predicate), with_sort_key))[
        "entry"
    ]


def first_entry(
    entries: ColumnOrName,
    predicate: Test,
    *order: str,
    key_order: KeyOrder = natural_order
) -> Column:
    """Return the first element of :func:`filter_and_sort_entries`, or null if no entry matches."""
    return F.get(
        filter_and_sort_entries(entries, predicate, *order, key_order=key_order), 0
    )
