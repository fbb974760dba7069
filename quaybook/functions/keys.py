"""Row key validation, and the key sort orders used to select the first or last row."""

import re
from collections.abc import Callable
from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, as_column

KeyOrder = Callable[[ColumnOrName], Column]
"""A function that maps a key column to its sort key."""

_GUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)


def is_guid(value: object) -> bool:
    """Check whether the value is a ``UUID`` or a hyphenated GUID string (case-insensitive)."""
    return isinstance(value, UUID | str) and bool(_GUID_PATTERN.fullmatch(str(value)))


def guid_or_null(text: ColumnOrName) -> Column:
    """Return the string if it is a hyphenated GUID (case-insensitive), otherwise null."""
    return F.when(
        as_column(text).rlike(rf"(?i)\A{_GUID_PATTERN.pattern}\z"), as_column(text)
    )


def natural_order(key: ColumnOrName) -> Column:
    """Return the key unchanged, so numbers sort by value and strings by code point."""
    return as_column(key)


def guid_order(key: ColumnOrName) -> Column:
    """Build a sort key matching SQL Server's GUID order: groups five and four, then the remaining bytes reversed."""
    return F.regexp_replace(
        key,
        "^(..)(..)(..)(..)-(..)(..)-(..)(..)-(.{4})-(.{12})$",
        "$10$9$8$7$6$5$4$3$2$1",
    )
