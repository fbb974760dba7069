"""Helpers for wildcard patterns stored in a column, such as those in the charge code map.

``%`` matches any sequence of characters, ``_`` a single character, ``[abc]`` or ``[a-c]`` a character class and
``[^...]`` a negated class. Everything else, including backslash, is literal. Spark's ``like`` does not support
character classes, so patterns are translated to regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName

_NEVER_MATCH_PATTERN = "(?!)"


def _escape_char(character: Column) -> Column:
    return F.format_string(r"\x{%x}", F.ascii(character))


def _char_class_regex(token: Column) -> Column:
    """Translate a ``[...]`` token to a regex. Empty or unclosed classes and reversed ranges match nothing."""
    members = F.regexp_extract(token, r"(?s)\[\^?+(.*)\]", 1)

    def member_to_regex(member: Column) -> Column:
        low = F.left(member, F.lit(1))
        high = F.right(member, F.lit(1))
        return F.when(
            low <= high,
            F.format_string("[%s-%s]", _escape_char(low), _escape_char(high)),
        )

    alternatives = F.transform(
        F.regexp_extract_all(members, F.lit("(?s).-.|."), 0), member_to_regex
    )
    alternation = F.array_join(alternatives, "|", _NEVER_MATCH_PATTERN)
    return (
        F.when(members == "", _NEVER_MATCH_PATTERN)
        .when(token.startswith("[^"), F.format_string("(?!%s).", alternation))
        .otherwise(F.format_string("(?:%s)", alternation))
    )


def wildcard_to_regex(pattern: ColumnOrName) -> Column:
    """Translate a wildcard pattern to an equivalent regular expression anchored at both ends."""

    def token_to_regex(token: Column) -> Column:
        return (
            F.when(token.startswith("%"), ".*")
            .when(token == "_", ".")
            .when(token.startswith("["), _char_class_regex(token))
            .otherwise(_escape_char(token))
        )

    tokens = F.regexp_extract_all(pattern, F.lit(r"(?s)%+|\[[^\]]*\]|."), 0)
    return F.concat(
        F.lit(r"(?s)\A"),
        F.array_join(F.transform(tokens, token_to_regex), ""),
        F.lit(r"\z"),
    )


def literal_prefix(pattern: ColumnOrName) -> Column:
    """Return the characters before the first wildcard. Every match starts with this prefix."""
    return F.regexp_extract(pattern, r"\A[^%_\[]*", 0)
