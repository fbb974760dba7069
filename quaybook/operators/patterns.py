"""Join a text column to a table of wildcard patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.wildcards import literal_prefix, wildcard_to_regex

ANCHOR_LENGTH = 3


def pattern_join(
    df: DataFrame, text_col: str, rules_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each row to every rule whose ``pattern_col`` fully matches the row's ``text_col``.

    Rules are keyed by the first characters of their literal prefix, and each text probes with its own prefixes. This
    allows a hash join, so a rule's regex is only evaluated against texts that could match it.
    """
    keyed_rules = rules_df.withColumns(
        {
            "_anchor": F.substring(literal_prefix(pattern_col), 1, ANCHOR_LENGTH),
            "_regex": wildcard_to_regex(pattern_col),
        }
    )
    prefixes = F.array(
        *(F.substring(text_col, 1, length) for length in range(ANCHOR_LENGTH + 1))
    )
    probe_df = df.withColumn("_anchor", F.explode(F.array_distinct(prefixes)))
    return (
        probe_df.join(keyed_rules, "_anchor")
        .filter(F.regexp_like(text_col, "_regex"))
        .drop("_anchor", "_regex")
    )
