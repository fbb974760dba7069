"""Filter documents using quality thresholds on length, symbols, stop words and repetition.

The thresholds compile to a single expression of built-in Spark functions. It needs no shuffle or Python UDF, and runs
in O(n log n) time for a text of n words.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import let, alias_columns
from quaybook.llm.corpus import WORD_PATTERN, text_or_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on with as be by at this have from
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les des en un du une que est pour qui dans par pas au sur
    de la que el en y los se del las un por con no una su para es al""".split()
)


@dataclass(frozen=True)
class Threshold:
    """A quality rule that passes if ``low <= count / per <= high``. Without ``per``, the raw count is checked.

    ``count`` and ``per`` name metrics from :func:`build_quality_report`. The comparison uses exact arithmetic, and a
    ratio of 0 / 0 always passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self, metrics: Column) -> Column:
        """Return a boolean column that is true when the metrics violate this threshold."""

        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(str(bound))
            divisor = metrics[self.per] if self.per else 1
            return metrics[self.count] * ratio.denominator - divisor * ratio.numerator

        too_low = F.lit(False) if self.low is None else compare_to_bound(self.low) < 0
        return (
            too_low
            if self.high is None
            else too_low | (compare_to_bound(self.high) > 0)
        )


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Threshold("symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("few_stop_words", "n_stop_words", per="n_words", low=0.05),
    Threshold("capitals", "n_capitals", per="word_chars", high=0.4),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Threshold("short_lines", "n_words", per="n_lines", low=3),
)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes equal trigrams adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))

    def build_trigram(word: Column, pos: Column) -> Column:
        return F.struct(
            *alias_columns(
                text=F.concat_ws(" ", word, words[pos + 1], words[pos + 2]), at=pos
            )
        )

    def find_repeated_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["text"].isin(
                F.get(sorted_trigrams, index - 1)["text"],
                F.get(sorted_trigrams, index + 1)["text"],
            )

        return F.filter(sorted_trigrams, is_duplicate)["at"]

    starts = let(
        F.sort_array(F.transform(F.slice(words, 1, num_trigrams), build_trigram)),
        find_repeated_starts,
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*sorted(stop_words)))
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def compile_thresholds(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Build a struct expression over ``text`` with its metrics (``measures``) and violated thresholds (``failed``)."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def evaluate_thresholds(metrics: Column) -> Column:
        failed_names = F.array(
            *(
                F.when(threshold.broken(metrics), threshold.name)
                for threshold in thresholds
            )
        )
        return F.struct(
            *alias_columns(
                measures=metrics,
                failed=F.array_compact(failed_names.cast("array<string>")),
            )
        )

    tokenized = F.struct(*alias_columns(words=split_words(text), lines=lines))
    return let(
        let(
            tokenized,
            lambda tokens: _compute_metrics(
                text, tokens["words"], tokens["lines"], stop_words
            ),
        ),
        evaluate_thresholds,
    )


def build_quality_report(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each document, returning its ``doc_id``, quality metrics, ``failed_rules`` and ``kept`` flag.

    The metrics are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_lines`` (lines containing a
    word); ``n_dup_lines`` (those lines that duplicate an earlier one); ``n_repeat_words`` (words covered by a trigram
    that occurs more than once); ``n_stop_words``; and ``n_capitals``.

    Null or blank text scores zero on every metric and fails as too short. Rows are evaluated independently, so null IDs
    and duplicate rows need no special handling. Empty input returns no rows, and other columns are ignored.
    """
    evaluated = documents.select(
        "doc_id", compile_thresholds(thresholds, stop_words).alias("verdict")
    )
    result_columns = alias_columns(
        failed_rules="verdict.failed", kept=F.size("verdict.failed") == 0
    )
    return evaluated.select("doc_id", "verdict.measures.*", *result_columns)


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`build_quality_report` marks as ``kept``, with all their columns."""
    return documents.filter(
        F.size(compile_thresholds(thresholds, stop_words)["failed"]) == 0
    )
