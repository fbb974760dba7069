"""Detect licences in documents by sentence matching, using only built-in Spark functions and no shuffle.

Each text is split into sentences, which are normalised and mapped to the identifiers of the known licence sentences
they contain. Ordered rules are then matched against the identifier sequence, which distinguishes, for example, a
three-clause licence from one with only its first two clauses. See German, Manabe and Inoue, "A sentence-matching method
for automatic license identification of source code files" (2010).
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import optimizer_barrier, let, alias_columns
from quaybook.llm.corpus import text_or_empty
from quaybook.llm.license_rules import (
    CATEGORIES,
    CUE_KEYWORDS,
    NORMALISATION_STEPS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

MAX_GAP = 3
"""Maximum number of unrecognised sentences, such as list numbering, allowed between two sentences of a rule."""

_UNRECOGNISED = "_"
# Licence texts are hard-wrapped, so a blank line ends a sentence but a single newline does not. Nor does "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"


def _has_cue(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def _normalise_sentence(sentence: Column) -> Column:
    return reduce(
        lambda text, step: F.regexp_replace(text, *step), NORMALISATION_STEPS, sentence
    )


def _match_sentence_ids(
    normalised: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the matching sentence identifiers in text order. There can be several if full stops are missing."""
    positions = F.array(
        *(
            F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b"))
            for pattern in sentence_patterns.values()
        )
    )
    matches = F.transform(
        positions,
        lambda position, index: F.struct(*alias_columns(place=position, number=index)),
    )

    def to_sentence_ids(sorted_matches: Column) -> Column:
        deduplicated = F.filter(
            sorted_matches,
            lambda match, i: ~match["place"].eqNullSafe(
                F.get(sorted_matches, i - 1)["place"]
            ),
        )
        return F.transform(
            deduplicated, lambda match: F.lit(list(sentence_patterns))[match["number"]]
        )

    return let(
        F.sort_array(F.filter(matches, lambda match: match["place"] > 0)),
        to_sentence_ids,
    )


def _sentence_id_sequence(
    text: Column, sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Map a lowercased text to its sentence identifiers, using ``_UNRECOGNISED`` for unmatched sentences."""

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = let(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, sentence_patterns),
        )
        matched_ids = let(matched_ids, lambda ids: F.when(F.size(ids) > 0, ids))
        return F.coalesce(
            F.when(_has_cue(sentence, keywords), matched_ids), F.lit([_UNRECOGNISED])
        )

    sentence_ids = F.flatten(
        F.transform(F.split(text, _SENTENCE_END_PATTERN), classify_sentence)
    )
    return F.when(_has_cue(text, keywords), sentence_ids).otherwise(F.array())


def _rule_pattern(rule: LicenseRule, sentence_patterns: Mapping[str, str]) -> str:
    """Compile a rule into a regular expression over sentence identifiers, each serialized as ``<name>``."""
    pattern = ""
    gap = f"(?:<{_UNRECOGNISED}>){{0,{MAX_GAP}}}"
    has_required_step = False
    for step in rule.sentences.split():
        parts = [part.split("|") for part in step.rstrip("?*").split("+")]
        if unknown_ids := set().union(*parts) - sentence_patterns.keys():
            raise ValueError(
                f"the rule for {rule.license} names no known sentence: {min(unknown_ids)}"
            )
        step_pattern = gap.join(
            f"<(?:{'|'.join(map(re.escape, alternatives))})>" for alternatives in parts
        )
        if step.endswith("*"):
            pattern += f"(?:(?:<{_UNRECOGNISED}>)*+{step_pattern})*+"
        elif step.endswith("?"):
            pattern += (
                f"(?:{gap}{step_pattern})?"
                if has_required_step
                else f"(?:{step_pattern}{gap})?"
            )
        else:
            pattern = pattern + (gap if has_required_step else "") + step_pattern
            has_required_step = True
    if not has_required_step:
        raise ValueError(
            f"the rule for {rule.license} needs a sentence that is not optional"
        )
    return pattern


def _match_rules(
    sentence_ids: Column,
    rules: Sequence[LicenseRule],
    sentence_patterns: Mapping[str, str],
) -> Column:
    """Return the indices of the matching rules. Each rule only sees sentences not consumed by earlier rules."""
    rule_patterns = F.lit([_rule_pattern(rule, sentence_patterns) for rule in rules])

    def apply_rule(state: Column, index: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            matched = F.when(remaining == state["rest"], state["found"]).otherwise(
                F.array_append(state["found"], index)
            )
            return F.struct(*alias_columns(rest=remaining, found=matched))

        return let(
            F.regexp_replace(state["rest"], rule_patterns[index], F.lit("<>")),
            update_state,
        )

    serialized_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    initial_state = F.struct(serialized_ids, F.array()).cast(
        "struct<rest string, found array<int>>"
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(len(rules) - 1)), initial_state, apply_rule
    )["found"]


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document's text.

    Returns one row per input row with ``doc_id``; the sorted ``licenses``; the most restrictive of them as ``license``
    with its ``category``, with ties broken by rule order; and the recognised ``sentences`` in text order. Null, empty
    and licence-free texts produce empty arrays and nulls. Rows are processed independently, so null ids and duplicate
    rows need no special handling. Empty input returns no rows, and other columns are ignored.
    """
    sentence_ids = let(
        F.lower(text_or_empty()),
        lambda text: _sentence_id_sequence(text, sentence_patterns, keywords),
    )
    classified = documents.select("doc_id", optimizer_barrier(sequence=sentence_ids))
    known_ids = F.array_remove("sequence", _UNRECOGNISED)
    rule_indices = F.when(
        F.size(known_ids) > 0, _match_rules(F.col("sequence"), rules, sentence_patterns)
    ).otherwise(F.array())
    matched = classified.select(
        "doc_id", optimizer_barrier(sentences=known_ids, found=rule_indices)
    )

    names = F.lit([rule.license for rule in rules])
    categories = F.lit([rule.category for rule in rules])
    by_strictness = sorted(
        range(len(rules)), key=lambda index: -CATEGORIES.index(rules[index].category)
    )
    strictest_index = F.get(F.array_intersect(F.lit(by_strictness), "found"), 0)
    licenses = F.sort_array(
        F.array_distinct(F.transform("found", lambda index: names[index]))
    )
    strictest_cols = alias_columns(
        license=F.get(names, strictest_index),
        category=F.get(categories, strictest_index),
    )
    return matched.select(
        "doc_id", licenses.alias("licenses"), *strictest_cols, "sentences"
    )
