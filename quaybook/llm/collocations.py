"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, as_column, alias_columns
from quaybook.llm.corpus import stored
from quaybook.llm.de_bruijn import (
    NGRAMS_PER_BUCKET,
    phrase_prefix,
    phrase_suffix,
    build_phrase_graph,
)
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.operators.ordered import running_sums

SCORE_SCALE = 1000
_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and at least ``min_count`` occurrences. A candidate is dropped if a longer
    one contains it and has at least ``absorbing_percent`` percent of its occurrences. The ``top`` highest-ranked
    phrases are returned per language.
    """

    max_words: int = 5
    min_count: int = 100
    absorbing_percent: int = 100
    top: int = 2000


def _exact(column: ColumnOrName) -> Column:
    return as_column(column).cast("decimal(19,0)")


def association_score(
    joint_count: ColumnOrName,
    left_count: ColumnOrName,
    right_count: ColumnOrName,
    total_words: ColumnOrName,
) -> Column:
    """Compute ``floor(1000 * joint_count * total_words / (left_count * right_count))``.

    Decimal arithmetic keeps products of up to 38 digits exact.
    """
    numerator = _exact(joint_count) * _exact(total_words) * _exact(F.lit(SCORE_SCALE))
    return F.call_function("div", numerator, _exact(left_count) * _exact(right_count))


def _drop_subsumed_phrases(
    candidates_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Drop candidates contained in a longer one that has at least ``threshold_percent`` percent of their count.

    Counts never increase as a phrase grows, so it is enough to check a node's incident edges (one-word extensions).
    """
    overlap = F.col("words") - 1
    endpoints = F.explode(
        F.array(phrase_prefix(overlap), phrase_suffix(overlap))
    ).alias("node")
    incident_edges_df = candidates_df.filter("words > 2").select(
        "lang", "count", endpoints
    )
    max_counts_df = incident_edges_df.groupBy(
        "lang", F.col("node").alias("phrase")
    ).agg(F.max("count").alias("longer"))
    not_subsumed = F.isnull("longer") | (
        _exact("longer") * 100 < _exact("count") * threshold_percent
    )
    return (
        candidates_df.join(max_counts_df, _PHRASE_KEY, "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _score_candidates(candidates_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return each candidate with the score and counts of its lowest-scoring split."""
    split_pos = F.col("cut")
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    for name, part in {
        "l": phrase_prefix(split_pos),
        "r": phrase_suffix(F.col("words") - split_pos),
    }.items():
        counts_df = nodes_df.select(
            "lang", *alias_columns(part="phrase", **{name: "count"})
        )
        splits_df = skew_join(
            splits_df.withColumn("part", part), counts_df, ["lang", "part"]
        )
    splits_df = lookup_join(
        splits_df,
        stored(nodes_df.filter("words = 0").select("lang", F.col("count").alias("n"))),
        "lang",
        "inner",
    )
    split_stats = F.struct(
        association_score("count", "l", "r", "n").alias("score"),
        "cut",
        "l",
        "r",
        "n",
        "count",
        "path_words",
    )
    return (
        splits_df.groupBy(*_PHRASE_KEY)
        .agg(F.min(split_stats).alias("weakest"))
        .select(*_PHRASE_KEY, "weakest.*")
    )


def mine_collocations(
    documents_df: DataFrame,
    rule: CollocationConfig = CollocationConfig(),
    ngrams_per_bucket: int = NGRAMS_PER_BUCKET,
) -> DataFrame:
    """Return the top collocations per ``lang``, tokenized and counted by :func:`.de_bruijn.build_phrase_graph`.

    A phrase occurs ``a`` times among ``n`` words. When it is split at ``cut``, its parts occur ``l`` and ``r`` times.
    ``score`` is the minimum :func:`association_score` over all splits, with ties going to the first split. ``rank``
    starts at 1 and orders by descending score, then descending ``a``, then the bytes of ``phrase``. For a phrase of
    ``max_words`` words, ``path_words`` is the length of the fixed phrase that it always occurs in, which distinguishes
    boilerplate from idioms.

    Null text is treated as empty and a null language as ``und``. Texts are not truncated and rows are not deduplicated.
    Empty input returns no rows. Other columns, including ``doc_id``, are ignored.
    """
    graph = build_phrase_graph(
        documents_df, rule.max_words, rule.min_count, ngrams_per_bucket
    )
    candidates_df = _drop_subsumed_phrases(
        graph.phrase_counts().filter("words >= 2"), rule.absorbing_percent
    )
    scored_df = stored(
        _score_candidates(candidates_df, graph.nodes).withColumns(
            {"a": F.col("count"), "phrases": F.lit(1)}
        )
    )
    ranked_df = running_sums(
        scored_df, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], ["phrases"]
    )
    metric_cols = (
        F.col(name).cast("long")
        for name in ("a", "l", "r", "n", "score", "cut", "path_words")
    )
    return ranked_df.select(
        "lang", *alias_columns(rank="running_phrases"), "phrase", *metric_cols
    ).filter(F.col("rank") <= rule.top)
