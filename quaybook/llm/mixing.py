"""Mix sources to target weights using Pareto order sampling.

Each source gets a target word count. Its documents are first replicated as many whole times as fit in the target, and
the remainder is filled with one more copy of a sample. The sample is stratified by length, so it preserves the source's
length distribution and stays close to the target. Each stratum's sample size is fixed in advance, and a document's
inclusion probability is proportional to its size. The documents with the lowest ratio of random odds to inclusion odds
are selected.

See Rosén, "On sampling with probability proportional to size" (1997). Any number and size of sources is supported: none
is collected to the driver, broadcast without a size check or ranked in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    doc_key_columns,
    attach_document_row,
    stored,
    text_or_empty,
)
from quaybook.operators.joins import lookup_join
from quaybook.operators.ordered import running_sums

STRATA_PER_DOUBLING = 4
_SOURCE_KEY = ["unnamed", "name"]
_STRATUM_KEY = [*_SOURCE_KEY, "stratum"]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target mixture.

    ``weights`` maps sources, including ``None``, to weights; unlisted sources get weight zero. A sequence is instead
    cycled over the sources in code point order, nulls last. A budget of ``total`` times the corpus word count is split
    across sources by weight. Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total < 0 or self.max_copies < 1:
            raise ValueError(
                "expected some weights, nothing negative, and max_copies of at least 1"
            )


def _source_key_columns() -> list[Column]:
    source = F.col("source").cast("string")
    return alias_columns(unnamed=source.isNull(), name=F.coalesce(source, F.lit("")))


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source = F.when(~F.col("unnamed"), F.col("name"))
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = running_sums(
        sources.withColumn("sources", F.lit(1)), [], _SOURCE_KEY, ["sources"]
    )
    weight_index = ((F.col("running_sources") - 1) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns, F.lit([*map(float, weights)])[weight_index].alias("weight")
    )


def _add_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap divided by weight. Capping any prefix of that order and splitting the
    remaining budget by weight gives a lower bound on the scale factor, and the correct prefix gives the maximum.
    """
    with_caps = stored(
        _add_source_weights(sources, config.weights).withColumn(
            "cap", F.col("source_size") * config.max_copies
        )
    )
    active_sources = with_caps.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    cumulative = running_sums(
        active_sources, [], [F.desc("full_at"), *_SOURCE_KEY], ["cap", "weight"]
    )
    word_budget = config.total * (with_caps.agg(F.sum("source_size")).first()[0] or 0)
    scale_df = cumulative.agg(
        F.max(
            (word_budget - (F.col("total_cap") - F.col("running_cap")))
            / F.col("running_weight")
        )
    )
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * (scale_df.first()[0] or 0.0)
    )
    return with_caps.select(*sources.columns, target.alias("target"))


def _sample_sizes(strata: Column, fraction: Column) -> Column:
    """Compute the sample size of each stratum, longest documents first, carrying the rounding error forward."""

    def allocate(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + fraction * stratum["words"]
        mean_size = stratum["words"] / stratum["documents"]
        draws = F.least(
            F.greatest(
                F.round(F.try_divide(target_words, mean_size)).cast("long"), F.lit(0)
            ),
            stratum["documents"],
        )
        return F.struct(
            *alias_columns(
                owed=target_words - draws * mean_size,
                draws=F.array_append(acc["draws"], draws),
            )
        )

    initial = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed double, draws array<long>>"
    )
    return F.aggregate(strata, initial, allocate)["draws"]


def _build_sampling_design(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each stratum's ``words`` and sample size ``draws``, and its source's size, target and ``certain`` copies."""
    strata = units.groupBy(*_STRATUM_KEY).agg(
        *alias_columns(documents=F.count("*"), words=F.sum("size"))
    )
    # Sizes are below 2^31, so a source has at most 31 * STRATA_PER_DOUBLING + 1 strata.
    sorted_strata = F.sort_array(
        F.collect_list(F.struct("stratum", "documents", "words")), asc=False
    )
    sources = strata.groupBy(*_SOURCE_KEY).agg(
        *alias_columns(source_size=F.sum("words"), strata=sorted_strata)
    )
    sources = _add_source_targets(stored(sources), config)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    allocated = sources.withColumns(
        {"certain": F.floor(rate), "draws": _sample_sizes(F.col("strata"), rate % 1)}
    )
    exploded = allocated.select(
        *_SOURCE_KEY,
        "source_size",
        "target",
        "certain",
        F.inline(F.arrays_zip("strata", "draws"))
    )
    return stored(
        exploded.select("*", "strata.stratum", "strata.words", "strata.documents").drop(
            "strata"
        )
    )


def _assign_copy_counts(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    units = stored(
        documents.select(
            *doc_key_columns(),
            *_source_key_columns(),
            "doc_id",
            word_count.alias("size")
        )
    )
    units = units.withColumn(
        "stratum", F.coalesce(F.floor(F.log2("size") * STRATA_PER_DOUBLING), F.lit(-1))
    )
    with_design = lookup_join(
        units, _build_sampling_design(units, config), _STRATUM_KEY, "inner"
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), *DOC_KEY), 12) + 0.5
    ) / 2**52
    inclusion_prob = F.least(
        F.try_divide(F.col("draws").cast("double") * F.col("size"), "words"), F.lit(1.0)
    )
    odds_ratio = F.try_divide(
        uniform / (1 - uniform) * (1 - inclusion_prob), inclusion_prob
    )
    ranked = with_design.withColumns({"ranking": odds_ratio, "rows": F.lit(1)})
    ranked = running_sums(ranked, _STRATUM_KEY, ["ranking", *DOC_KEY], ["rows"])
    return ranked.withColumn(
        "copies",
        F.col("certain") + (F.col("running_rows") <= F.col("draws")).cast("long"),
    )


def build_mix_plan(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each row the mixture contains. ``documents`` must also have a ``source`` column.

    Returns each row's ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the words ``taken``,
    the number of ``copies`` and its ``source``. Sampling depends only on the rows and the seed, so it is deterministic.

    The null source is treated as a separate source. Null or blank text has size 0 and gets only its source's guaranteed
    copies. Duplicate rows are counted and sampled separately. Empty input returns no rows, and other columns are
    ignored.
    """
    words_taken = F.col("copies") * F.col("size")
    source = F.when(~F.col("unnamed"), F.col("name"))
    output_columns = alias_columns(taken=words_taken, copies="copies", source=source)
    return _assign_copy_counts(documents, config).select(
        "doc_id", "size", "source_size", "target", *output_columns
    )


def mix_sources(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus: each document, with all its columns, once per copy in :func:`build_mix_plan`."""
    selected = _assign_copy_counts(documents, config).filter("copies > 0")
    copy_counts = selected.groupBy(*DOC_KEY, *_SOURCE_KEY).agg(
        F.sum("copies").alias("copies")
    )
    selected_docs = attach_document_row(
        documents, copy_counts, [*doc_key_columns(), *_source_key_columns()]
    )
    return selected_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")
