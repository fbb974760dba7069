"""Remove passages that exactly or nearly duplicate an earlier document, using seed-chain-align matching.

1. Every n-gram of ``seed_words`` words is a seed. Any qualifying passage retains at least one unedited seed.
2. Each seed is linked to its first occurrence (:mod:`.seed_links`), so the cost is linear in the number of words.
3. Where a passage's seeds link to other documents instead, adjacent seeds are combined into rarer compound seeds and
   linked again. A document's matches against a single source are grouped into clusters (:mod:`.match_clusters`).
4. Each cluster is joined to an excerpt of its source. Its matches are chained, and the chains are aligned
   (:mod:`.cluster_alignment`). A passage that reaches the end of its excerpt is realigned with a longer excerpt.

Words are represented as 32-bit hashes until the final step, which removes the passages from the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaybook.functions.columns import alias_columns
from quaybook.llm.batches import (
    Batches,
    split_buffer,
    flatten_strings,
    map_groups,
    map_text_batches,
    find_run_starts,
    slice_text_batches,
)
from quaybook.llm.cluster_alignment import PASSAGE_TYPE, align_clusters
from quaybook.llm.corpus import (
    DOC_KEY,
    deduplicate_keyed_texts,
    select_keyed_texts,
    stored,
)
from quaybook.llm.match_clusters import (
    CLUSTER_SCHEMA,
    KIND_BITS,
    compound_clusters,
    plain_clusters,
)
from quaybook.llm.minimizers import hash_ngrams
from quaybook.llm.seed_links import (
    PACKED_SEED_SCHEMA,
    PACK_BATCH_SIZE,
    link_seeds,
    pack_seeds,
)
from quaybook.llm.word_hashes import hash_words
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.sources.scratch import release_materialized

PASSAGES_TYPE = "array<struct<start int, end int, source_start int, source_end int, similarity double, source_id long>>"

_IS_WHITESPACE = np.array([bytes([value]).isspace() for value in range(256)])
_NUMBERED_SCHEMA = "doc long, tag long, doc_id long, number long, slice long, n_words long, text binary"
_ALIGNED_SCHEMA = (
    f"doc long, tag long, number long, n_words long, passages {PASSAGES_TYPE}"
)
_CLUSTER_FIELDS = (
    "source long, matches binary, start long, end long, low long, high long, reach long"
)
_RESULT_SCHEMA = f"doc_id long, text binary, n_words long, n_removed_words long, passages {PASSAGES_TYPE}"

_WORD_HASH_BYTES = 4
_SLICE_BYTES = 4 << 20
_BUCKET_WORDS = 500_000

# Seeds are linked in up to this many sequential passes to limit shuffle disk usage.
_NUM_SEED_PARTS = 2
_CONTEXT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class PassageConfig:
    """Minimum passage length and similarity to the source, where similarity is 1 - word edit distance / length."""

    min_words: int = 50
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "expected a positive min_words, and a min_similarity above 0 and up to 1"
            )

    @property
    def seed_words(self) -> int:
        """Length of the unedited word run that every passage must contain, since e edits leave at most e + 1 runs."""
        unedited_words = self.min_similarity * self.min_words
        return max(
            math.ceil(round(unedited_words / (self.min_words - unedited_words + 1), 9)),
            1,
        )

    @property
    def sure_seeds(self) -> int:
        """Guaranteed number of intact seeds in a minimum-length passage. An edit changes at most ``seed_words`` seeds."""
        max_edits = math.floor(round((1 - self.min_similarity) * self.min_words, 9))
        return max(self.min_words + 1 - (max_edits + 1) * self.seed_words, 1)

    @property
    def first_reach(self) -> int:
        """Words of context on each side of the matches in the initial source excerpt. Does not limit passage length."""
        return math.ceil(1.25 * self.min_words / self.min_similarity)


def _number_and_hash_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Number the documents of a sorted partition sequentially and replace each text with its word hashes."""
    next_number = TaskContext.get().partitionId() << 32
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        word_hashes, offsets = hash_words(batch["text"])
        columns = {name: batch[name] for name in (*DOC_KEY, "doc_id")}
        columns |= {
            "number": next_number + np.arange(len(batch)),
            "slice": np.full(len(batch), next_number),
        }
        hashed_texts = split_buffer(word_hashes, offsets * _WORD_HASH_BYTES).cast(
            pa.binary()
        )
        yield pa.record_batch(
            columns | {"n_words": np.diff(offsets), "text": hashed_texts}
        )
        next_number += len(batch)


def _generate_seeds(
    batches: Batches, seed_words: int, part: int, parts: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = batch["slice"].to_numpy()
        doc_numbers = batch["number"].to_numpy()
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            data, offsets = flatten_strings(batch["text"][start:end])
            hashes = hash_ngrams(data.view("<u4"), seed_words)
            offsets = offsets // _WORD_HASH_BYTES
            indices = np.flatnonzero(hashes.astype(np.uint16) % parts == part)
            rows = np.repeat(
                np.arange(end - start), np.diff(np.searchsorted(indices, offsets))
            )
            in_bounds = indices + seed_words <= offsets[rows + 1]
            indices = indices[in_bounds]
            rows = rows[in_bounds]
            positions = indices - offsets[rows] << KIND_BITS
            yield from pack_seeds(
                slice_ids[start],
                hashes[indices],
                doc_numbers[start + rows] - slice_ids[start],
                positions,
                buckets,
            )


def _find_match_clusters(numbered: DataFrame, rule: PassageConfig) -> DataFrame:
    """Return the match clusters from both plain and compound seeds."""
    num_buckets = (numbered.agg(F.sum("n_words")).first()[0] or 0) // _BUCKET_WORDS + 1
    num_parts = min(num_buckets, _NUM_SEED_PARTS)
    texts = numbered.select("number", "slice", "text")
    seed_fn = partial(
        _generate_seeds,
        seed_words=rule.seed_words,
        parts=num_parts,
        buckets=-(-num_buckets // num_parts),
    )
    link_dfs = [
        link_seeds(texts.mapInArrow(partial(seed_fn, part=part), PACKED_SEED_SCHEMA))
        for part in range(num_parts)
    ]

    # A slice has at most one link per word and seed type, so the group size is bounded.
    map_by_slice = partial(map_groups, keys=["slice"], size=PACK_BATCH_SIZE)
    combined_schema = f"{CLUSTER_SCHEMA}, {PACKED_SEED_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(combined_schema))
    cluster_fn = partial(
        plain_clusters, rule=rule, buckets=num_buckets, schema=arrow_schema
    )
    plain_df = stored(
        map_by_slice(
            reduce(DataFrame.union, link_dfs), work=cluster_fn, schema=combined_schema
        )
    )
    release_materialized(*link_dfs)
    compound_links = link_seeds(
        plain_df.where(F.isnotnull("seeds")).select("bucket", "slice", "seeds", "links")
    )
    cluster_fn = partial(compound_clusters, rule=rule)
    compound_df = map_by_slice(compound_links, work=cluster_fn, schema=CLUSTER_SCHEMA)
    clusters = stored(
        plain_df.where(F.isnotnull("matches"))
        .select(*compound_df.columns)
        .union(compound_df)
    )
    release_materialized(plain_df, compound_links)
    return clusters


def _aligned(
    clusters: DataFrame, numbered: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Align each document's clusters, returning its ``passages`` and the ``unfinished`` clusters that need more ``reach``."""
    cluster_schema = StructType.fromDDL(_CLUSTER_FIELDS)
    sources = numbered.select(
        "text",
        *alias_columns(source="number", source_id="doc_id", source_words="n_words"),
    )
    excerpt_start = F.greatest(F.col("low") - F.col("reach"), F.lit(0))
    excerpt_length = (
        F.least(F.col("high") + F.col("reach"), "source_words") - excerpt_start
    )
    excerpt = F.substring(
        "text", excerpt_start * _WORD_HASH_BYTES + 1, excerpt_length * _WORD_HASH_BYTES
    )
    cluster_struct = F.struct(
        *cluster_schema.names,
        "source_id",
        "source_words",
        *alias_columns(origin=excerpt_start, excerpt=excerpt),
    )
    # Hint sort-merge joins: excerpts are repetitive and compress well, so their file size would trigger oversized broadcasts.
    with_excerpts = stored(
        skew_join(clusters, sources.hint("merge"), "source").select(
            "number", cluster_struct.alias("cluster")
        )
    )
    clusters_by_doc = with_excerpts.groupBy("number").agg(
        F.collect_list("cluster").alias("clusters")
    )
    align_fn = partial(
        align_clusters, rule=rule, cluster=pa.struct(to_arrow_schema(cluster_schema))
    )
    schema = f"{_ALIGNED_SCHEMA}, unfinished array<struct<{_CLUSTER_FIELDS}>>"
    aligned_df = stored(
        map_text_batches(
            numbered.join(clusters_by_doc.hint("merge"), "number"), align_fn, schema
        )
    )
    release_materialized(with_excerpts)
    return aligned_df


def _filter_uncovered_clusters(
    clusters: DataFrame, found: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Drop the clusters that a passage in ``found`` already covers with a margin of ``min_words`` on each side."""
    padded_start = F.greatest(F.col("start") - rule.min_words, F.lit(0))
    padded_end = F.least(F.col("end") + rule.min_words, "n_words")
    is_covered = F.exists(
        "passages",
        lambda passage: (passage["start"] <= padded_start)
        & (passage["end"] >= padded_end),
    )
    with_passages = clusters.join(
        found.select("number", "n_words", "passages"), "number", "left"
    )
    return with_passages.where(F.isnull("passages") | ~is_covered).select(
        *clusters.columns
    )


def _find_passages(texts: DataFrame, rule: PassageConfig) -> DataFrame:
    """Return ``DOC_KEY`` and ``passages``. A document aligned over several iterations can have several rows."""
    sorted_texts = texts.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY)
    numbered = stored(
        sorted_texts.mapInArrow(_number_and_hash_documents, _NUMBERED_SCHEMA)
    )
    match_clusters = _find_match_clusters(numbered, rule)
    clusters = match_clusters.withColumn("reach", F.lit(rule.first_reach).cast("long"))
    aligned_dfs = [_aligned(clusters.where("likely"), numbered, rule)]

    def expand_unfinished() -> DataFrame:
        return (
            aligned_dfs[-1]
            .select("number", F.inline("unfinished"))
            .withColumn("reach", F.col("reach") * _CONTEXT_GROWTH_FACTOR)
        )

    pending = stored(
        _filter_uncovered_clusters(clusters.where("NOT likely"), aligned_dfs[0], rule)
        .drop("likely")
        .unionByName(expand_unfinished())
    )
    while not pending.isEmpty():
        required_docs = stored(
            pending.select(
                F.explode(F.array("number", "source")).alias("number")
            ).distinct()
        )
        numbered, previous_numbered = (
            stored(lookup_join(numbered, required_docs, "number", "left_semi")),
            numbered,
        )
        release_materialized(previous_numbered, required_docs)
        aligned_dfs.append(_aligned(pending, numbered, rule))
        pending = expand_unfinished()
    release_materialized(numbered, match_clusters)
    return (
        reduce(DataFrame.union, aligned_dfs)
        .where(F.size("passages") > 0)
        .select(*DOC_KEY, "passages")
    )


def _passage_sort_key(passage: tuple) -> tuple:
    """Order passages by start, breaking ties by longest, then most similar, then earliest source."""
    start, end, source_start, source_end, similarity, source_id = passage
    return (
        start,
        -end,
        -similarity,
        source_id is None,
        source_id,
        source_start,
        source_end,
    )


def _remove_passages(
    text: bytes, repeated: list[dict] | None
) -> tuple[bytes, int, int, list[tuple]]:
    """Return the remaining text, the total and removed word counts, and the passages not contained in another."""
    words = text.split()
    candidates = [tuple(passage.values()) for passage in repeated or ()]
    if not candidates:
        return text, len(words), 0, []
    is_whitespace = _IS_WHITESPACE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    segments = [text[: offsets[0]]]
    passages = []
    cursor = 0
    num_removed = 0
    for passage in sorted(candidates, key=_passage_sort_key):
        start, end = max(passage[0], cursor), passage[1]
        if end > cursor:
            segments.append(text[offsets[cursor] : offsets[start]])
            passages.append(passage)
            cursor = end
            num_removed = num_removed + end - start
    return (
        b"".join([*segments, text[offsets[cursor] :]]),
        len(words),
        num_removed,
        passages,
    )


def _remove_passages_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    results = map(
        _remove_passages,
        batch["text"].cast(pa.binary()).to_pylist(),
        batch["passages"].to_pylist(),
    )
    types = {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
    }
    columns = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(types.items(), zip(*results))
    }
    yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def dedup_passages(
    documents: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove from each document the passages that align with a passage of an earlier document.

    Word comparison is ASCII case-insensitive. Every run of ``min_words`` words found in an earlier document is removed.
    A near-duplicate passage starts and ends with words that match its source, and neither its length nor its gaps are
    limited. Heavily edited ends may be retained. A near-duplicate may also be missed if nearly all of its plain and
    compound seeds occur in documents that precede its source but do not contain the passage. The first occurrence of
    a passage is kept, and repeats within a single document are not removed.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed_words`` and ``passages`` for each row. Each
    passage has its half-open word range, the source range, their ``similarity`` and the ``source_id``. Null text is
    treated as empty, duplicate rows count as one document, empty input returns no rows, and other columns are ignored.
    """
    keyed_texts = select_keyed_texts(documents)
    passages = _find_passages(deduplicate_keyed_texts(keyed_texts), rule)
    passages = passages.groupBy(*DOC_KEY).agg(
        F.flatten(F.collect_list("passages")).alias("passages")
    )
    with_passages = skew_join(keyed_texts, passages, DOC_KEY, "left").select(
        "doc_id", "text", "passages"
    )
    return map_text_batches(
        with_passages, _remove_passages_batch, _RESULT_SCHEMA
    ).withColumn("text", F.col("text").cast("string"))
