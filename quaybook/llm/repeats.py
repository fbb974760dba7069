"""Remove long repeated substrings from a corpus using a partitioned suffix array.

Suffixes with the same first ``min_bytes`` bytes share that prefix's minimizer, so the suffix array is partitioned into
buckets by minimizer and each bucket is sorted independently. Consecutive suffixes usually share a minimizer and are
shuffled together as one text fragment. A minimizer that occurs once has no repeat, so its fragment is never shuffled.

A passage that occurs in many documents does not cause bucket skew. Its interior fragments are identical, so they are
deduplicated with a count and sorted once. Its boundary fragments all differ, so their buckets are split using
progressively longer context around the minimizer.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import let, alias_columns
from quaybook.llm.batches import (
    lengths_to_offsets,
    flatten_strings,
    map_groups,
    map_text_batches,
    concat_ranges,
    find_run_starts,
)
from quaybook.llm.corpus import DOC_KEY, select_keyed_texts, merge_spans, stored
from quaybook.llm.minimizers import MinimizerRuns, compute_minimizers
from quaybook.llm.suffix_sort import sort_suffixes
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.sources.scratch import release_materialized

FRAGMENTS_PER_BUCKET = 256
_SUFFIX_BATCH_SIZE = 100_000
_FAN_OUT = 10

_RUN_SCHEMA = "doc long, tag long, start int, windows int, bucket long"
_FRAGMENT_SCHEMA = "doc long, tag long, start int, bucket long, lead int, text binary"
_COVERAGE_SCHEMA = "bucket long, digest long, low int, high int"


def _gram_length(min_bytes: int) -> int:
    return (min_bytes + 1) // 2


def _placed(batch: pa.RecordBatch, runs: MinimizerRuns) -> dict[str, np.ndarray]:
    columns = {name: batch[name].to_numpy()[runs.row] for name in (*DOC_KEY, "start")}
    columns["start"] += runs.first_window
    return columns


def _extract_minimizer_runs(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of consecutive suffixes that share a minimizer, without their text."""
    for runs in compute_minimizers(
        *flatten_strings(batch["text"]), _gram_length(min_bytes), min_bytes
    ):
        run_columns = {
            "windows": runs.windows.astype(np.int32),
            "bucket": runs.gram_hash,
        }
        yield pa.record_batch(_placed(batch, runs) | run_columns)


def _extract_fragments(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizer runs with their ``text`` and the minimizer's byte offset within it (``lead``)."""
    data, offsets = flatten_strings(batch["text"])
    for runs in compute_minimizers(data, offsets, _gram_length(min_bytes), min_bytes):
        starts = offsets[runs.row] + runs.first_window
        texts = [
            data[start:end].tobytes()
            for start, end in zip(starts, starts + runs.windows + min_bytes - 1)
        ]
        minimizer_offsets = (runs.position - runs.first_window).astype(np.int32)
        yield pa.record_batch(
            _placed(batch, runs)
            | {"bucket": runs.gram_hash, "lead": minimizer_offsets, "text": texts}
        )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return text.substr(start + 1, end - start)


def _collect_spans(spans: DataFrame) -> DataFrame:
    spans_by_doc = merge_spans(spans).groupBy(*DOC_KEY)
    return stored(
        spans_by_doc.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
    )


def _find_candidate_fragments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the fragments whose minimizer occurs more than once."""
    full_texts = texts.select(*DOC_KEY, "text", F.lit(0).alias("start"))
    runs = stored(
        map_text_batches(
            full_texts,
            partial(_extract_minimizer_runs, min_bytes=min_bytes),
            _RUN_SCHEMA,
        )
    )
    shared_buckets = stored(
        runs.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    shared_runs = skew_join(runs, shared_buckets, "bucket", "left_semi")
    shared_runs = stored(
        shared_runs.select(
            *DOC_KEY, "start", (F.col("start") + F.col("windows")).alias("end")
        )
    )
    release_materialized(runs, shared_buckets)

    def extract_excerpt(text: Column, span: Column) -> Column:
        return F.struct(
            *alias_columns(
                start=span["start"],
                text=_slice_text(text, span["start"], span["end"] + min_bytes - 1),
            )
        )

    excerpts = let(
        F.col("text"),
        lambda text: F.transform("spans", lambda span: extract_excerpt(text, span)),
    )
    excerpts_df = texts.join(_collect_spans(shared_runs), DOC_KEY).select(
        *DOC_KEY, F.inline(excerpts)
    )
    return stored(
        map_text_batches(
            excerpts_df,
            partial(_extract_fragments, min_bytes=min_bytes),
            _FRAGMENT_SCHEMA,
        )
    )


def _split_fragments(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Split fragments with a non-null ``width`` into bands of ``width`` suffixes, by distance to the minimizer.

    Equal suffixes are at the same distance, so they fall in the same band and match on the bytes common to all of the
    band's suffixes. Those bytes are hashed into the sub-bucket key. With a width of one, they are all ``min_bytes`` bytes.
    """
    text = F.col("text")
    minimizer_offset = F.col("lead")
    width = F.col("width")
    last_suffix = F.length(text) - min_bytes
    bands = F.sequence(
        ((minimizer_offset - last_suffix) / width).cast("int"),
        (minimizer_offset / width).cast("int"),
    )
    band_end = minimizer_offset - F.col("band") * width
    low = F.greatest(band_end - width + 1, F.lit(0))
    high = F.least(band_end, last_suffix)
    sub_bucket = F.xxhash64(
        "bucket", "band", _slice_text(text, band_end, band_end + min_bytes - width + 1)
    )
    return fragments.withColumn("band", F.explode_outer(bands)).select(
        *DOC_KEY,
        *alias_columns(
            start=F.col("start") + low,
            bucket=F.when(width.isNull(), F.col("bucket")).otherwise(sub_bucket),
            lead=minimizer_offset - low,
            text=_slice_text(text, low, high + min_bytes),
        ),
    )


def _split_oversized_buckets(
    fragments: DataFrame, min_bytes: int, limit: int
) -> DataFrame:
    """Split buckets until each one's distinct fragments hold no more suffixes than ``limit`` full-length fragments.

    The materialized ``fragments`` input is released if any bucket is split.
    """
    suffixes_per_fragment = max_suffixes = min_bytes - _gram_length(min_bytes) + 1
    width = 1
    while width * _FAN_OUT < max_suffixes - 1:
        width *= _FAN_OUT
    while width:
        distinct_counts = fragments.groupBy("bucket").agg(
            F.count_distinct(F.xxhash64("text")).alias("variety")
        )
        oversized = distinct_counts.filter(
            F.col("variety") * suffixes_per_fragment > limit * max_suffixes
        ).select("bucket", F.lit(width).alias("width"))
        if (oversized := stored(oversized)).isEmpty():
            break
        fragments, previous_fragments = (
            stored(
                _split_fragments(lookup_join(fragments, oversized, "bucket"), min_bytes)
            ),
            fragments,
        )
        release_materialized(previous_fragments)
        suffixes_per_fragment = width
        width = width // _FAN_OUT
    return fragments


def _compute_repeat_coverage(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield the byte range of each fragment that is covered by repeats.

    A fragment's suffixes start less than ``min_bytes`` apart, so the covered bytes form one range, ``low`` to ``high``.
    """
    data, offsets = flatten_strings(batch["text"])
    suffix_counts = np.diff(offsets) - min_bytes + 1
    positions = concat_ranges(offsets[:-1], suffix_counts)
    fragment_starts = lengths_to_offsets(suffix_counts)[:-1]
    bucket_sizes = np.add.reduceat(
        suffix_counts, find_run_starts(batch["bucket"].to_numpy())
    )
    suffixes, matches_previous = sort_suffixes(data, positions, bucket_sizes, min_bytes)
    has_duplicate = np.zeros(len(data), bool)
    has_duplicate[suffixes[matches_previous | np.roll(matches_previous, -1)]] = True
    is_repeated = has_duplicate[positions] | np.repeat(
        batch["count"].to_numpy() > 1, suffix_counts
    )
    low = (
        np.minimum.reduceat(
            np.where(is_repeated, positions, len(data)), fragment_starts
        )
        - offsets[:-1]
    )
    high = (
        np.maximum.reduceat(
            np.where(is_repeated, positions + min_bytes, 0), fragment_starts
        )
        - offsets[:-1]
    )
    coverage = {"low": low.astype(np.int32), "high": high.astype(np.int32)}
    yield pa.record_batch(
        {"bucket": batch["bucket"], "digest": batch["digest"]} | coverage
    ).filter(low < high)


def _find_repeated_spans(fragments: DataFrame, min_bytes: int) -> DataFrame:
    fragments = fragments.withColumn("digest", F.xxhash64("text"))
    distinct_fragments = fragments.groupBy("bucket", "digest", "text").count()
    batch_size = _SUFFIX_BATCH_SIZE // _gram_length(min_bytes) + 1
    coverage = map_groups(
        distinct_fragments,
        ["bucket"],
        partial(_compute_repeat_coverage, min_bytes=min_bytes),
        _COVERAGE_SCHEMA,
        size=batch_size,
    )
    covered_fragments = skew_join(
        fragments.drop("text"), stored(coverage), ["bucket", "digest"]
    )
    span_columns = alias_columns(
        start=F.col("start") + F.col("low"), end=F.col("start") + F.col("high")
    )
    return stored(covered_fragments.select(*DOC_KEY, *span_columns))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: _slice_text(text, start, end).cast("string")
    )
    return F.array_join(segments, "").cast("binary")


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    bucket_fragments: int = FRAGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings never cross
    document boundaries. ``bucket_fragments`` only limits the size of each sort and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, and the remaining bytes as
    ``kept`` for each row. ``kept`` is binary because a span may end inside a character. Null text is treated as empty.
    Duplicate rows count as repeats of each other. Empty input returns no rows, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    fragments = _split_oversized_buckets(
        _find_candidate_fragments(texts, min_bytes), min_bytes, bucket_fragments
    )
    spans = _collect_spans(_find_repeated_spans(fragments, min_bytes))
    release_materialized(fragments)
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    with_spans = texts.join(spans, DOC_KEY, "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
    remaining_bytes = let(
        F.col("text"), lambda text: _remove_spans(text, F.col("spans"))
    )
    return with_spans.select(
        "doc_id",
        *alias_columns(
            n_bytes=F.length("text").cast("long"), spans="spans", kept=remaining_bytes
        ),
    )
