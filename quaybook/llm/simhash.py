"""Group near-duplicate documents by the SimHash of their word shingles, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` match on at least ``8 - d`` of their eight bytes. An inverted index from
(position, byte) to fingerprints counts the bytes each pair shares, and only pairs that reach this minimum are verified.

Indexing on a single byte would put 1/256 of the corpus in every posting list. A matching pair also agrees on ``4 - d``
of its four byte pairs, so the index is partitioned into blocks, one per combination of byte pairs and their values.
Each block indexes only the positions that it does not fix.

A posting list that is still oversized, as in a large cluster of near-duplicates, becomes a block of its own and is
indexed by its remaining bytes. Once only ``d`` positions remain, the position width is halved. Candidate pairs are
therefore generated only from short lists.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm.batches import map_text_batches
from quaybook.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_keyed_texts,
    attach_document_row,
    stored,
)
from quaybook.operators.components import with_components
from quaybook.operators.joins import lookup_join, skew_join

MAX_SHORT_LIST_SIZE = 16
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_POSTING_LIST_KEY = ["block", "position", "bits"]
_POSITION_BITS = (8, 4, 2, 1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _compute_fingerprints(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = [
        fingerprint(text, shingle_words)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    yield batch.drop_columns("text").append_column(
        "fingerprint", pa.array(fingerprints, pa.int64())
    )


def _explode_masks(masks: Iterable[int]) -> Column:
    """Explode unsigned 64-bit masks into one row each, reinterpreted as signed longs."""
    return F.explode(
        F.array(*(F.lit((mask + 2**63) % 2**64 - 2**63).cast("long") for mask in masks))
    )


def _initial_blocks(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and ``block``, a mask of byte pairs on which a near-duplicate may match exactly."""
    byte_pair_masks = [0xFFFF << shift for shift in range(0, 64, 16)]
    block_masks = map(
        sum, combinations(byte_pair_masks, len(byte_pair_masks) - max_distance)
    )
    return fingerprints.select(
        "fingerprint", _explode_masks(block_masks).alias("block")
    )


def _posting_lists(blocks: DataFrame, width: int) -> DataFrame:
    """Index each block by the ``width``-bit positions outside its mask, dropping single-entry posting lists.

    A list is keyed by ``block``, ``position`` and the fingerprint ``bits`` under both masks. ``count`` is its length.
    """
    positions = _explode_masks((2**width - 1) << shift for shift in range(0, 64, width))
    postings = blocks.withColumn("position", positions).filter("block & position = 0")
    postings = postings.withColumn("bits", F.expr("fingerprint & (block | position)"))
    return stored(
        skew_join(
            postings,
            postings.groupBy(*_POSTING_LIST_KEY).count().filter("count > 1"),
            _POSTING_LIST_KEY,
        )
    )


def _counted_links(postings: DataFrame, max_distance: int) -> DataFrame:
    """Count each pair's matching positions in the short lists, and verify the Hamming distance of those with enough."""
    other_postings = postings.select(
        *_POSTING_LIST_KEY, F.col("fingerprint").alias("other")
    )
    pairs = postings.join(other_postings, _POSTING_LIST_KEY).filter(
        "fingerprint < other"
    )
    open_positions = F.expr("bit_count(~block) div bit_count(position)").alias(
        "open_positions"
    )
    match_counts = pairs.groupBy(
        "fingerprint", "other", "block", open_positions
    ).count()
    candidates = match_counts.filter(
        F.col("count") >= F.col("open_positions") - max_distance
    ).select("fingerprint", "other")
    return candidates.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, max_list_size: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` once, as ``fingerprint`` and the larger ``other``.

    Posting lists longer than ``max_list_size`` are split instead of self-joined. This does not affect the result:
    either all lists that a pair shares in a block are short, so its match count is complete, or the pair is found
    when an oversized list is split.
    """
    # Lists at the finest level leave only max_distance bits unfixed, so they are never oversized.
    is_oversized = F.col("count") > max(max_list_size, 2**max_distance)
    blocks = _initial_blocks(fingerprints, max_distance)
    short_lists = []
    for width, _ in product(_POSITION_BITS, range(max_distance)):
        postings = _posting_lists(blocks, width)
        short_lists.append(postings.filter(~is_oversized))
        if postings.filter(is_oversized).isEmpty():
            break
        blocks = (
            postings.filter(is_oversized)
            .selectExpr("fingerprint", "block | position AS block")
            .distinct()
        )
    return stored(
        _counted_links(reduce(DataFrame.union, short_lists), max_distance).distinct()
    )


def _with_canonical_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ID and ``fingerprint``, with the key and ID of its group's earliest document as ``leader``."""
    if shingle_words < 1 or not 1 <= max_distance <= 3:
        raise ValueError("shingle_words must be positive, and max_distance 1, 2 or 3")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = stored(
        map_text_batches(
            select_keyed_texts(documents),
            fingerprint_fn,
            "doc long, tag long, doc_id long, fingerprint long",
        )
    )
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("leader")
        )
    )
    edges = find_fingerprint_pairs(distinct_fingerprints, max_distance)
    memberships = edges.union(edges.select("other", "other")).toDF("member", "link")
    components = stored(
        with_components(distinct_fingerprints, "fingerprint", memberships)
    )
    canonical_docs = components.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    canonical_lookup = stored(
        skew_join(components.drop("leader"), canonical_docs, "component").drop(
            "component"
        )
    )
    return lookup_join(fingerprints, canonical_lookup, "fingerprint", "inner")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within a Hamming distance of ``max_distance``.

    Shingles are ASCII-lowercased words joined by spaces, weighted by frequency. A text shorter than ``shingle_words``
    forms a single shingle. Null or blank text has a fingerprint of zero, which is matched like any other value.

    Returns ``doc_id``, ``fingerprint`` as a signed integer, and ``component_id`` (the group's smallest ID) for each
    row. ``component_id`` is null only if all IDs in the group are null. Duplicate rows get the same result, empty
    input returns no rows, and other columns are ignored.
    """
    with_canonical = _with_canonical_documents(documents, shingle_words, max_distance)
    return with_canonical.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, for the earliest document in each :func:`find_near_duplicates` group."""
    canonical_keys = (
        _with_canonical_documents(documents, shingle_words, max_distance)
        .select("leader.*")
        .select(*DOC_KEY)
        .distinct()
    )
    return attach_document_row(documents, canonical_keys, doc_key_columns()).select(
        "row.*"
    )
