"""Exact document deduplication using counting quotient filters.

Each task inserts the 64-bit fingerprints of its texts into filters, one per shard of the fingerprint space. The filters
are merged per shard, and only texts whose fingerprint occurs more than once are compared byte by byte. A text takes two
slots per task however many duplicates it has, so heavily duplicated texts do not cause shard skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm.batches import Batches, find_run_starts
from quaybook.llm.corpus import stored, text_or_empty
from quaybook.llm.quotient_filter import QuotientFilter
from quaybook.operators.joins import first_per_key, lookup_join, skew_join

FINGERPRINTS_IN_MEMORY = 1_000_000
_DEDUP_KEY = ["fingerprint", "text"]


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(text)


def _serialize_shard_filters(buffered: list[np.ndarray], bits: int) -> pa.RecordBatch:
    fingerprints, counts = np.unique(
        np.concatenate(buffered).view(np.uint64), return_counts=True
    )
    shards, remainders = np.divmod(fingerprints, np.uint64(1 << bits))
    starts = find_run_starts(shards)
    shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(shards)])]
    filters = [
        QuotientFilter.build(remainders[span], counts[span], bits).to_bytes()
        for span in shard_slices
    ]
    return pa.record_batch(
        {"shard": shards[starts].astype(np.int64), "filter": filters}
    )


def _build_filters(batches: Batches, bits: int) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffered)) >= FINGERPRINTS_IN_MEMORY:
            yield _serialize_shard_filters(buffered, bits)
            buffered = []
    if buffered:
        yield _serialize_shard_filters(buffered, bits)


def _merge_filters(batches: Batches, bits: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, key=lambda row: row["shard"]):
        filters, unmerged_size = [], 0
        for shard_row in shard_rows:
            filters.append(QuotientFilter.from_bytes(shard_row["filter"]))
            unmerged_size += len(filters[-1].slots) + 100
            if unmerged_size >= max(FINGERPRINTS_IN_MEMORY, len(filters[0].slots)):
                filters = [QuotientFilter.merge(filters)]
                unmerged_size = 0
        remainders, counts = QuotientFilter.merge(filters).items()
        yield pa.record_batch(
            {
                "fingerprint": (remainders[counts > 1] | np.uint64(shard << bits)).view(
                    np.int64
                )
            }
        )


def find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once, using a few shards per shuffle partition."""
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bits = 64 - (2 * num_partitions).bit_length()
    filters = fingerprints.mapInArrow(
        partial(_build_filters, bits=bits), "shard long, filter binary"
    )
    by_shard = filters.repartition("shard").sortWithinPartitions("shard")
    return stored(
        by_shard.mapInArrow(partial(_merge_filters, bits=bits), "fingerprint long")
    )


def _flag_duplicate_candidates(documents: DataFrame, payload: Column) -> DataFrame:
    """Return ``payload``, ``text`` and ``fingerprint`` per row, with ``suspect`` flagging duplicate candidates."""
    texts = documents.select(
        *alias_columns(
            payload=payload,
            text=text_or_empty(),
            fingerprint=_fingerprint(text_or_empty()),
        )
    )
    duplicates = find_duplicate_fingerprints(texts.select("fingerprint")).withColumn(
        "suspect", F.lit(True)
    )
    return lookup_join(texts, duplicates, "fingerprint").withColumn(
        "suspect", F.col("suspect").isNotNull()
    )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Map each row to the row retained for its text, which is the one with the largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are compared without
    normalisation, and null is treated as the empty string. A null id is retained only if its group has no non-null id.
    Identical rows count as duplicates, and exactly one is kept. Empty input returns no rows, and other columns are
    ignored.
    """
    flagged = _flag_duplicate_candidates(documents, F.col("doc_id")).select(
        "fingerprint",
        "suspect",
        *alias_columns(
            doc_id="payload",
            row_no=F.monotonically_increasing_id(),
            text_sha256=F.sha2("text", 256),
            text=F.when(F.col("suspect"), F.col("text")),
        ),
    )
    flagged = stored(flagged).withColumn("row", F.struct("doc_id", "row_no"))
    candidates = flagged.filter("suspect")
    groups = candidates.groupBy(*_DEDUP_KEY).agg(
        *alias_columns(keeper=F.max("row"), group_size=F.count("*"))
    )
    singletons = flagged.filter("NOT suspect").withColumns(
        {"keeper": F.col("row"), "group_size": F.lit(1).cast("long")}
    )
    resolved = skew_join(candidates, groups, _DEDUP_KEY).unionByName(singletons)
    is_kept = F.col("row_no") == F.col("keeper.row_no")
    return resolved.select(
        "doc_id",
        *alias_columns(keep_id="keeper.doc_id", group_size="group_size", kept=is_kept),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    flagged = _flag_duplicate_candidates(documents, F.struct("*"))
    deduplicated = first_per_key(
        flagged.filter("suspect"), _DEDUP_KEY, [F.desc("payload.doc_id")]
    )
    return flagged.filter("NOT suspect").unionByName(deduplicated).select("payload.*")
