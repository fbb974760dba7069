"""Write a tokenized corpus as binary shards for a training job, and read the shards back.

``<folder>/shards`` contains one file per shard, with the following little-endian layout:

- the ``Header`` fields;
- the document ids minus ``first_doc_id``, Elias-Fano encoded; documents with a null id come last and are not listed;
- the document boundaries in the token id array, from 0 to ``tokens``, Elias-Fano encoded;
- the concatenated token ids of all documents, 8-byte aligned, as 16-bit integers if they all fit and 32-bit otherwise;
- a trailing line feed.

This lets a trainer memory-map the token id array, and a boundary takes about 12 bits instead of 64. The Parquet table
``<folder>/index`` has one row per shard with its offset in the corpus. It is written last and serves as the completion
marker.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from os import PathLike
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm import elias_fano
from quaybook.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_buffer,
    broadcast_to_workers,
    concat_ranges,
    slice_text_batches,
)
from quaybook.llm.chunk_encoder import create_encoder
from quaybook.llm.corpus import select_keyed_texts, stored
from quaybook.operators.joins import lookup_join
from quaybook.operators.ordered import running_sums

SHARD_TOKENS = 1 << 24
SHARD_DOCUMENTS = 1 << 17

MAGIC = b"QTOK0001"
_HEADER = "<8sIIIIQqqI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SLICE_BYTES = 3 << 20
_SHARD_KEY = ["part", "number"]
_DOCUMENTS_SCHEMA = (
    "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"
)


class Header(NamedTuple):
    """Header fields after ``MAGIC``. Shards are ordered by ``part`` and ``number``; ``crc32`` covers the shard body."""

    part: int
    number: int
    id_bytes: int
    documents: int
    tokens: int
    first_doc_id: int
    last_doc_id: int
    crc32: int

    @classmethod
    def of(cls, content: bytes | memoryview) -> "Header":
        """Parse the header at the start of a shard's content."""
        if len(content) < _HEADER_BYTES or bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token shard")
        return cls(*struct.unpack_from(_HEADER, content)[1:])


class Shard:
    """A zero-copy view of one shard file."""

    def __init__(self, content: bytes | memoryview):
        self.header = Header.of(content)
        if zlib.crc32(memoryview(content)[_HEADER_BYTES:-1]) != self.header.crc32:
            raise ValueError(
                f"shard {self.header.number} of part {self.header.part} is damaged"
            )
        self._doc_ids = elias_fano.EliasFano(content, _HEADER_BYTES)
        self.boundaries = elias_fano.EliasFano(content, self._doc_ids.end)
        ids_offset = self.boundaries.end + -self.boundaries.end % 8
        self.ids = np.frombuffer(
            content, f"<u{self.header.id_bytes}", self.header.tokens, ids_offset
        )

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ids of the documents at the given indices in this shard."""
        has_id = indices < len(self._doc_ids)
        values = np.zeros(len(indices), np.int64)
        values[has_id] = (
            self._doc_ids.take(indices[has_id]).view(np.int64)
            + self.header.first_doc_id
        )
        return pa.array(values, mask=~has_id)

    def numbers_of(self, doc_ids: Iterable[int]) -> np.ndarray:
        """Return the indices in this shard of all documents with any of the given ids."""
        first_id = self.header.first_doc_id
        last_id = self.header.last_doc_id
        matches = (
            self._doc_ids.find(doc_id - first_id)
            for doc_id in doc_ids
            if first_id <= doc_id <= last_id
        )
        return np.array([index for indices in matches for index in indices], np.int64)


class _TokenizedBatch(NamedTuple):
    """The document ids, token counts and concatenated token ids of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _serialize_shard(
    part: int, shard_number: int, batches: Sequence[_TokenizedBatch]
) -> bytes:
    doc_ids, lengths, token_ids = zip(*batches)
    doc_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    first_id, last_id = (doc_ids[0], doc_ids[-1]) if len(doc_ids) else (0, -1)
    tables = elias_fano.encode(
        (doc_ids - first_id).view(np.uint64)
    ) + elias_fano.encode(boundaries)
    tables += bytes(-(_HEADER_BYTES + len(tables)) % 8)
    id_bytes = max(ids.itemsize for ids in token_ids)
    body = [
        tables,
        *(ids.astype(f"<u{id_bytes}", copy=False).data for ids in token_ids),
    ]
    checksum = reduce(lambda crc, chunk: zlib.crc32(chunk, crc), body, 0)
    header = Header(
        part,
        shard_number,
        id_bytes,
        len(boundaries) - 1,
        boundaries[-1],
        first_id,
        last_id,
        checksum,
    )
    return b"".join([struct.pack(_HEADER, MAGIC, *header), *body])


def _split_into_shards(
    batches: Iterable[_TokenizedBatch], shard_tokens: int
) -> Iterator[list[_TokenizedBatch]]:
    """Group documents into shards. A shard ends with the document that reaches its limit, so no document is split."""
    buffer, num_tokens, num_docs = [], 0, 0
    for doc_ids, lengths, ids in batches:
        while len(lengths):
            ends = np.cumsum(lengths[: SHARD_DOCUMENTS - num_docs])
            count = min(np.searchsorted(ends, shard_tokens - num_tokens) + 1, len(ends))
            buffer.append(
                _TokenizedBatch(
                    doc_ids[:count], lengths[:count], ids[: ends[count - 1]]
                )
            )
            doc_ids = doc_ids[count:]
            lengths = lengths[count:]
            ids = ids[ends[count - 1] :]
            num_tokens = num_tokens + ends[count - 1]
            num_docs = num_docs + count
            if num_tokens >= shard_tokens or num_docs == SHARD_DOCUMENTS:
                yield buffer
                buffer, num_tokens, num_docs = [], 0, 0
    if buffer:
        yield buffer


def _headers(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = np.array(
            [Header.of(raw_header) for raw_header in batch["head"].to_pylist()],
            np.int64,
        ).T
        yield pa.record_batch(
            {"file": batch["file"], **dict(zip(Header._fields, fields))}
        )


def _decode_documents(
    batches: Batches, with_ids: bool, wanted: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    for content in (content for batch in batches for content in batch["content"]):
        shard = Shard(memoryview(content.as_buffer()))
        indices = (
            np.arange(shard.header.documents)
            if wanted is None
            else shard.numbers_of(wanted)
        )
        starts, ends = (
            shard.boundaries.take(indices + offset).view(np.int64) for offset in (0, 1)
        )
        checksums = [
            zlib.crc32(shard.ids[start:end].astype("<u4"))
            for start, end in zip(starts, ends)
        ]
        columns = {
            name: np.full(len(indices), getattr(shard.header, name))
            for name in _SHARD_KEY
        }
        columns |= {
            "doc_id": shard.doc_ids(indices),
            "start": starts,
            "n_tokens": ends - starts,
        }
        columns["ids_crc32"] = np.array(checksums, np.int64)
        if with_ids:
            ids = (
                shard.ids
                if wanted is None
                else shard.ids[concat_ranges(starts, ends - starts)]
            )
            columns["ids"] = pa.ListArray.from_arrays(
                lengths_to_offsets(ends - starts).astype(np.int32), ids.astype(np.int32)
            )
        yield pa.record_batch(columns)


def _read_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.format("binaryFile").load(list(paths))


class TokenFiles:
    """Reader for the shards that :func:`write_token_files` wrote to a folder."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self._spark, self._folder = spark, folder

    def index(self) -> DataFrame:
        """Return one row per shard with ``file``, the header fields, ``tokens_before`` and ``documents_before``."""
        return self._spark.read.parquet(f"{self._folder}/index")

    def documents(self, with_ids: bool = False) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

        ``start`` is the document's token offset in the corpus. The checksum treats token ids as unsigned 32-bit
        integers, regardless of their stored width. Reading a corrupt file raises an error.
        """
        return self._read(
            _read_binary_files(self._spark, f"{self._folder}/shards"), with_ids
        )

    def fetch(self, doc_ids: Iterable[int]) -> DataFrame:
        """Return the :meth:`documents` rows for ``doc_ids``, including ``ids``. Shards are pruned by doc id range."""
        wanted = sorted(set(doc_ids))
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        shards_df = self.index().filter(
            F.exists(
                F.lit(wanted).cast("array<long>"),
                lambda x: x.between(first_id, last_id),
            )
        )
        paths = [
            f"{self._folder}/shards/{row['file']}"
            for row in shards_df.select("file").collect()
        ]
        return self._read(_read_binary_files(self._spark, *paths), True, wanted)

    def _read(
        self, files_df: DataFrame, with_ids: bool, wanted: Sequence[int] | None = None
    ) -> DataFrame:
        schema = (
            f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA
        )
        docs_df = files_df.select("content").mapInArrow(
            partial(_decode_documents, with_ids=with_ids, wanted=wanted), schema
        )
        joined_df = lookup_join(
            docs_df,
            self.index().select(*_SHARD_KEY, "tokens_before"),
            _SHARD_KEY,
            "inner",
        )
        return joined_df.withColumn(
            "start", F.col("start") + F.col("tokens_before")
        ).drop(*_SHARD_KEY, "tokens_before")


def _write_index(spark: SparkSession, folder: str | PathLike) -> None:
    header_cols = alias_columns(
        file=F.substring_index("path", "/", -1),
        head=F.substring("content", 1, _HEADER_BYTES),
    )
    schema = ", ".join(["file string", *(f"{name} long" for name in Header._fields)])
    shards_df = stored(
        _read_binary_files(spark, f"{folder}/shards")
        .select(*header_cols)
        .mapInArrow(_headers, schema)
    )
    offset_cols = {
        f"{name}_before": F.col(f"running_{name}") - F.col(name)
        for name in ("tokens", "documents")
    }
    cumulative_df = running_sums(shards_df, [], _SHARD_KEY, ["tokens", "documents"])
    cumulative_df.select(
        *shards_df.columns, *alias_columns(**offset_cols)
    ).write.parquet(f"{folder}/index")


def write_token_files(
    documents: DataFrame,
    tokenizer: str | PathLike,
    folder: str | PathLike,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Encode texts with the ``tokenizers`` file ``tokenizer``, append ``end_id``, and write shards to a new folder.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the text. Rows are not
    deduplicated. A null text is encoded as just ``end_id``, and a text is never split across shards, whatever its
    length. An empty input produces no shards, and other columns are ignored.

    Texts are shuffled once, by range partitioning. Each task buffers one shard at a time, and Spark commits the files,
    so task retries leave no duplicates.
    """
    if shard_tokens < 1:
        raise ValueError("shard_tokens must be positive")
    spark = documents.sparkSession
    encoder = broadcast_to_workers(
        spark, create_encoder(Path(tokenizer).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Batches) -> Iterator[_TokenizedBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = ids.astype(
                "<u2" if max(ids.max(initial=0), end_id) < 1 << 16 else "<u4"
            )
            yield _TokenizedBatch(
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], end_id),
            )

    def build_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard_number, shard_batches in enumerate(
            _split_into_shards(tokenize_batches(batches), shard_tokens)
        ):
            content = _serialize_shard(
                TaskContext.get().partitionId(), shard_number, shard_batches
            )
            yield pa.record_batch(
                {
                    "content": split_buffer(
                        content, lengths_to_offsets([len(content)])
                    ).cast(pa.binary())
                }
            )

    sort_keys = [F.asc_nulls_last("doc_id"), "tag"]
    # Use the input partition id as the final tiebreaker, so a heavily duplicated row is spread across partitions.
    texts_df = select_keyed_texts(documents).select(
        "doc_id", "tag", "text", F.spark_partition_id().alias("origin")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        build_shards, "content binary"
    )
    # The text writer writes each value's bytes unchanged, and works on every file system that Spark supports.
    writer = shards_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{folder}/shards", compression="none", lineSep="\n")
    _write_index(spark, folder)
    return TokenFiles(spark, folder)
