"""Count all frequent phrases exactly, using a weighted de Bruijn graph per language.

An edge is an n-gram of ``order`` words, weighted by its occurrence count. It connects the node for its first
``order - 1`` words to the node for its last ``order - 1`` words. Only edges and segment endings are counted directly;
the count of every shorter n-gram is derived as the flow through a node.

All outgoing edges of a node are shuffled to the same bucket, so its flow is computed locally and rare phrases are
filtered out early. A skewed node that is too large for one bucket is split across buckets by the words that follow it,
and Spark sums its partial flows. Skewed nodes are detected by sampling the texts. Sampling only affects load balancing:
counts do not depend on the sample, and words are compared byte by byte.
"""

from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm import word_edges
from quaybook.llm.batches import Batches, map_text_batches, broadcast_to_workers
from quaybook.llm.corpus import stored, text_or_empty
from quaybook.operators.joins import skew_join
from quaybook.sources.scratch import release_materialized

UNKNOWN_LANGUAGE = "und"
NGRAMS_PER_BUCKET = 1 << 19

# Caps the size of the only broadcast (8 bytes per node). Buckets with skewed nodes beyond it are processed in chunks.
MAX_HEAVY_NODES = 1 << 22

_PROBES_PER_BUCKET, _PROBES_IF_HEAVY = 128, 16
_BUCKETS_IN_MEMORY, _BUCKETS_PER_TASK = 2, 4
_SLICE_BYTES = 4 << 20


class PhraseGraph(NamedTuple):
    """The subgraph of frequent phrases, with its unary paths compacted.

    - ``paths``: ``lang``, ``path`` (a list of at least ``order`` words) and ``count``. No edge of a path occurs outside
      that path, so these are the corpus's maximal recurring phrases.
    - ``nodes``: ``lang``, ``words`` (fewer than ``order``), ``phrase`` and ``count``. The empty phrase holds the total
      word count.
    """

    paths: DataFrame
    nodes: DataFrame
    order: int

    def phrase_counts(self) -> DataFrame:
        """Return the counts of all nodes and path edges. For an edge, ``path_words`` is the length of its path."""
        starts = F.sequence(F.lit(1), F.size("path") - self.order + 1)
        phrases = F.transform(
            starts, lambda start: F.array_join(F.slice("path", start, self.order), " ")
        )
        columns = alias_columns(
            words=F.lit(self.order),
            phrase=F.explode(phrases),
            path_words=F.size("path"),
        )
        return self.nodes.unionByName(
            self.paths.select("lang", "count", *columns), allowMissingColumns=True
        )


def phrase_prefix(count: Column) -> Column:
    """Return the first ``count`` words of the ``phrase`` column."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def phrase_suffix(count: Column) -> Column:
    """Return the last ``count`` words of the ``phrase`` column."""
    return phrase_prefix(-count)


def _find_skewed_nodes(
    texts: DataFrame, order: int, bucket_grams: int
) -> tuple[pd.Index, int]:
    """Return the hashes of the nodes that would fill a large share of a bucket, and the number of buckets."""
    sample_interval = max(bucket_grams // _PROBES_PER_BUCKET, 1)
    sample_prefixes = partial(
        word_edges.probed_prefixes, order=order, spacing=sample_interval
    )
    samples = stored(map_text_batches(texts, sample_prefixes, word_edges.PREFIX_SCHEMA))
    estimated_ngrams = (
        samples.where("words = 1").agg(F.sum("count")).first()[0] or 0
    ) * sample_interval
    skewed = (
        samples.groupBy("prefix")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _PROBES_IF_HEAVY)
    )
    top_prefixes = (
        skewed.orderBy(F.desc("count"), "prefix")
        .limit(MAX_HEAVY_NODES)
        .toArrow()["prefix"]
    )
    release_materialized(samples)
    return pd.Index(top_prefixes.to_numpy()), estimated_ngrams // bucket_grams + 1


def _count_frequent_ngrams(
    texts: DataFrame, order: int, min_count: int, bucket_grams: int
) -> DataFrame:
    spark = texts.sparkSession
    skewed_nodes, num_buckets = _find_skewed_nodes(texts, order, bucket_grams)
    skewed_bc = broadcast_to_workers(spark, skewed_nodes)

    def pack_batch(batch: pa.RecordBatch) -> Batches:
        yield word_edges.pack_ngrams(
            batch, order, skewed_bc.value, num_buckets, TaskContext.get().partitionId()
        )

    num_partitions = min(
        num_buckets,
        max(num_buckets // _BUCKETS_PER_TASK, spark.sparkContext.defaultParallelism),
    )
    packed = map_text_batches(
        texts, pack_batch, word_edges.PACKED_NGRAM_SCHEMA, _SLICE_BYTES
    )
    partition_id = (F.col("bucket") % num_partitions).cast("int")
    bucketed = packed.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("bucket", "lang")
    compute_flows = partial(
        word_edges.bucket_flows,
        min_count=min_count,
        grams_in_memory=_BUCKETS_IN_MEMORY * bucket_grams,
    )
    partial_counts = bucketed.mapInArrow(
        compute_flows, word_edges.FLOW_SCHEMA
    ).withColumn("phrase", F.col("phrase").cast("string"))
    total_counts = partial_counts.groupBy("lang", "words", "phrase").agg(
        F.sum("count").alias("count")
    )
    return stored(
        total_counts.where((F.col("count") >= min_count) | (F.col("words") == 0))
    )


def _compact_unary_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge edges into paths at nodes whose entire flow has one incoming and one outgoing edge.

    Each linked edge starts with a pointer to its predecessor. Pointer jumping then doubles the distance covered per
    iteration until every edge points to the ``head`` of its path. There are no cycles, because no text segment could
    enter one. A path is never longer than a segment.
    """
    overlap = F.col("words") - 1
    join_keys = ["lang", "node", "count"]
    incoming = edges.select(
        "lang", "count", *alias_columns(node=phrase_suffix(overlap), head="phrase")
    )
    incoming = skew_join(
        incoming,
        nodes.select("lang", "count", F.col("phrase").alias("node")),
        join_keys,
        "left_semi",
    )
    links = skew_join(
        edges.withColumn("node", phrase_prefix(overlap)), incoming, join_keys
    )
    links = stored(
        links.select(
            "lang", "phrase", "head", *alias_columns(offset=F.lit(1), moved=F.lit(True))
        )
    )
    while not links.where("moved").isEmpty():
        next_hop = links.select(
            "lang", *alias_columns(head="phrase", beyond="head", further="offset")
        )
        jump_cols = alias_columns(
            head=F.coalesce("beyond", "head"),
            offset=F.col("offset") + F.coalesce("further", F.lit(0)),
            moved=F.isnotnull("beyond"),
        )
        links, prev_links = (
            stored(
                links.join(next_hop, ["lang", "head"], "left").select(
                    "lang", "phrase", *jump_cols
                )
            ),
            links,
        )
        release_materialized(prev_links)
    tail_words = F.sort_array(
        F.collect_list(F.struct("offset", phrase_suffix(F.lit(1)).alias("word")))
    )["word"]
    tails = links.groupBy("lang", F.col("head").alias("phrase")).agg(
        tail_words.alias("added")
    )
    heads = edges.join(links, ["lang", "phrase"], "left_anti").join(
        tails, ["lang", "phrase"], "left"
    )
    path = F.concat(F.split("phrase", " "), F.coalesce("added", F.array()))
    paths = stored(heads.select("lang", path.alias("path"), "count"))
    release_materialized(links)
    return paths


def build_phrase_graph(
    documents: DataFrame,
    order: int,
    min_count: int,
    bucket_grams: int = NGRAMS_PER_BUCKET,
) -> PhraseGraph:
    """Build the graph of edges and nodes that occur at least ``min_count`` times per ``lang``.

    Texts are lowercased (A-Z only), split into segments on ``.,;:!?`` and line breaks, and tokenized into words on
    spaces and tabs. Phrases never cross a segment boundary, and overlapping occurrences are all counted.
    ``bucket_grams`` only controls task size.
    """
    if not 2 <= order <= 255 or min_count < 1:
        raise ValueError("expected an order from 2 to 255 and a positive min_count")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    ngrams = _count_frequent_ngrams(
        documents.select(*alias_columns(lang=lang, text=text_or_empty())),
        order,
        min_count,
        bucket_grams,
    )
    num_words = F.col("words")
    paths = _compact_unary_paths(
        ngrams.where(num_words == order), ngrams.where(num_words == order - 1)
    )
    return PhraseGraph(paths, ngrams.where(num_words < order), order)
