"""Find near-duplicate texts by character trigram similarity, without an all-pairs comparison."""

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.sources.scratch import materialize

# Two texts become a candidate pair when all MinHash values in any one band match. The probability is 99.6% at
# similarity 0.8, 5% at 0.5 and 0.03% at 0.3.
BANDS = 48
HASHES_PER_BAND = 10

# LSH buckets with more texts than this generate no pairs. Their texts go through prefix filtering instead.
LSH_BUCKET_LIMIT = 64

# Approximate number of group members for which one task generates pairs.
TILE_SIZE = 1000

# Pickle the UDF below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _trigrams(text: str) -> Column:
    """Return the distinct character trigrams of the whole text as 64-bit hashes."""
    trigrams = F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)
    return F.array_distinct(F.transform(trigrams, lambda trigram: F.xxhash64(trigram)))


def _band_keys(gram_hashes: pd.Series) -> pd.Series:
    """Compute one LSH key per band for each non-empty list of trigram hashes."""
    flat_hashes = np.concatenate(gram_hashes.to_numpy()).view(np.uint64)
    offsets = np.cumsum([0, *map(len, gram_hashes)])[:-1]
    multipliers = pd.util.hash_array(
        np.arange(1, BANDS * HASHES_PER_BAND + 1)
    ) | np.uint64(1)
    keys = np.zeros((BANDS, len(offsets)), np.uint64)
    for index, multiplier in enumerate(multipliers):
        keys[index % BANDS] += pd.util.hash_array(
            np.minimum.reduceat(flat_hashes * multiplier, offsets)
        )
    return pd.Series(list(np.ascontiguousarray(keys.T).view(np.int64)))


def _tile_count(size: str, tile_size: int) -> Column:
    return F.ceil(F.col(size) / tile_size)


def _assign_tiles(
    members: DataFrame, group_sizes: DataFrame, tile_size: int
) -> DataFrame:
    """Hash each group's members into tiles of about ``tile_size`` rows."""
    tile = F.pmod(F.xxhash64("member"), _tile_count("size", tile_size))
    return materialize(
        skew_join(members, group_sizes, "group").select(
            "group", tile.alias("tile"), "member"
        )
    )


def _member_pairs(
    matches: DataFrame, tiled_members: DataFrame, tile_size: int
) -> DataFrame:
    """Expand each pair of matched groups, including self-matches, into member pairs with ``low`` < ``high``.

    The work is partitioned by pairs of tiles, so a large group is spread across many tasks.
    """
    for side in ("left", "right"):
        last_tile = _tile_count(f"{side}_size", tile_size) - 1
        matches = matches.withColumn(
            f"{side}_tile", F.explode(F.sequence(F.lit(0), last_tile))
        )
    num_partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_members = skew_join(
        matches,
        tiled_members.toDF("left_group", "left_tile", "left"),
        ["left_group", "left_tile"],
    )
    # Fix the partition count: AQE would coalesce these partitions, which are small until they are joined.
    pairs = left_members.repartition(num_partitions, "right_group", "right_tile").join(
        tiled_members.toDF("right_group", "right_tile", "right"),
        ["right_group", "right_tile"],
    )
    is_unique_pair = (F.col("left_group") != F.col("right_group")) | (
        F.col("left") < F.col("right")
    )
    return pairs.where(is_unique_pair).withColumns(
        {"low": F.least("left", "right"), "high": F.greatest("left", "right")}
    )


def _self_matches(group_sizes: DataFrame) -> DataFrame:
    match_cols = alias_columns(
        left_group="group", left_size="size", right_group="group", right_size="size"
    )
    return group_sizes.where(F.col("size") > 1).select(*match_cols)


def _colliding_buckets(buckets: DataFrame) -> DataFrame:
    return materialize(
        buckets.groupBy("group")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )


def _meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _prefix_filter_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with each text's trigrams ordered from rarest to most frequent.

    From the first trigram that two texts share, both must have enough trigrams remaining (the ``left`` column) to reach
    the required overlap. The shorter text is therefore indexed by its rarest trigrams, and the longer one probes with a
    slightly longer prefix. Boilerplate sorts last and generates no candidates, yet no similar pair is missed.
    """
    grams = texts.select("group", F.explode("grams").alias("gram"))
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("count", "gram")), asc=False
    )["gram"]
    ranked = (
        skew_join(grams, grams.groupBy("gram").count(), "gram")
        .groupBy("group")
        .agg(most_frequent_first.alias("all"))
    )
    postings = ranked.select(
        "group",
        F.size("all").alias("length"),
        F.posexplode("all").alias("left", "gram"),
    )
    remaining = F.col("left")
    length = F.col("length")
    overlap_ratio = threshold / (1 + threshold)
    probe_df = materialize(
        postings.withColumn("left", remaining + 1).where(
            _meets_threshold(remaining, threshold, length)
        )
    )
    index_df = probe_df.where(
        _meets_threshold(remaining, overlap_ratio, 2 * length)
    ).toDF("other", "other_length", "other_left", "gram")
    pairs = skew_join(probe_df, index_df, "gram").where(
        "other_length < length OR (other_length = length AND other < group)"
    )
    pairs = pairs.where(
        _meets_threshold(
            F.least(remaining, "other_left"),
            overlap_ratio,
            length + F.col("other_length"),
        )
    )
    return pairs.select(F.least("group", "other"), F.greatest("group", "other"))


def _candidate_pairs(
    texts: DataFrame, threshold: Fraction, bucket_limit: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs of distinct texts, each identified by its ``group``, for exact comparison."""
    band_keys = F.pandas_udf(_band_keys, "array<bigint>")("grams")
    buckets = materialize(
        texts.select(*alias_columns(member="group", group=F.explode(band_keys)))
    )
    bucket_sizes = _colliding_buckets(buckets)
    small_buckets = bucket_sizes.where(F.col("size") <= bucket_limit)
    hot_buckets = bucket_sizes.where(F.col("size") > bucket_limit)
    pairs = _member_pairs(
        _self_matches(small_buckets),
        _assign_tiles(buckets, small_buckets, tile_size),
        tile_size,
    ).select("low", "high")
    if not hot_buckets.isEmpty():
        hot_members = materialize(
            lookup_join(buckets, hot_buckets, "group", "left_semi")
            .select("member")
            .distinct()
            .toDF("group")
        )
        # Prefix filtering finds every similar pair among texts in any hot bucket, so their LSH pairs are redundant.
        for side in ("low", "high"):
            pairs = lookup_join(
                pairs,
                hot_members.toDF(side).withColumn(f"{side}_crowded", F.lit(True)),
                side,
            )
        pairs = pairs.where("low_crowded IS NULL OR high_crowded IS NULL").select(
            "low", "high"
        )
        pairs = pairs.union(
            _prefix_filter_pairs(
                texts.join(hot_members, "group", "left_semi"), threshold
            )
        )
    return pairs.toDF("left_group", "right_group").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the pairs whose exact Jaccard ``similarity`` is at least ``threshold``."""
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            texts.toDF(*(f"{side}_{name}" for name in texts.columns)),
            f"{side}_group",
            "inner",
        )
    intersection_size = F.size(F.array_intersect("left_grams", "right_grams"))
    total_size = F.size("left_grams") + F.size("right_grams")
    is_similar = (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return pairs.where(is_similar).withColumn(
        "similarity", intersection_size / (total_size - intersection_size)
    )


def find_similar_pairs(
    rows: DataFrame,
    key: str,
    text: str,
    threshold: Fraction,
    bucket_limit: int = LSH_BUCKET_LIMIT,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return key pairs (``low`` < ``high``) whose texts have a trigram Jaccard ``similarity`` of at least ``threshold``.

    Identical texts are deduplicated before the search and always match each other. Other pairs are found by MinHash
    LSH, tuned for thresholds of 0.8 and above, then verified exactly. Texts shorter than three characters are ignored.
    """
    rows = rows.select(*alias_columns(member=key, text=text)).where(
        F.length("text") >= 3
    )
    texts = rows.groupBy("text").agg(
        *alias_columns(group=F.min("member"), size=F.count("*"))
    )
    texts = materialize(texts.withColumn("grams", _trigrams("text")))
    exact_matches = _self_matches(texts).withColumn("similarity", F.lit(1.0))
    near_matches = _similar(
        _candidate_pairs(texts, threshold, bucket_limit, tile_size), texts, threshold
    )
    matches = exact_matches.union(near_matches.select(*exact_matches.columns))
    members = skew_join(rows, texts.select("text", "group"), "text").drop("text")
    pairs = _member_pairs(
        matches,
        _assign_tiles(members, texts.select("group", "size"), tile_size),
        tile_size,
    )
    return pairs.select("low", "high", "similarity")
