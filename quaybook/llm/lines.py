"""Near-duplicate line removal by edit distance, using a deletion-neighbourhood join.

A variant of a line is what remains after deleting at most one character at each of ``max_edits`` marked positions. Two
lines share a variant if and only if their edit distance is within the bound. Each line is therefore compared only with
the earliest line that has the same variant, which avoids an all-pairs comparison.

A line has as many variants as characters, each nearly as long as the line. To keep the cost linear, long lines first go
through the same join with whole blocks deleted. This step loses no pairs: it drops lines that have no candidate match
and reduces the rest to their *core*, the block in which they differ from a candidate. Only built-in Spark functions are
used.
"""

from functools import reduce
from itertools import combinations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import let, alias_columns
from quaybook.llm.corpus import DOC_KEY, WORD_PATTERN, select_keyed_texts, stored
from quaybook.operators.joins import first_per_key, lookup_join, skew_join
from quaybook.sources.scratch import release_materialized

_LINE_KEY = [*DOC_KEY, "line_no"]
_SHORT_LINE_LENGTH = 24
_FIRST_BLOCKS, _LATER_BLOCKS = 2, 16


def _explode_lines(texts: DataFrame) -> DataFrame:
    numbered = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return numbered.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "digest", F.unhex(F.sha2("line", 256)).substr(1, 16)
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return text.substr(start + 1, end - start)


def _block_masks(num_blocks: int, max_edits: int) -> Column:
    """Enumerate the assignments of edits to blocks, with the cumulative length difference at each block's end."""
    length_deltas = list(
        product(
            *[range(-max_edits, max_edits + 1)] * (max_edits - 1), range(max_edits + 1)
        )
    )
    masks = product(combinations(range(num_blocks), max_edits), length_deltas)
    entries = ", ".join(
        f"array({', '.join(map(str, block_ids + deltas))})"
        for block_ids, deltas in masks
    )
    return F.expr(f"array({entries})")


def _delete_blocks(cores: DataFrame, num_blocks: int, max_edits: int) -> DataFrame:
    """Emit one row per way to delete ``max_edits`` blocks: ``key`` hashes the rest and ``core`` is the deleted text.

    Block boundaries are based on the length of the shorter line of a pair, so both lines split at matching positions.
    """
    core = F.col("core")
    mask = F.col("mask")
    shorter_length = F.col("shorter")
    masked = cores.withColumn("size", F.length(core)).withColumn(
        "mask", F.explode(_block_masks(num_blocks, max_edits))
    )
    masked = masked.withColumn(
        "shorter", F.col("size") - mask[2 * max_edits - 1]
    ).filter(shorter_length > _SHORT_LINE_LENGTH)

    def block_start(block: Column) -> Column:
        return (shorter_length.cast("long") * block / num_blocks).cast("int")

    key_parts = []
    deleted_parts = []
    end = F.lit(0)
    length_delta = F.lit(0)
    for edit in range(max_edits):
        start = block_start(mask[edit]) + length_delta
        key_parts += [mask[edit], _slice_text(core, end, start)]
        length_delta = mask[max_edits + edit]
        end = block_start(mask[edit] + 1) + length_delta
        deleted_parts.append(_slice_text(core, start, end))
    key = F.xxhash64(
        "key", shorter_length, *key_parts, _slice_text(core, end, F.col("size"))
    )
    return masked.withColumns({"key": key, "core": F.concat(*deleted_parts)}).select(
        *cores.columns
    )


def _deletion_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the hashed deletion variants of cores that are at most ``max_edits`` over the short-line limit."""
    core = F.col("core")
    edit_pos = F.shiftright("choice", 1)
    variants = cores.filter(
        F.length(core) <= _SHORT_LINE_LENGTH + max_edits
    ).withColumn("variant", F.col("key"))
    for _ in range(max_edits):
        # An even choice marks a position between characters; an odd choice deletes the character at that position.
        variants = variants.withColumn(
            "choice", F.explode(F.sequence(F.lit(0), 2 * F.length(core)))
        )
        suffix = F.substr(core, edit_pos + F.col("choice") % 2 + 1)
        variants = variants.withColumns(
            {"variant": F.xxhash64("variant", F.left(core, edit_pos)), "core": suffix}
        )
    return variants.select(
        "digest", "key", F.xxhash64("variant", core).alias("variant")
    )


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose key is shared by at least two distinct lines."""
    line_hash = F.xxhash64("digest")
    key_flags = df.groupBy(*keys).agg(
        (F.min(line_hash) != F.max(line_hash)).alias("shared")
    )
    return skew_join(df, key_flags.filter("shared").select(*keys), keys, "left_semi")


def _lines_to_cores(lines: DataFrame) -> DataFrame:
    return lines.select(
        "digest", *alias_columns(key=F.lit(0).cast("long"), core="line")
    )


def _find_candidate_lines(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the position and text of each distinct line that is short or shares a block-deletion key with another."""
    block_keys = _delete_blocks(
        _lines_to_cores(_explode_lines(texts)), _FIRST_BLOCKS * max_edits, max_edits
    )
    block_keys = stored(block_keys.select("digest", "key"))
    short_lines = first_occurrences.filter(
        F.col("size") <= _SHORT_LINE_LENGTH + max_edits
    ).select("digest")
    positions = first_occurrences.join(
        _filter_shared_keys(block_keys, ["key"])
        .select("digest")
        .union(short_lines)
        .distinct(),
        "digest",
        "left_semi",
    )
    candidates_by_doc = stored(
        positions.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct("line_no", "digest")).alias("wanted")
        )
    )
    release_materialized(block_keys)

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["line_no"]])
        )

    # The candidate set grows with the corpus, so use a sort-merge join regardless of input size.
    joined = texts.join(candidates_by_doc.hint("merge"), DOC_KEY)
    return stored(
        joined.select(
            *DOC_KEY, F.inline(let(F.split("text", "\n"), attach_line_text))
        ).distinct()
    )


def _within_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Check that the edit distance is at most ``max_distance``. Unlike ``levenshtein``, this runs in linear time."""
    if not max_distance:
        return left == right

    def matches_after_edit(position: Column) -> Column:
        suffix_pairs = (
            (F.substr(left, position + a), F.substr(right, position + b))
            for a, b in ((1, 1), (1, 0), (0, 1))
        )
        return reduce(
            or_,
            (_within_edit_distance(*pair, max_distance - 1) for pair in suffix_pairs),
        )

    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return (left == right) | let(
        F.array_position(char_matches, False).cast("int"), matches_after_edit
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the digests of lines that are within ``max_edits`` edits of an earlier, different line."""
    levels = [_lines_to_cores(candidates)]
    while not (
        long_cores := levels[-1].filter(F.length("core") > _SHORT_LINE_LENGTH)
    ).isEmpty():
        reduced_cores = _delete_blocks(
            long_cores, max(_LATER_BLOCKS // max_edits, 3 * max_edits), max_edits
        )
        levels.append(stored(_filter_shared_keys(reduced_cores, ["key"]).distinct()))
    keys = ["variant", "key"]
    variants = stored(
        _filter_shared_keys(
            _deletion_variants(reduce(DataFrame.union, levels), max_edits), keys
        )
    )
    positions = candidates.select("digest", F.struct(*_LINE_KEY).alias("place"))
    earliest = (
        variants.join(positions, "digest")
        .groupBy(*keys)
        .agg(F.min_by("digest", "place").alias("earliest"))
    )
    pairs = (
        skew_join(variants, earliest, keys)
        .filter("digest != earliest")
        .select("digest", "earliest")
        .distinct()
    )
    pairs = pairs.join(candidates.select("digest", "line"), "digest")
    pairs = lookup_join(
        pairs,
        candidates.select(*alias_columns(earliest="digest", earliest_line="line")),
        "earliest",
        "inner",
    )
    return stored(
        pairs.filter(
            _within_edit_distance(F.col("line"), F.col("earliest_line"), max_edits)
        ).select("digest")
    )


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Lines are split on line feeds and ordered by document, then by position. An earlier line counts even if it is itself
    removed. Lines that contain no word are always kept. Each additional edit multiplies the cost by about fifty.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the zero-based ``removed_lines`` for each
    row. Null or empty text counts as one blank line. Duplicate rows are treated as one document, empty input returns no
    rows, and other columns are ignored.
    """
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be 0, 1 or 2")
    texts = select_keyed_texts(documents)
    occurrences = stored(
        _explode_lines(texts).select(
            *_LINE_KEY, "digest", F.length("line").alias("size")
        )
    )
    retained = stored(first_per_key(occurrences, "digest", _LINE_KEY))
    if max_edits:
        retained = retained.join(
            _find_near_duplicates(
                _find_candidate_lines(texts, retained, max_edits), max_edits
            ),
            "digest",
            "left_anti",
        )
    duplicates = occurrences.join(retained, _LINE_KEY, "left_anti")
    duplicates = stored(
        duplicates.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        )
    )

    removed = F.coalesce("removed", F.array().cast("array<int>"))
    annotated = texts.join(duplicates, DOC_KEY, "left").select(
        "doc_id", *alias_columns(lines=F.split("text", "\n"), removed=removed)
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    return annotated.select(
        "doc_id",
        *alias_columns(
            text=F.array_join(
                F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)),
                "\n",
            ),
            n_lines=F.size("lines").cast("long"),
            n_removed=F.size("removed").cast("long"),
            removed_lines="removed",
        ),
    )
