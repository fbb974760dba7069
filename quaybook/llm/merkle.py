"""Merkle manifest of a corpus: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. A node is stored on the row
of its first leaf, so on every level its siblings are at fixed row offsets. ``lag`` and ``lead`` fetch them, masked by
the node's child index and the size of its sibling group, and the parent hash is computed on the first child's row.

Each window partition holds one *block*: the leaves of a complete subtree of bounded size. The block roots are the
leaves of the next tier. A source of any size is therefore distributed over all tasks, and each tier needs one shuffle
of hashes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, as_column, alias_columns
from quaybook.llm.corpus import stored
from quaybook.operators.ordered import running_sums
from quaybook.sources.scratch import release_materialized

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_BLOCK_KEY = ["tree", "block"]


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns hashed into each leaf and the tree's fan-out. ``block_rows`` only limits window partition size."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 3
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if not 2 <= self.fan_out <= self.block_rows:
            raise ValueError("expected 2 <= fan_out <= block_rows")

    @property
    def strides(self) -> list[int]:
        """The row offset between adjacent nodes on each level of a block."""
        powers = (self.fan_out**level for level in range(self.block_rows.bit_length()))
        return [stride for stride in powers if stride * self.fan_out <= self.block_rows]

    @property
    def block(self) -> int:
        """The number of leaves in a full block."""
        return self.strides[-1] * self.fan_out


def _sha256_concat(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))


def leaf_hash(fields: Sequence[ColumnOrName]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (as_column(field).cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _sha256_concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed))


def root_from_proof(leaf: ColumnOrName, proof: ColumnOrName = "proof") -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        as_column(leaf),
        lambda node, step: _sha256_concat(step["before"], node, step["after"]),
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, level by level and left to right."""
    return _sha256_concat(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        )
    )


def _add_node_positions(nodes: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add each node's zero-based ``position`` in its ``tree``, and the tree's ``width``."""
    counted = running_sums(
        nodes.withColumn("nodes", F.lit(1)), ["tree"], order, ["nodes"]
    )
    return counted.select(
        *nodes.columns,
        *alias_columns(position=F.col("running_nodes") - 1, width="total_nodes"),
    )


def _build_block_subtrees(nodes: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Add each node's ``block`` and ``proof`` up to the block root. ``top`` holds that root on a block's first row."""
    position = F.col("position")
    top = F.col("top")
    fan_out = config.fan_out
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(position)
    df = nodes.withColumns(
        {"block": _integer_divide(position, config.block), "top": F.col("node")}
    )
    for stride in config.strides:
        index = _integer_divide(position, stride)
        width = _integer_divide(F.col("width") + stride - 1, stride)
        child_index = index % fan_out
        group_size = F.least(F.lit(fan_out), width - index + child_index)
        before = (
            F.when(
                child_index >= offset, F.lag(top, offset * stride).over(block_window)
            )
            for offset in range(fan_out - 1, 0, -1)
        )
        after = (
            F.when(
                child_index + offset < group_size,
                F.lead(top, offset * stride).over(block_window),
            )
            for offset in range(1, fan_out)
        )
        siblings = F.struct(
            *alias_columns(
                before=F.concat_ws("", *before), after=F.concat_ws("", *after)
            )
        )
        df = df.withColumn(
            f"step{stride}", F.when((position % stride == 0) & (width > 1), siblings)
        )
        parent = F.when(
            position % (stride * fan_out) == 0,
            _sha256_concat(top, F.col(f"step{stride}.after")),
        )
        df = df.withColumn("top", F.when(width == 1, top).otherwise(parent))
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    steps = (
        F.last(f"step{stride}", ignorenulls=True).over(running_window)
        for stride in config.strides
    )
    df = df.select(*nodes.columns, "block", "top", F.array(*steps).alias("proof"))
    return df.withColumn("proof", F.array_compact("proof"))


def _add_proofs(
    nodes: DataFrame,
    config: MerkleTreeConfig,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the full ``proof`` and the ``roots`` along its path to nodes that have positions.

    ``add_root_proofs`` adds the same two columns to the tree roots.
    """
    subtrees = _build_block_subtrees(nodes, config)
    next_tier = alias_columns(
        position="block",
        width=_integer_divide(F.col("width") + config.block - 1, config.block),
        node="top",
    )
    block_roots = stored(
        subtrees.filter(F.col("position") % config.block == 0).select(
            "tree", *next_tier
        )
    )
    upper_proofs = (
        add_root_proofs(block_roots)
        if block_roots.filter("width > 1").isEmpty()
        else _add_proofs(block_roots, config, add_root_proofs)
    )
    upper_proofs = stored(
        upper_proofs.select(
            "tree", "roots", *alias_columns(block="position", upper="proof")
        )
    )
    # The rows are already partitioned and sorted by block, so a sort-merge join avoids reshuffling them.
    joined = subtrees.join(upper_proofs.hint("merge"), _BLOCK_KEY)
    return joined.select(
        *nodes.columns, "roots", F.concat("proof", "upper").alias("proof")
    )


def _as_root(roots: DataFrame) -> DataFrame:
    return roots.withColumns(
        {"roots": F.array("node"), "proof": F.array().cast(_PROOF_TYPE)}
    )


def build_manifest(
    documents: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
    **extra_columns: Column,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``position`` in it, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Each source's leaves are sorted by ``doc_id``. While a level has more than one node, each group of ``fan_out`` nodes
    is replaced by the SHA-256 of their hexadecimal digests. This includes the last group, even if it has only one node.
    Subroots are sorted bytewise by source. A proof has one step per level, holding the sibling digests ``before`` and
    ``after`` the node. ``extra_columns`` are additional small columns to pass through to the result.

    Nulls hash differently from empty strings. The null source sorts first and null ids sort last. Ties on id are broken
    by leaf hash, and each duplicate row gets its own leaf. Texts are hashed in full and never shuffled. Empty input
    returns no rows, and columns not in ``config.fields`` are ignored.
    """

    def build_top_level_tree(subroots: DataFrame) -> DataFrame:
        nodes = _add_node_positions(
            subroots.select("node", *alias_columns(source_tree="tree", tree=F.lit(""))),
            ["source_tree"],
        )
        subroot_columns = alias_columns(
            tree="source_tree",
            position=F.lit(0).cast("long"),
            roots=F.concat(F.array("node"), "roots"),
        )
        return _add_proofs(nodes, config, _as_root).select("proof", *subroot_columns)

    source = F.col("source").cast("string")
    row = F.struct(
        *alias_columns(
            doc_id=F.col("doc_id").cast("long"), source=source, **extra_columns
        )
    )
    tree = F.coalesce(F.concat(F.lit("+"), source), F.lit(""))
    # The input partition id is the final tiebreaker, so heavily duplicated rows do not cause skew.
    columns = alias_columns(
        tree=tree, node=leaf_hash(config.fields), row=row, origin=F.spark_partition_id()
    )
    leaves = stored(documents.select(*columns))
    numbered = _add_node_positions(
        leaves, [F.asc_nulls_last("row.doc_id"), "node", "origin"]
    ).drop("origin")
    release_materialized(leaves)
    digests = alias_columns(
        leaf="node", subroot=F.col("roots")[0], root=F.col("roots")[1]
    )
    return _add_proofs(numbered, config, build_top_level_tree).select(
        "row.doc_id",
        "row.source",
        "position",
        *digests,
        "proof",
        *(f"row.{name}" for name in extra_columns),
    )


def audit_copies(
    documents: DataFrame,
    copy_columns: Mapping[str, str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Verify copies of fields against the originals. ``copy_columns`` maps a field to the column holding its copy.

    Returns each row's ``doc_id``, the original's ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the
    ``folded_root`` recomputed from the copy and that proof, and a ``verified`` flag. Nulls, duplicates and empty input
    are handled as in :func:`build_manifest`.
    """
    copy_hash = leaf_hash([copy_columns.get(field, field) for field in config.fields])
    audited = build_manifest(documents, config, copy=copy_hash).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        *alias_columns(
            proof_sha256=proof_digest(), folded_root=root_from_proof("copy")
        ),
    )
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_delivery(
    delivered: DataFrame,
    manifest: DataFrame,
    root: str,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Reconcile delivered documents with a stored manifest, trusting only ``root``.

    For each distinct row in either table, returns ``doc_id``, ``leaf``, the ``listed`` and ``delivered`` counts, and a
    ``status``: ``unlisted`` (altered or added), ``forged`` (a proof does not match the root), ``missing``,
    ``repeated`` or ``verified``. A row removed from both tables is not detected; recompute the root to check for that.
    """
    listed_count = F.col("listed")
    delivered_count = F.col("delivered")
    manifest_leaves = manifest.select(
        "doc_id", "leaf", root_from_proof("leaf").eqNullSafe(root).alias("proven")
    )
    delivered_leaves = delivered.select(
        *alias_columns(
            doc_id=F.col("doc_id").cast("long"), leaf=leaf_hash(config.fields)
        )
    )
    aggregates = alias_columns(
        listed=F.count("proven"),
        delivered=F.count_if(F.isnull("proven")),
        proven=F.bool_and("proven"),
    )
    reconciled = (
        manifest_leaves.unionByName(delivered_leaves, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(*aggregates)
    )
    status = (
        F.when(listed_count == 0, "unlisted")
        .when(~F.col("proven"), "forged")
        .when(delivered_count < listed_count, "missing")
        .when(delivered_count > listed_count, "repeated")
        .otherwise("verified")
    )
    return reconciled.withColumn("status", status).drop("proven")
