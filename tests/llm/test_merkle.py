"""Test the manifest against a reference Merkle tree built in plain Python."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quaybook.llm import merkle
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, assert_rows_equal
from tests.support import values

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(level: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the root and each leaf's inclusion proof: the left and right sibling digests at every level."""
    positions, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for proof, pos in zip(proofs, positions):
            group_start = pos - pos % fan_out
            proof.append(
                (
                    "".join(level[group_start:pos]),
                    "".join(level[pos + 1 : group_start + fan_out]),
                )
            )
        level = [
            digest(*level[group_start : group_start + fan_out])
            for group_start in range(0, len(level), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return level[0], proofs


def reference_audit(rows: list[tuple], tamper, fan_out: int = 3) -> list[tuple]:
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree([*map(plain_leaf, group)], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    audit_rows = []
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            node = plain_leaf(tamper(row))
            for left, right in proof + subroot_proof:
                node = digest(left, node, right)
            siblings_digest = digest(
                *(left + right for left, right in proof + subroot_proof)
            )
            audit_rows.append(
                (
                    row[0],
                    plain_leaf(row),
                    subroot,
                    root,
                    siblings_digest,
                    node,
                    node == root,
                )
            )
    return audit_rows


def make_source_rows(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009, source, "en", i, f"text\n{i}" * (i % 2))
        for i, source in enumerate(sources)
    ]


def assert_audit_matches_reference(spark, rows, config):
    # Deliberately corrupt the copy by removing its line feeds.
    documents_df = make_corpus(spark, rows, SCHEMA).withColumn(
        "copy", F.replace("text", F.lit("\n"))
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(("tree", "node", "position", "proof", "root"), F.lit(0))
    )
    expected = reference_audit(
        rows,
        lambda row: (*row[:-1], row[-1] and row[-1].replace("\n", "")),
        config.fan_out,
    )
    assert_rows_equal(
        merkle.audit_copies(documents_df, {"text": "copy"}, config), expected
    )


@pytest.mark.parametrize(("fan_out", "block_rows"), [(3, 9), (2, 16), (3, 4096)])
def test_audit_matches_reference_across_source_sizes_and_edge_cases(
    spark, as_if_large, fan_out, block_rows
):
    source_sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "é": 9,
        "￿": 10,
        "\U0001f600": 27,
        "+": 28,
        "hot": 83,
    }
    edge_case_rows = [
        (doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_audit_matches_reference(
        spark,
        make_source_rows(source_sizes) + edge_case_rows,
        merkle.MerkleTreeConfig(fan_out=fan_out, block_rows=block_rows),
    )


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, None, None, None, None)
    manifest_df = merkle.build_manifest(make_corpus(spark, [row], SCHEMA))
    assert values(manifest_df, "leaf", "subroot", "root", "proof") == [
        (digest("1:1----"),) * 3 + ([],)
    ]


def test_empty_table(spark):
    assert merkle.audit_copies(make_corpus(spark, [], SCHEMA), {}).collect() == []


def test_verifies_delivery_against_stored_manifest(spark, tmp_path):
    rows = [(doc_id, "web", "en", 1, f"text {doc_id}") for doc_id in range(5)]
    merkle.build_manifest(make_corpus(spark, rows, SCHEMA)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    # Simulate tampering: document 1 is modified, 2 is missing, 3 is duplicated, and 4 is modified along with its manifest entry.
    forged_row = (4, "web", "en", 1, "forged")
    delivered_df = make_corpus(
        spark,
        [rows[0], (1, "web", "de", 1, "text 1"), rows[3], rows[3], forged_row],
        SCHEMA,
    )
    tampered_manifest_df = manifest_df.replace(
        plain_leaf(rows[4]), plain_leaf(forged_row), "leaf"
    )
    report_df = merkle.verify_delivery(
        delivered_df, tampered_manifest_df, manifest_df.first()["root"]
    )
    expected = [
        (0, "verified"),
        (1, "missing"),
        (1, "unlisted"),
        (2, "missing"),
        (3, "repeated"),
        (4, "forged"),
    ]
    assert values(report_df, "doc_id", "status") == expected
