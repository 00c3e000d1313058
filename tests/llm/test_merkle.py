"""Test the manifest against a reference Merkle tree built level by level from Python lists."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldmetrics.llm import merkle, queries
from fieldmetrics.llm.merkle import DOCUMENT_FIELDS, MerkleTreeConfig, build_manifest
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.corpus import make_edge_case_documents, read_stored_rows, table
from tests.sessions import MULTI_PARTITION_CONF, settings

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def digest(texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    values = [dict(zip(COLUMNS, row)).get(name) for name in DOCUMENT_FIELDS]
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple]]]:
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            siblings = sibling_groups[position // fan_out]
            offset = position % fan_out
            proof.append((siblings[:offset], siblings[offset + 1 :]))
        nodes, positions = list(map(digest, sibling_groups)), [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return the ID, leaf hash, subroot, root and inclusion proof for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(plain_leaf, rows_by_lang[lang])), fan_out)
        for lang in langs
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row[0], plain_leaf(row), subroot, root, proof + upper_proof)
        for lang, (subroot, proofs), upper_proof in zip(langs, trees, upper_proofs)
        for row, proof in zip(rows_by_lang[lang], proofs)
    ]


def listed(manifest) -> list[tuple]:
    return [(*row[:4], list(map(tuple, row.proof))) for row in manifest.collect()]


def test_query_matches_reference_manifest(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", *COLUMNS)
    assert_rows_equal(
        listed(queries.document_manifest(spark, sample_dir)), reference_manifest(rows)
    )


@pytest.mark.parametrize(
    "shape",
    [MerkleTreeConfig(), MerkleTreeConfig(3, 2), MerkleTreeConfig(8, 1)],
    ids=str,
)
def test_manifest_handles_edge_case_rows_and_boundary_group_sizes(spark, shape):
    sizes = {
        None: 2,
        "": 1,
        "a": 8,
        "B": 9,
        "é": 64,
        "￿": 65,
        "\U0001f525": 10,
        "x": 3,
        "y": 28,
        "z": 513,
    }
    rows = [
        (n * 7919 % 1000 - 5, f"text {n}", lang, "", n)
        for lang in sizes
        for n in range(sizes[lang])
    ]
    rows += [
        (*row, "odd") for row in [*make_edge_case_documents(), (3, "shares an id")]
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        manifest = build_manifest(table(spark, "documents", rows), shape=shape)
        assert_rows_equal(listed(manifest), reference_manifest(rows, shape.fan_out))
    assert "Join" not in get_executed_plan(manifest)


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    leaf = plain_leaf((1, "a", "en"))
    assert_rows_equal(
        build_manifest(table(spark, "documents", [(1, "a", "en")])),
        [(1, leaf, leaf, leaf, [])],
    )
    assert build_manifest(table(spark, "documents", [])).isEmpty()


def test_audit_verifies_only_unmodified_copies(spark):
    docs = table(
        spark,
        "documents",
        [(n, ["Up", "down", None][n % 3], "ab"[n % 2]) for n in range(40)],
    )
    audited = merkle.audit_copies(docs, [*DOCUMENT_FIELDS[:-1], F.lower("text")])
    assert_rows_equal(
        audited.select("doc_id", "verified"), [(n, n % 3 > 0) for n in range(40)]
    )


def test_stored_manifest_verifies_subset_and_detects_tampering(spark, tmp_path):
    rows = [(n, f"text {n}", "en") for n in range(20)]
    build_manifest(table(spark, "documents", rows)).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    # The tampered rows, and the forged manifest entry for one of them, are synthetic test data.
    rows_to_verify = [
        rows[1],
        rows[1],
        (2, "altered", "en"),
        (3, "forged", "en"),
        (99, "added", "en"),
    ]
    forged_manifest = manifest.replace(
        plain_leaf(rows[3]), plain_leaf(rows_to_verify[3]), "leaf"
    )
    actual = merkle.verify(
        table(spark, "documents", rows_to_verify),
        forged_manifest,
        manifest.first().root,
    )
    assert_rows_equal(
        actual, [(1, True), (1, True), (2, False), (3, False), (99, False)]
    )
