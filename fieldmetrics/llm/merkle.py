"""A Merkle tree over a dataset, with an inclusion proof for every row.

Each group of rows, such as a language, has its own tree, and the groups' subroots are the leaves of a
top-level tree. Digests are lowercase hex SHA-256, and each parent hashes its children's concatenated digests.

A leaf's rank, written in base ``fan_out``, encodes its path from the root. Leaves that share all but
the last few digits form a *block*. Those digits are aggregated one at a time, each step nesting the
children in their parent, until a block is a single row containing its whole subtree. The blocks become
the leaves of the next tier. Proofs are generated by exploding the nested rows, so no joins are needed
and no row or task holds more than one block, regardless of group size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column
from fieldmetrics.operators.ordering import running_total
from fieldmetrics.session import get_shuffle_partitions
from fieldmetrics.storage import materialize, materialize_with_cleanup

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The left and right sibling digests at each level, ordered from leaf to root.
_PROOF_TYPE = "array<struct<left array<string>, right array<string>>>"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The number of children per node and levels per block. Only ``fan_out`` affects the digests."""

    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a node has room for at least two children, and a block has at least one level"
            )


def leaf_digest(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [as_column(field).cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return _sha256_concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed])


def build_manifest(
    docs: DataFrame,
    fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS,
    group_by: ColumnOrName = "lang",
    shape: MerkleTreeConfig = MerkleTreeConfig(),
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``carried`` passthrough columns.

    Leaves are sorted by ``doc_id`` within each group, and subroots by group. Each level hashes chunks of
    ``fan_out`` nodes, even a final chunk of one, until one node remains; a group's only leaf is its subroot.
    A proof lists the ``left`` and ``right`` siblings at each level up to the root.

    Every row is a leaf, and its full text is hashed; null and empty values hash differently. Null IDs and the
    null group sort first, and duplicate IDs are ordered by leaf digest. Other columns are ignored.
    Empty input has no root and returns no rows.
    """
    passthrough_columns = [value.alias(name) for name, value in (carried or {}).items()]
    leaves = docs.select(
        as_column(group_by).alias("group"),
        leaf_digest(fields).alias("digest"),
        F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"), *passthrough_columns
        ).alias("cargo"),
    )
    group_tiers = _build_tiers(leaves, [F.col("cargo.doc_id"), F.col("digest")], shape)
    subroots = group_tiers[-1].select(
        F.lit(0).alias("group"), "node.digest", F.col("group").alias("cargo")
    )
    top_tiers = _build_tiers(subroots, [F.col("cargo")], shape)

    root_context = F.struct(
        F.col("node.digest").alias("root"), F.array().cast(_PROOF_TYPE).alias("proof")
    )
    group_proofs = _propagate_proofs(
        top_tiers, top_tiers[-1].select("group", root_context.alias("above")), shape
    )
    group_context = F.col("above").withField("subroot", F.col("node.digest"))
    leaf_proofs = _propagate_proofs(
        group_tiers,
        group_proofs.select(
            F.col("node.cargo").alias("group"), group_context.alias("above")
        ),
        shape,
    )
    return leaf_proofs.select(
        "node.cargo.doc_id",
        F.col("node.digest").alias("leaf"),
        "above.subroot",
        "above.root",
        "above.proof",
        *[F.col("node.cargo")[name].alias(name) for name in carried or {}],
    )


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        as_column(leaf),
        lambda acc, step: _sha256_concat(step["left"], acc, step["right"]),
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _sha256_concat(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        )
    )


def audit_copies(
    docs: DataFrame,
    copied_fields: Sequence[ColumnOrName],
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Build the manifest and verify each row's ``copied_fields`` against its original fields.

    Adds ``folded_root`` (the root recomputed from the copy's digest and the original's proof) and ``verified``.
    """
    manifest = build_manifest(
        docs, shape=shape, carried={"copy": leaf_digest(copied_fields)}
    )
    recomputed = manifest.withColumn(
        "folded_root", compute_root_from_proof("copy")
    ).drop("copy")
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Check each row's inclusion under ``root`` using a stored manifest, returning ``doc_id`` and ``verified``.

    Only the root has to be trusted: a manifest entry is used only if its proof reproduces it. ``docs`` may be
    any subset of the dataset, and duplicate rows each get a result. Texts and proofs aren't shuffled.
    """
    valid_leaves = manifest.filter(compute_root_from_proof("leaf") == root).select(
        "leaf", F.lit(True).alias("verified")
    )
    leaves = docs.select(
        F.col("doc_id").cast("bigint"), leaf_digest(fields).alias("leaf")
    )
    return (
        leaves.join(valid_leaves.distinct(), "leaf", "left")
        .select("doc_id", "verified")
        .fillna(False)
    )


def _build_tiers(
    leaves: DataFrame, order_by: Sequence[Column], shape: MerkleTreeConfig
) -> list[DataFrame]:
    """Materialize the tiers of blocks bottom-up. The last tier has one block per group, whose node is its root."""

    def build_leaf_tier() -> DataFrame:
        # Materialize first because sorting reads its input twice.
        materialized = materialize(leaves).withColumn("one", F.lit(1))
        ranked = running_total(materialized, "one", order_by, "rank", ["group"])
        return _blocks(ranked.withColumn("rank", F.col("rank") - 1), shape)

    tiers = [materialize_with_cleanup(leaves.sparkSession, build_leaf_tier)]
    max_block_id = tiers[0].agg(F.max("block")).first()[0]
    while max_block_id:
        roots = tiers[-1].selectExpr(
            "`group`", "block AS rank", "node.digest", "block AS cargo"
        )
        tiers.append(materialize(_blocks(roots, shape)))
        max_block_id //= shape.fan_out**shape.block_levels
    return tiers


def _blocks(ranked: DataFrame, shape: MerkleTreeConfig) -> DataFrame:
    """Aggregate to one row per ``group`` and ``block``, with its subtree as ``node``, using a single shuffle."""

    def ancestor_rank(levels: int) -> Column:
        return F.call_function("div", F.col("rank"), F.lit(shape.fan_out**levels))

    digits = {
        f"digit{level}": ancestor_rank(level) % shape.fan_out
        for level in range(shape.block_levels)
    }
    nodes = ranked.withColumns(
        {
            **digits,
            "block": ancestor_rank(shape.block_levels),
            "node": F.struct("digest", "cargo"),
        }
    ).repartition("group", "block")
    path_columns = [*digits, "block"]
    while len(path_columns) > 1:
        lowest_digit, *path_columns = path_columns
        children = F.sort_array(F.collect_list(F.struct(lowest_digit, "node")))["node"]
        parents = nodes.groupBy("group", *path_columns).agg(children.alias("children"))
        # Ranks are contiguous, so if the first parent has a single child, that child is the only node left.
        is_root = (F.size("children") == 1) & (F.greatest(F.lit(0), *path_columns) == 0)
        digests = F.col("children.digest")
        digest = F.when(is_root, digests[0]).otherwise(_sha256_concat(digests))
        nodes = parents.select(
            "group",
            *path_columns,
            F.struct(digest.alias("digest"), "children").alias("node"),
        )
    return nodes


def _propagate_proofs(
    tiers: Sequence[DataFrame], roots: DataFrame, shape: MerkleTreeConfig
) -> DataFrame:
    """Propagate the proof context (``above``) from each group's root down to each leaf ``node``."""
    block_contexts = roots.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(tiers):
        combined = blocks.unionByName(block_contexts, allowMissingColumns=True)
        # Proofs are far larger than their source blocks, so set the partition count to prevent AQE coalescing.
        repartitioned = combined.repartition(
            get_shuffle_partitions(combined.sparkSession), "group", "block"
        )
        nodes = (
            (repartitioned if blocks is tiers[0] else combined)
            .groupBy("group", "block")
            .agg(
                *[
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("node", "above")
                ]
            )
        )
        for _ in range(shape.block_levels):
            nodes = nodes.select(
                "group", F.inline(F.transform("node.children", _extend_proof))
            )
        block_contexts = nodes.select(
            "group", F.col("node.cargo").alias("block"), "above"
        )
    return nodes


def _extend_proof(child: Column, place: Column) -> Column:
    """Return the child of ``node`` at index ``place``, with its siblings prepended to the parent's proof."""
    digests = F.col("node.children.digest")
    parent_proof = F.col("above.proof")
    step = F.struct(
        F.slice(digests, 1, place).alias("left"),
        F.slice(digests, place + 2, F.size(digests)).alias("right"),
    )
    is_root = child["digest"] == F.col("node.digest")
    child_proof = F.when(is_root, parent_proof).otherwise(
        F.concat(F.array(step), parent_proof)
    )
    child_context = F.col("above").withField("proof", child_proof)
    return F.struct(child.alias("node"), child_context.alias("above"))


def _sha256_concat(*columns: Column) -> Column:
    return F.sha2(F.concat_ws("", *columns), 256)
