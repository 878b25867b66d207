"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each row is hashed into a leaf. The leaves of each language, ordered by id, form a tree whose root is that language's
subroot, and the subroots form a second tree that yields the overall root. Given a trusted root, a document can be
verified from its proof alone, and two releases differ in a language if and only if that language's subroots differ.

Each tree level is built with one aggregation that pivots the children into slot columns on their parent's row. The
parent's digest is the hash of all slot columns, and a child's siblings are the slot columns other than its own. Proofs
are then propagated top-down with one join per level. Group size is bounded by the fanout regardless of how large a
language is, and texts are never shuffled.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from cohortlift.operators.joins import (
    skew_aware_join,
    mark_hot_keys,
    prune_if_broadcastable,
)
from cohortlift.operators.ranking import with_row_position
from cohortlift.session import build_session, materialize
from cohortlift.sources import files

FANOUT = 8
DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A proof has one step per level, from the leaf up. Each step holds the concatenated left and right sibling digests.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def digest(*parts: Column | str) -> Column:
    """Return the lower-case hex SHA-256 of the concatenated parts, skipping nulls."""
    return sha2(concat_ws("", *parts), 256)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return a row's digest. Fields are serialised as ``<bytes>:<value>``, or ``-`` if null, to avoid ambiguity."""
    values = [col(field).cast("string") for field in fields]
    return digest(
        *(
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
    )


def compute_root_from_proof(leaf: str, proof: str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. The result is null if the leaf is null."""
    root = aggregate(
        proof, col(leaf), lambda acc, step: digest(step["left"], acc, step["right"])
    )
    return when(col(leaf).isNotNull(), root)


@dataclass(frozen=True, eq=False)
class Manifest:
    """A compact Merkle manifest in which sibling leaves share their parent's proof.

    Attributes:
        leaves: One row per document, with ``doc_id``, ``leaf`` and its location (``tree`` and ``position``).
        parents: One row per parent of leaves, with its location, slot columns, ``proof``, ``subroot`` and ``root``.
        fields: The columns hashed into each leaf.
        fanout: The maximum number of children per node.
    """

    leaves: DataFrame
    parents: DataFrame
    fields: Sequence[str]
    fanout: int

    @property
    def root(self) -> str | None:
        """The root digest that commits to all rows, or ``None`` if the manifest is empty."""
        return next((root for (root,) in self.parents.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof`` for every document."""
        return self._with_proofs(self.leaves)

    def audit(self, documents: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with a ``folded_root`` recomputed from the current documents and a ``verified`` flag.

        An entry is verified if any current row still hashes to its leaf. Otherwise the root is recomputed from the
        unlisted row with the same id, using the smallest leaf if there are several. If there is no such row, the
        document has been deleted and its ``folded_root`` is null.
        """
        current_leaves = materialize(_build_leaves(documents, self.fields).distinct())
        changed = (
            self._unlisted(current_leaves)
            .groupBy("doc_id")
            .agg(F.min("leaf").alias("changed_leaf"))
        )
        leaf_lookup = current_leaves.select("leaf", col("leaf").alias("same_leaf"))
        entries = mark_hot_keys(mark_hot_keys(self.leaves, "leaf"), "doc_id")
        entries = skew_aware_join(
            skew_aware_join(entries, leaf_lookup, ["leaf"]), changed, ["doc_id"]
        )
        return (
            self._with_proofs(
                entries.withColumn("found_leaf", coalesce("same_leaf", "changed_leaf")),
                "found_leaf",
            )
            .withColumn("folded_root", compute_root_from_proof("found_leaf"))
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("found_leaf")
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of distinct rows that are not in the manifest (changed or added rows)."""
        return self._unlisted(_build_leaves(documents, self.fields).distinct())

    def changes_since(self, previous: Self) -> DataFrame:
        """Return each ``doc_id`` that differs from a previous release, with its ``change``: added, removed or changed.

        Neither release's texts are needed, and languages whose subroot is unchanged are skipped. Rows are not
        deduplicated, so an extra copy of a row is an addition. Null ids are grouped as a single id.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError(
                f"leaves of the fields {self.fields} cannot be compared with those of {previous.fields}"
            )
        subroots = (
            release.parents.select("tree", "subroot").distinct()
            for release in (self, previous)
        )
        changed_trees = _diff_key_counts(
            _union_with_sign(*subroots), "tree", "subroot"
        ).select("tree")
        leaf_diff = _diff_key_counts(
            prune_if_broadcastable(
                _union_with_sign(self.leaves, previous.leaves), changed_trees
            ),
            "doc_id",
            "leaf",
        )
        change = (
            when(F.min("surplus") > 0, "added")
            .when(F.max("surplus") < 0, "removed")
            .otherwise("changed")
        )
        return leaf_diff.groupBy("doc_id").agg(change.alias("change"))

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The root goes to ``manifest.json``, which is written last."""
        spark = self.leaves.sparkSession
        self.leaves.write.parquet(f"{folder}/leaves")
        self.parents.write.parquet(f"{folder}/parents")
        root = self._read(spark, folder, self.fields, self.fanout).root
        metadata = {"root": root, "fields": list(self.fields), "fanout": self.fanout}
        files.write_json_atomic(spark, f"{folder}/manifest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a manifest written by :meth:`save`."""
        metadata = files.read_json(spark, f"{folder}/manifest.json")
        return cls._read(spark, folder, metadata["fields"], metadata["fanout"])

    @classmethod
    def _read(
        cls, spark: SparkSession, folder: str, fields: Sequence[str], fanout: int
    ) -> Self:
        return cls(
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/parents"),
            fields,
            fanout,
        )

    def _with_proofs(self, entries: DataFrame, *kept: str) -> DataFrame:
        proofs_df = _propagate_proofs(entries, self.parents, self.fanout)
        return proofs_df.select("doc_id", "leaf", "subroot", "root", "proof", *kept)

    def _unlisted(self, current_leaves: DataFrame) -> DataFrame:
        return current_leaves.join(
            self.leaves.select("leaf").distinct(), "leaf", "left_anti"
        ).select("doc_id", "leaf")


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    shard_by: str = "lang",
    fanout: int = FANOUT,
) -> Manifest:
    """Build a manifest over the ``fields`` of all rows, with one subroot per value of ``shard_by``.

    Each consecutive group of ``fanout`` nodes is hashed into a parent until one node remains; the last group may be
    smaller, even a single node. A single-node tree is its own subroot or root. Subroots are ordered by shard value,
    nulls first. Every row gets a leaf, including duplicates: null ids sort first, and rows with the same id are ordered
    by leaf. Null and empty texts hash differently, and long texts are hashed in full. Other columns are ignored, and
    empty input gives a manifest with no root.
    """
    if fanout < 2:
        raise ValueError(f"a node needs room for at least two children, not {fanout}")

    def add_root_proof(node: DataFrame) -> DataFrame:
        return node.withColumns(
            {"proof": array().cast(PROOF_TYPE), "root": col("digest")}
        )

    def add_subroot_proofs(nodes: DataFrame) -> DataFrame:
        subroots = with_row_position(
            nodes.select(struct("*").alias("node"), "tree", "digest"), ["tree"]
        )
        proofs_df = _with_proofs(
            subroots.withColumn("tree", lit(0)), fanout, add_root_proof
        )
        return proofs_df.select(
            "node.*", "proof", col("digest").alias("subroot"), "root"
        )

    hashed = materialize(
        _build_leaves(
            documents, fields, struct(col(shard_by).alias("shard")).alias("tree")
        )
    )
    leaves = with_row_position(hashed, ["doc_id", "leaf"], within=["tree"])
    parents = _build_parent_level(leaves.withColumnRenamed("leaf", "digest"), fanout)
    return Manifest(
        leaves, _with_proofs(parents, fanout, add_subroot_proofs), fields, fanout
    )


def _build_leaves(
    documents: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return documents.select("doc_id", leaf_digest(fields).alias("leaf"), *extra_columns)


def _union_with_sign(current: DataFrame, previous: DataFrame) -> DataFrame:
    return current.withColumn("sign", lit(1)).unionByName(
        previous.withColumn("sign", lit(-1))
    )


def _diff_key_counts(signed_df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys whose row counts differ between two releases, with current minus previous as ``surplus``."""
    return (
        signed_df.groupBy(*keys)
        .agg(F.sum("sign").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def _slot_columns(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def _parent_position(fanout: int) -> Column:
    return expr(f"position DIV {fanout}")


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the next level up, pivoting children into slot columns. A completed tree's root digest is passed through."""
    slot = col("position") % fanout
    width = col("group_size")
    columns = [
        F.max(when(slot == i, col("digest"))).alias(name)
        for i, name in enumerate(_slot_columns(fanout))
    ]
    return materialize(
        nodes.groupBy("tree", _parent_position(fanout).alias("position"), "group_size")
        .agg(*columns)
        .withColumn(
            "digest",
            when(width > 1, digest(*_slot_columns(fanout))).otherwise(col("slot_0")),
        )
        .withColumn("group_size", ceil(width / fanout))
    )


def _with_proofs(
    nodes: DataFrame, fanout: int, add_root_proofs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build each tree up to its root, apply ``add_root_proofs`` to the roots, then propagate the proofs back down."""
    levels = [nodes]
    max_width = nodes.agg(F.max("group_size")).first()[0] or 0
    while fanout ** (len(levels) - 1) < max_width:
        levels.append(_build_parent_level(levels[-1], fanout))
    proofs_df = add_root_proofs(levels.pop())
    for children in reversed(levels):
        proofs_df = _propagate_proofs(children, proofs_df, fanout)
    return proofs_df


def _propagate_proofs(
    children: DataFrame, parents: DataFrame, fanout: int
) -> DataFrame:
    """Add each child's proof: the sibling digests from its parent's slot columns, followed by the parent's proof."""
    root_cols = [name for name in ("subroot", "root") if name in parents.columns]
    parent = struct(*_slot_columns(fanout), "proof", *root_cols).alias("parent")
    child_slot = col("position") % fanout
    slots = [col("parent")[name] for name in _slot_columns(fanout)]
    step = struct(
        concat_ws(
            "",
            *(when(child_slot > slot, sibling) for slot, sibling in enumerate(slots)),
        ).alias("left"),
        concat_ws(
            "",
            *(when(child_slot < slot, sibling) for slot, sibling in enumerate(slots)),
        ).alias("right"),
    )
    proof = when(col("group_size") > 1, concat(array(step), "parent.proof")).otherwise(
        col("parent.proof")
    )
    return (
        children.withColumn("parent_position", _parent_position(fanout))
        .join(
            parents.select("tree", col("position").alias("parent_position"), parent),
            ["parent_position", "tree"],
        )
        .select(
            *children.columns,
            proof.alias("proof"),
            *(col("parent")[name].alias(name) for name in root_cols),
        )
    )


def main(documents_path: str, output_path: str) -> None:
    """Build a manifest for the documents and write it to a new folder."""
    build_manifest(build_session().read.parquet(documents_path)).save(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
