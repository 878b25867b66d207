"""Test that the manifest matches a pure-Python Merkle tree and that its inclusion proofs detect every change."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length

from cohortlift.llm.manifest import (
    DEFAULT_FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from tests.builders import settings, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in DEFAULT_FIELDS
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, (group_idx, offset) in enumerate(
            divmod(pos, fanout) for pos in positions
        ):
            proofs[leaf_idx].append(
                (
                    "".join(sibling_groups[group_idx][:offset]),
                    "".join(sibling_groups[group_idx][offset + 1 :]),
                )
            )
        nodes, positions = [sha256(*siblings) for siblings in sibling_groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, fanout=8):
    """Return the expected (doc_id, leaf, subroot, root, proof) tuple for each row."""
    rows = sorted(
        rows,
        key=lambda r: [
            *((r[key] is not None, r[key]) for key in ("lang", "doc_id")),
            leaf_of(r),
        ],
    )
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row["lang"])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, shard)), fanout) for shard in shards]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row["doc_id"], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for shard, (subroot, leaf_proofs), subroot_proof in zip(
            shards, trees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(shard, leaf_proofs, strict=True)
    ]


def create_documents_df(spark, rows):
    return table(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def assert_matches_reference_manifest(documents_df, fanout=8):
    proof_rows = (
        build_manifest(documents_df, fanout=fanout)
        .proofs()
        .withColumn("folded", compute_root_from_proof("leaf"))
        .collect()
    )
    assert all(row.folded == row.root for row in proof_rows)
    entries = [(*row[:4], list(map(tuple, row.proof))) for row in proof_rows]
    assert sorted(entries, key=repr) == sorted(
        build_reference_manifest(documents_df.collect(), fanout), key=repr
    )


@pytest.mark.parametrize("fanout", [3, 8])
def test_matches_reference_for_varied_shard_sizes_across_partitions(spark, fanout):
    shard_sizes = {
        None: 2,
        "": 1,
        "Z": 8,
        "a": 9,
        "de": 64,
        "en": 65,
        "é": 1,
        "￿": 3,
        "😀": 200,
    }
    rows = [
        (7 * n - 300, f"Text {n}", lang, "web")
        for lang, size in shard_sizes.items()
        for n in range(size)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_reference_manifest(
            create_documents_df(spark, rows).repartition(5), fanout
        )


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    edge_case_rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "Long. " * 1_000_000])
    ]
    duplicate_id_rows = [
        (3, "one", "en"),
        (3, "another", "en"),
        (None, "no id", "en"),
        (None, None),
        (None, None),
    ]
    assert_matches_reference_manifest(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows + duplicate_id_rows)
        )
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    documents_df = create_documents_df(spark, [(1, "only", "en")])
    (entry,) = build_manifest(documents_df).proofs().collect()
    assert (entry.leaf, entry.subroot, entry.proof) == (entry.root, entry.root, [])
    empty_manifest = build_manifest(documents_df.limit(0))
    assert (empty_manifest.root, empty_manifest.audit(documents_df).collect()) == (
        None,
        [],
    )


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}", "en") for doc_id in range(12)] + [
        (11, "same id", "en"),
        (None, "", "de"),
    ]
    original_manifest = build_manifest(create_documents_df(spark, rows), fanout=4)
    original_manifest.save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert (
        manifest.root == original_manifest.root
        and manifest.root in (tmp_path / "manifest.json").read_text()
    )

    modified_df = create_documents_df(
        spark,
        [
            (0, "Text 0", "en"),
            (1, "text 1", "de"),
            *rows[3:],
            rows[5],
            (99, "new", "en"),
        ],
    )
    audit_df = manifest.audit(modified_df).withColumn(
        "is_gone", col("folded_root").isNull()
    )
    failed_rows = [(0, False, False), (1, False, False), (2, False, True)]
    verified_rows = [(doc_id, True, False) for doc_id in (*range(3, 12), 11)]
    assert values(audit_df, "doc_id", "verified", "is_gone") == [
        (None, True, False),
        *failed_rows,
        *verified_rows,
    ]
    assert values(manifest.unlisted(modified_df), "doc_id") == [0, 1, 99]


def build_test_manifest(spark, rows, **options):
    documents_df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return build_manifest(
        documents_df, **{"fields": ("doc_id", "lang", "text"), **options}
    )


def test_changes_since_diffs_releases_using_only_manifests(spark, tmp_path):
    unchanged_rows = [
        (doc_id, "de" if doc_id % 2 else "en", f"text {doc_id}")
        for doc_id in range(10, 40)
    ]
    old_rows = [
        (1, "en", "a"),
        (2, None, None),
        (3, "fr", "c"),
        (4, "en", "d"),
        (5, "en", "e"),
        (None, "en", "f"),
    ]
    new_rows = [
        (1, "en", "A"),
        (2, None, ""),
        (4, "es", "d"),
        (5, "en", "e"),
        (5, "en", "e"),
        (6, "en", "g"),
    ]
    build_test_manifest(spark, unchanged_rows + old_rows).save(f"{tmp_path}/earlier")
    old_manifest = Manifest.load(spark, f"{tmp_path}/earlier")
    new_manifest = build_test_manifest(spark, unchanged_rows + new_rows)
    assert dict(new_manifest.changes_since(old_manifest).collect()) == {
        **dict.fromkeys([1, 2, 4], "changed"),
        **dict.fromkeys([3, None], "removed"),
        **dict.fromkeys([5, 6], "added"),
    }


def test_changes_since_handles_identical_empty_and_incompatible_releases(spark):
    rows = [(doc_id, "en", "text") for doc_id in range(3)]
    full_manifest = build_test_manifest(spark, rows)
    empty_manifest = build_test_manifest(spark, [])
    assert (
        full_manifest.changes_since(
            build_test_manifest(spark, rows, fanout=2)
        ).collect()
        == []
    )
    assert dict(empty_manifest.changes_since(full_manifest).collect()) == dict.fromkeys(
        range(3), "removed"
    )
    with pytest.raises(ValueError, match="cannot be compared"):
        full_manifest.changes_since(
            build_test_manifest(spark, rows, fields=("doc_id",))
        )
