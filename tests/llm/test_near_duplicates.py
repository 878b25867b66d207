"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, least

from cohortlift.llm import near_duplicates
from cohortlift.llm.near_duplicates import (
    find_split_points,
    connected_components,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = [
        (
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def generate_mixed_corpus():
    edit_chain = [generate_text(1, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    borderline_texts = [
        apply_random_edits(generate_text(seed, 60), n_edits, seed + n_edits)
        for seed in range(10, 25)
        for n_edits in range(7)
    ]
    # With two-word shingles, the Jaccard similarity is exactly 0.8 for the first pair and 0.75 for the second.
    threshold_texts = ["a b c d e f", "A B c d e", "p q r s t", "p q r s"]
    long_texts = [
        generate_text(2, 60_000),
        apply_random_edits(generate_text(2, 60_000), 500, 0),
    ]
    texts = [
        *edit_chain,
        *borderline_texts,
        *threshold_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
        "x x x",
        "x x",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, width):
    texts = generate_mixed_corpus()
    clusters_df = cluster_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), shingle_words=width
    )
    assert values(clusters_df) == brute_force_near_duplicates(texts, width)


def test_group_exceeding_region_size_matches_brute_force(spark):
    base_text = generate_text(3, 80)
    texts = [
        *(apply_random_edits(base_text, 1 + i % 8, i) for i in range(400)),
        *[apply_random_edits(base_text, 1, 0)] * 200,
    ]
    texts += [
        f"{generate_text(5, 80)} {generate_text(100 + i, 4 + i % 40)}"
        for i in range(120)
    ]
    clusters_df = cluster_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        shingle_words=2,
        region_documents=16,
    )
    assert values(clusters_df) == brute_force_near_duplicates(texts, 2)


def generate_templated_texts(count, phrases):
    """Generate texts that share a 150-word template, each followed by six 10-word phrases from a common pool."""
    rng = random.Random(0)
    phrase_pool = [generate_text(1000 + i, 10) for i in range(phrases)]
    return [
        " ".join([generate_text(9, 150), *rng.sample(phrase_pool, 6)])
        for _ in range(count)
    ]


def test_prefix_filter_keeps_all_similar_pairs_of_templated_texts(spark):
    texts = generate_templated_texts(300, phrases=40)
    shingle_sets = [
        set(zip(words, words[1:], strict=False)) for words in map(words_of, texts)
    ]
    shingle_ids = {shingle: i for i, shingle in enumerate(set().union(*shingle_sets))}
    rows = [
        (doc_id, len(shingles), doc_id, [shingle_ids[shingle] for shingle in shingles])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, component_id long, shingles array<long>"
    )
    members_df = near_duplicates.build_prefix_filter_groups(
        shingles_df.drop("shingles"), shingles_df.select("doc_id", "shingles"), 75
    )
    groups_by_doc = {
        doc_id: set(group_ids)
        for doc_id, group_ids in members_df.groupBy("doc_id")
        .agg(collect_list("group"))
        .collect()
    }
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 20 and all(
        groups_by_doc[a] & groups_by_doc[b] for a, b in similar_pairs
    )


def test_templated_texts_produce_few_candidate_pairs(spark, monkeypatch):
    def spy_block_regions(groups, layouts):
        members_df = original_block_regions(groups, layouts)
        pair_counts.append(
            members_df.groupBy("region")
            .count()
            .agg(F.sum(col("count") ** 2))
            .first()[0]
        )
        return members_df

    pair_counts, original_block_regions, texts = (
        [],
        near_duplicates._block_regions,
        generate_templated_texts(1000, phrases=600),
    )
    texts += [apply_random_edits(text, 8, seed) for seed, text in enumerate(texts[:40])]
    monkeypatch.setattr(near_duplicates, "_block_regions", spy_block_regions)
    clusters_df = cluster_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        shingle_words=2,
        region_documents=64,
    )
    assert values(clusters_df) == brute_force_near_duplicates(texts, 2)
    assert 0 < sum(pair_counts) < 0.08 * len(texts) ** 2


def test_salting_does_not_split_large_clusters(spark):
    base_text = generate_text(6, 100)
    texts = [
        *(f"{base_text} end{i}" for i in range(15_000)),
        *[generate_text(7, 30)] * 15_000,
        generate_text(8, 30),
    ]
    clusters_df = cluster_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    )
    assert values(clusters_df.groupBy("component_id").count()) == [
        (0, 15_000),
        (15_000, 15_000),
        (30_000, 1),
    ]


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/sf0.001/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(near_duplicates.NEAR_DUPLICATE_CLASSES_SQL).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_tables_equal(
        near_duplicates.near_duplicate_documents(spark, f"{data_root}/sf0.001"),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(4, 100)
    rows = [
        (7, text),
        (-3, apply_random_edits(text, 1, 0)),
        (None, "no id"),
        (8, "same"),
        (8, "same"),
        (9, "a"),
        (9, "b"),
        (10, None),
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, (11, "")])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (-3, apply_random_edits(text, 1, 0)),
        (8, "same"),
        (9, "b"),
        (10, None),
        (11, ""),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_oversized_subtree_is_split_at_shortest_common_prefixes():
    paths = np.array([0x0100, 0x0101, 0x0102, 0x0200, 0x0201]) << 48
    assert find_split_points(paths, np.ones(5), most_documents=5) == []
    assert find_split_points(paths, np.ones(5), most_documents=3) == [3]


def test_long_chain_forms_single_component(spark):
    permuted_ids = [col("id") * 37 % 101, (col("id") + 1) * 37 % 101]
    edges_df = spark.range(100).select(
        greatest(*permuted_ids).alias("node"), least(*permuted_ids).alias("parent")
    )
    assert values(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 101)
    ]
