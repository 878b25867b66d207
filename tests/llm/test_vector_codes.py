"""Test product quantization codes and codebooks against an exhaustive search, and check reconstruction error."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cohortlift.llm import vector_codes
from cohortlift.llm.vector_codes import (
    OrchardSearch,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    train_codebooks,
)
from tests.builders import values
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def exhaustive_search(codebooks, vectors):
    distances = (
        (vectors.reshape(len(vectors), len(codebooks), 1, -1) - codebooks) ** 2
    ).sum(axis=3)
    return distances.argmin(axis=2), distances.min(axis=2)


def reference_compression(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    ids, vectors, labels = zip(
        *sorted(valid_rows, key=lambda row: row[:2]), strict=True
    )
    quantized = np.array(
        [[math.floor(256 * x) for x in vector] for vector in vectors]
    ).reshape(len(valid_rows), 16, -1)
    codebooks = quantized[:64].swapaxes(0, 1).copy()
    for _ in range(2):
        assignments, _ = exhaustive_search(codebooks, quantized)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            if len(
                members := quantized[assignments[:, subspace] == centroid, subspace]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    assignments, distances = exhaustive_search(codebooks, quantized)
    errors = distances.sum(axis=1).tolist()
    error_by_label = Counter()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    codes = ["".join(f"{index:02x}" for index in indexes) for indexes in assignments]
    return sorted(
        zip(
            ids,
            codes,
            errors,
            map(error_by_label.get, labels),
            [digest] * len(ids),
            strict=True,
        )
    )


@given(
    arrays(np.int64, (2, 9, 2), elements=st.integers(-3, 3)),
    arrays(np.int64, (20, 4), elements=st.integers(-5, 5)),
)
def test_search_is_exact_with_ties_and_duplicate_centroids(codebooks, vectors):
    assert np.array_equal(
        OrchardSearch(codebooks).nearest(vectors), exhaustive_search(codebooks, vectors)
    )


def test_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    codebooks = rng.integers(-99, 99, (4, 256, 4))
    vectors = rng.integers(-99, 99, (500, 16))
    search = OrchardSearch(codebooks)
    assert np.array_equal(
        search.nearest(vectors), exhaustive_search(codebooks, vectors)
    )
    assert search.distances_computed < 0.15 * 500 * 4 * 256


def test_compressed_sample_embeddings_match_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = pq.read_table(
        data_dir / "embeddings.parquet", columns=EMBEDDINGS_SCHEMA.names
    ).to_pylist()
    expected = reference_compression([tuple(row.values()) for row in rows])
    assert values(vector_codes.compressed_embeddings(spark, str(data_dir))) == expected


@pytest.mark.parametrize("count", [5, 3000])
def test_handles_invalid_vectors_duplicates_null_labels_and_extra_columns(
    spark, tmp_path, count
):
    vectors = (
        np.random.default_rng(count)
        .normal(0, 0.02, (count, 32))
        .astype(np.float32)
        .tolist()
    )
    rows = [
        (n, vectors[n if n % 3 else 0], [None, 1, 2][n % 5 % 3]) for n in range(count)
    ]
    rows += [
        rows[1],
        (-1, None, 1),
        *(
            (-2, [invalid] + [0.0] * 31, 1)
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows)).repartition(
        3
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert values(
        vector_codes.compressed_embeddings(spark, str(tmp_path))
    ) == reference_compression(rows)


def test_short_and_empty_vectors_are_zero_padded(spark):
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [(None, [0.5, 0.5, -0.001]), (2, []), (3, [0.5])]
    )
    codebooks = train_codebooks(embeddings_df, parts=2)
    assert codebooks.entries.tolist() == [
        [[128, 128], [0, 0], [128, 0]],
        [[-1, 0], [0, 0], [0, 0]],
    ]
    assert values(encode_vectors(embeddings_df, codebooks)) == [
        (None, b"\0\0", 0),
        (2, b"\1\1", 0),
        (3, b"\2\1", 0),
    ]


def test_all_invalid_input_returns_no_codes_and_overflow_raises(spark, tmp_path):
    table(spark, EMBEDDINGS_SCHEMA, [(1, None, 1)]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert vector_codes.compressed_embeddings(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="overflow"):
        train_codebooks(table(spark, EMBEDDINGS_SCHEMA, [(1, [1e30])]))


def test_written_codes_decode_with_reported_reconstruction_error(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(0, 0.1, (800, 32)).astype(np.float32)
    table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/vectors"
    )
    vector_codes.main(f"{tmp_path}/vectors", f"{tmp_path}/codes")
    codes = spark.read.parquet(f"{tmp_path}/codes")
    codebooks = load_codebooks(spark, f"{tmp_path}/codes/_codebooks.json")
    decoded = np.array(
        [vector for _, vector in values(decode_vectors(codes, codebooks))]
    )
    errors = ((np.floor(256 * decoded) - np.floor(256 * vectors)) ** 2).sum(axis=1)
    assert values(codes, "vec_id", "error") == list(enumerate(errors))
    assert ((decoded - vectors) ** 2).sum() < 0.06 * (vectors**2).sum()
