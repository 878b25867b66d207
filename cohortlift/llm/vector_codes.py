"""Compress embeddings to one byte per subvector with product quantisation and Orchard's (1991) nearest-neighbour search.

Each vector is scaled to integers and split into equal-length subvectors (``parts``). Each subspace has a codebook of
centroids (``entries``), trained with Lloyd's algorithm over all vectors, and a subvector is encoded as the index of its
nearest centroid. All arithmetic is on integers, so codebooks and codes do not depend on how the rows are partitioned.

Orchard's algorithm precomputes each centroid's neighbours, sorted by distance. It scans the neighbours of the current
best centroid, skips those already visited, and switches lists whenever it finds a closer one. By the triangle
inequality no neighbour beyond twice the current distance can be closer, so the search stops there and is still exact.

Vectors are never shuffled. Each iteration sends the codebooks to the tasks and collects one sum per codebook component.
"""

import hashlib
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, lower, size, struct

from cohortlift.llm.batches import map_batches, get_text_buffer
from cohortlift.operators.joins import broadcast_or_salt
from cohortlift.session import build_session, materialize
from cohortlift.sources import files

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Each component x is quantised to the integer floor(SCALE * x).
SCALE = 256
_SEARCH_BATCH_SIZE = 32_768


class OrchardSearch:
    """Exact nearest-centroid search over integer codebooks of shape (parts, entries, components)."""

    def __init__(self, codebooks: np.ndarray):
        self.parts, self.size, _ = codebooks.shape
        self.entries = codebooks.reshape(self.parts * self.size, -1)
        pair_distances = np.array(
            [
                _squared_norms(codebook - entry)
                for codebook in codebooks
                for entry in codebook
            ]
        )
        self.neighbours = np.argsort(pair_distances, axis=1, kind="stable")
        # Append a sentinel distance to each neighbour list so that every search terminates.
        self.gaps = np.c_[
            np.sort(pair_distances, axis=1),
            np.full(len(pair_distances), np.iinfo(np.int64).max),
        ]
        self.central = (
            pair_distances.reshape(self.parts, self.size, -1).max(axis=2).argmin(axis=1)
        )
        self.distances_computed = 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance for each subvector. Ties go to the lowest index.

        The search is vectorised: each iteration advances all active searches by one position in their neighbour lists.
        """
        subvectors = vectors.reshape(len(vectors) * self.parts, -1)
        offsets = np.tile(np.arange(self.parts) * self.size, len(vectors))
        best = np.tile(self.central, len(vectors))
        best_dist = _squared_norms(subvectors - self.entries[offsets + best])
        active = np.arange(len(subvectors))
        cursor = np.zeros(len(subvectors), np.int64)
        visited = np.zeros((len(subvectors), self.size), bool)
        visited[active, best] = True
        while len(active):
            list_ids = offsets[active] + best[active]
            positions = cursor[active]
            # Distances are squared, so the 2x bound becomes 4x. It is inclusive because a centroid on it may still tie.
            in_bound = self.gaps[list_ids, positions] <= 4 * best_dist[active]
            active = active[in_bound]
            candidates = self.neighbours[list_ids[in_bound], positions[in_bound]]
            cursor[active] += 1
            is_new = ~visited[active, candidates]
            pending = active[is_new]
            candidates = candidates[is_new]
            visited[pending, candidates] = True
            dist = _squared_norms(
                subvectors.take(pending, 0)
                - self.entries.take(offsets[pending] + candidates, 0)
            )
            is_better = dist < best_dist[pending] + (candidates < best[pending])
            improved = pending[is_better]
            best[improved], best_dist[improved], cursor[improved] = (
                candidates[is_better],
                dist[is_better],
                0,
            )
        self.distances_computed += int(visited.sum())
        return best.reshape(-1, self.parts), best_dist.reshape(-1, self.parts)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


class Codebooks(NamedTuple):
    """Integer centroids (``entries``) of shape (parts, entries, components) and their quantisation ``scale``."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def dimensions(self) -> int:
        """The vector dimensionality that the codebooks support."""
        return self.entries.shape[0] * self.entries.shape[2]

    @property
    def sha256(self) -> str:
        """The digest of all components as comma-separated decimals. Identifies the codebooks that produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write codebooks to a new JSON file."""
    entries = codebooks.entries
    record = {
        "scale": codebooks.scale,
        "shape": entries.shape,
        "entries": entries.ravel().tolist(),
    }
    files.write_json_atomic(spark, path, record)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by :func:`save_codebooks`."""
    record = files.read_json(spark, path)
    return Codebooks(
        np.array(record["entries"], np.int64).reshape(record["shape"]), record["scale"]
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose embedding is all finite. A null component makes ``arrays_overlap`` null, which drops the row."""
    non_finite = lit([float("nan"), float("inf"), -float("inf")])
    return embeddings.filter(
        ~arrays_overlap(col("embedding").cast("array<double>"), non_finite)
    )


def _quantize_vectors(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Quantise vectors to an integer matrix, zero-padding those shorter than ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"the codebooks cover {dimensions} components, but a vector has {lengths.max()}"
        )
    if np.abs(values).max(initial=0) > (2**58 / dimensions) ** 0.5:
        raise ValueError(
            f"squared distances would overflow at a scale of {scale}; normalise the vectors or lower it"
        )
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def _search_batches(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their quantised vectors, nearest centroid indices and squared distances."""
    search = None
    chunk_size = max(_SEARCH_BATCH_SIZE // len(codebooks.entries), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            search = search or OrchardSearch(codebooks.entries)
            vectors = _quantize_vectors(
                chunk["embedding"], codebooks.dimensions, codebooks.scale
            )
            yield chunk, vectors, *search.nearest(vectors)


def _sum_partition(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums and counts per component of each non-empty cluster, keyed by flat index into the codebooks."""
    parts, num_centroids, subvector_dim = codebooks.entries.shape
    sums, counts = np.zeros((2, parts * num_centroids * subvector_dim), np.int64)
    for _, vectors, nearest, _ in _search_batches(codebooks, batches):
        components = (
            (np.arange(parts) * num_centroids + nearest)[:, :, None] * subvector_dim
            + np.arange(subvector_dim)
        ).ravel()
        np.add.at(sums, components, vectors.ravel())
        counts += np.bincount(components, minlength=len(counts))
    non_empty = np.flatnonzero(counts)
    yield pa.record_batch(
        {"component": non_empty, "total": sums[non_empty], "members": counts[non_empty]}
    )


def _encode_partition(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, _, nearest, distances in _search_batches(codebooks, batches):
        codes = pa.array(map(bytes, nearest.astype(np.uint8)), pa.binary())
        yield pa.record_batch(
            {"kept": chunk["kept"], "code": codes, "error": distances.sum(axis=1)}
        )


def _decode_partition(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = np.arange(len(codebooks.entries))
    for batch in batches:
        indices = get_text_buffer(batch["code"])[0].reshape(len(batch), len(parts))
        values = (
            (codebooks.entries[parts, indices].ravel() + 0.5) / codebooks.scale
        ).astype(np.float32)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * codebooks.dimensions
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": pa.ListArray.from_arrays(offsets, values),
            }
        )


def train_codebooks(
    embeddings: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> Codebooks:
    """Train codebooks on all vectors, initialising the centroids from the vectors with the lowest ``vec_id``.

    Each round updates a centroid to the floored mean of its assigned subvectors; an empty cluster keeps its centroid.
    Vectors that are null or contain a null, infinite or NaN component are excluded. The rest are zero-padded to the
    maximum vector length, rounded up to a multiple of ``parts``. Duplicate rows are all counted, ties on id are broken
    by vector, and null ids sort first. With fewer vectors than ``entries``, each codebook has one centroid per vector.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "there must be at least one part, and from 1 to 256 entries so that an index fits a byte"
        )
    valid_df = _filter_valid_embeddings(embeddings)
    subvector_dim = -(
        -(valid_df.agg(F.max(size("embedding"))).first()[0] or 1) // parts
    )
    seeds = valid_df.orderBy("vec_id", "embedding").select("embedding").take(entries)
    seed_matrix = _quantize_vectors(
        pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64())),
        parts * subvector_dim,
        scale,
    )
    codebooks = Codebooks(
        seed_matrix.reshape(len(seeds), parts, subvector_dim).swapaxes(0, 1), scale
    )
    for _ in range(rounds if seeds else 0):
        partial_sums = map_batches(
            valid_df.select("embedding"),
            partial(_sum_partition, codebooks),
            "component long, total long, members long",
        )
        sums = (
            partial_sums.groupBy("component")
            .agg(F.sum("total"), F.sum("members"))
            .toArrow()
        )
        components, totals, counts = (column.to_numpy() for column in sums.columns)
        centroids = codebooks.entries.flatten()
        centroids[components] = totals // counts
        codebooks = Codebooks(centroids.reshape(codebooks.entries.shape), scale)
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns, each vector's ``code`` (a byte per part) and its squared ``error`` in scaled units.

    Invalid vectors are dropped as in :func:`train_codebooks`. Duplicates are kept, and empty input gives empty output.
    """
    valid_df = _filter_valid_embeddings(embeddings).select(
        struct(*keep).alias("kept"), "embedding"
    )
    schema = f"{valid_df.select('kept').schema.toDDL()}, code binary, error long"
    return map_batches(valid_df, partial(_encode_partition, codebooks), schema).select(
        "kept.*", "code", "error"
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the ``vec_id`` and approximate reconstructed ``embedding`` of each row with a non-null code."""
    valid_df = codes.filter(col("code").isNotNull()).select(
        col("vec_id").cast("long"), "code"
    )
    return map_batches(
        valid_df,
        partial(_decode_partition, codebooks),
        "vec_id long, embedding array<float>",
    )


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total error of all rows with the same ``label``. Null labels form a single group."""
    codes = materialize(codes.withColumn("same_label", struct("label")))
    label_errors = codes.groupBy("same_label").agg(F.sum("error").alias("label_error"))
    return broadcast_or_salt(codes, label_errors, ["same_label"]).drop("same_label")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code in hex, its error, its label's total error and the codebook digest."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = train_codebooks(embeddings)
    return with_label_error(
        encode_vectors(embeddings, codebooks, keep=["vec_id", "label"])
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def main(embeddings_path: str, output_path: str) -> None:
    """Write the codes to a new Parquet table and the codebooks to ``_codebooks.json`` in the same directory."""
    spark = build_session()
    embeddings = spark.read.parquet(embeddings_path)
    codebooks = train_codebooks(embeddings)
    encode_vectors(embeddings, codebooks).write.parquet(output_path)
    save_codebooks(spark, codebooks, f"{output_path}/_codebooks.json")


if __name__ == "__main__":
    main(*sys.argv[1:])
