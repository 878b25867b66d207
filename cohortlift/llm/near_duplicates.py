"""Cluster near-duplicate documents with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree of the forest sorts the documents by a signature of MinHash values. Documents whose signatures share a long
prefix are adjacent and become candidates for each other. A small subtree at the minimum depth forms a single region;
an oversized one is split recursively at the shortest common prefix until every region fits in a task. No document is
dropped from a tree, and every edge is verified against the full shingle sets.

Three steps avoid quadratic cost on large clusters of duplicates:

1. Documents with identical shingle sets are deduplicated before the forest is built.
2. Each candidate is first compared with a single hub, the document closest to the centroid of its largest subtree.
3. Only regions that still contain several components are then compared pairwise, inside a task, which returns just
   the edges that merge components.

A split may separate a similar pair. So the documents of a split subtree that are still outside its hub's component,
and that share enough shingles to reach the threshold, are finally compared with the rest of the subtree. Where there
are many of these, as with texts generated from one template, the prefix filter of Bayardo, Ma and Srikant (2007) limits
the comparisons to documents that share one of their rarest shingles, which every similar pair does.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortlift.llm.batches import (
    GOLDEN_RATIO_64,
    extend_hashes,
    map_batches,
    split_words,
    get_text_buffer,
    slice_batches,
    rebatch_by_key,
)
from cohortlift.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    mark_hot_keys,
    prune_if_broadcastable,
)
from cohortlift.session import build_session, materialize

# A pair with similarity s shares no subtree with probability (1 - s^4)^24, which is 3 in a million at 0.8.
TREES, LEAST_DEPTH, FURTHER_DEPTH = 24, 4, 8
REGION_DOCUMENTS, REGION_SHINGLES = 512, 2_000_000
# Each document carries a sketch, one bit from each of 256 MinHash values, to prune clearly dissimilar neighbours.
SKETCH_BITS, SKETCH_SIGMAS = 256, 5.5

# All-pairs reference implementation of ``near_duplicate_documents``, for DuckDB and small corpora.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', w[i], w[i + 1]) FOR i IN range(1, greatest(len(w), 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM lowered)
    WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

_MINHASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(
        2**31, size=TREES * (LEAST_DEPTH + FURTHER_DEPTH), dtype="u4"
    )
    * 2
    + 1
)
_SHINGLE_CACHE_SIZE = 65_536
_MAX_SUBTREE_ROWS = 200_000
_MATRIX_COLUMNS = 4096
_MEMBER_COLUMNS = ("doc_id", "n_shingles", "component_id")


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    ngrams, short_text_shingles = hashes, {}
    for length in range(1, width):
        short_text_shingles |= {
            row: ngrams[[words.bounds[row]]]
            for row in np.flatnonzero(word_counts == length)
        }
        ngrams = extend_hashes(ngrams[:-1], hashes[length:])
    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        shingles = (
            np.sort(ngrams[start : end - width + 1])
            if end - start >= width
            else short_text_shingles.get(row, hashes[:0])
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def _compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the MinHash of each set under each permutation, rehashed so that any of its bits can represent it."""
    shingles = (
        (np.concatenate(shingle_sets) * GOLDEN_RATIO_64) >> np.uint64(32)
    ).astype(np.uint32)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )
    minhashes = np.full(
        (len(_MINHASH_MULTIPLIERS), len(shingle_sets)), 2**32 - 1, np.uint32
    )
    for start in range(0, len(shingles), _SHINGLE_CACHE_SIZE):
        block, block_set_ids = (
            shingles[start : start + _SHINGLE_CACHE_SIZE],
            set_ids[start : start + _SHINGLE_CACHE_SIZE],
        )
        set_starts = np.flatnonzero(np.diff(block_set_ids, prepend=-1))
        permuted, rows = np.empty_like(block), block_set_ids[set_starts]
        block_mins = [
            np.minimum.reduceat(np.multiply(block, factor, out=permuted), set_starts)
            for factor in _MINHASH_MULTIPLIERS
        ]
        minhashes[:, rows] = np.minimum(minhashes[:, rows], block_mins)
    return (
        extend_hashes(
            minhashes.T.astype(np.uint64, order="C"),
            _MINHASH_MULTIPLIERS.astype(np.uint64),
        )
        * GOLDEN_RATIO_64
    )


def _minhash_partition(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the MinHash signatures of a partition's documents.

    Per tree, ``roots`` holds a hash of the first ``LEAST_DEPTH`` values and ``paths`` one byte of each remaining value.
    """
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], width)
        minhashes = _compute_minhashes(shingle_sets)
        by_tree = minhashes.reshape(len(shingle_sets) * TREES, -1)
        roots = by_tree[:, :LEAST_DEPTH].sum(axis=1).view(np.int64)
        paths = (
            (by_tree[:, LEAST_DEPTH:] >> np.uint64(56))
            .astype(np.uint8)
            .view(">i8")
            .astype(np.int64)
            .ravel()
        )
        sketches = np.packbits(
            (minhashes[:, :SKETCH_BITS] & np.uint64(1 << 55)) > 0, axis=1
        )
        tree_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * TREES
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_hash": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "sketch": pa.array(map(bytes, sketches), pa.binary()),
                "roots": pa.ListArray.from_arrays(tree_offsets, roots),
                "paths": pa.ListArray.from_arrays(tree_offsets, paths),
            }
        )


def _shingle_partition(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch["text"], width)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )


def find_split_points(
    paths: np.ndarray, n_shingles: np.ndarray, most_documents: int
) -> list[int]:
    """Return the indices that split a sorted subtree into regions within the size limits.

    Each split is made at the shortest common prefix, with ties going to the position nearest the middle.
    """
    path_bytes = paths.astype(">i8").view(np.uint8).reshape(-1, FURTHER_DEPTH)
    prefix_lengths = np.cumprod(path_bytes[1:] == path_bytes[:-1], axis=1).sum(axis=1)
    split_points, stack = [], [(0, len(paths))]
    while stack:
        start, end = stack.pop()
        if end - start > most_documents or (
            end - start > 2 and n_shingles[start:end].sum() > REGION_SHINGLES
        ):
            depths = prefix_lengths[start : end - 1]
            shallowest = start + 1 + np.flatnonzero(depths == depths.min())
            split_points.append(
                split := int(shallowest[np.abs(2 * shallowest - start - end).argmin()])
            )
            stack += [(start, split), (split, end)]
    return split_points


def _scan_forest(
    percent: int, most_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted forest rows, yielding those that may match a neighbour and all rows of split subtrees."""
    mismatch_rate = (1 - percent / 100) / 2
    max_distance = SKETCH_BITS * mismatch_rate + SKETCH_SIGMAS * math.sqrt(
        SKETCH_BITS * mismatch_rate * (1 - mismatch_rate)
    )
    for batch in rebatch_by_key(batches, "root", _MAX_SUBTREE_ROWS):
        _, counts = np.unique(batch["root"].to_numpy(), return_counts=True)
        # The first and last subtrees may continue in another batch or task.
        is_split = np.isin(np.arange(len(counts)), [0, len(counts) - 1])
        keep_mask = is_split | (counts > 1)
        batch, counts, is_split = (
            batch.filter(np.repeat(keep_mask, counts)),
            counts[keep_mask],
            is_split[keep_mask],
        )
        doc_ids, paths, sizes = (
            batch[name].to_numpy() for name in ("doc_id", "path", "n_shingles")
        )
        sketches = (
            get_text_buffer(batch["sketch"])[0].reshape(len(batch), -1).view(np.uint64)
        )
        starts = np.cumsum(counts) - counts

        bits = np.unpackbits(sketches.view(np.uint8), axis=1)
        # The centroid is the bitwise majority. The first member breaks ties, so a pair's centroid is one of the two.
        centroids = sketches[starts]
        for subtree in np.flatnonzero(counts > 2):
            votes = bits[starts[subtree] : starts[subtree] + counts[subtree]]
            centroids[subtree] = np.packbits(
                2 * votes.sum(axis=0) + votes[0] > len(votes)
            ).view(np.uint64)
        centroid_distances = np.bitwise_count(
            sketches ^ np.repeat(centroids, counts, axis=0)
        ).sum(axis=1, dtype=np.int32)

        is_region_start = np.zeros(len(batch), bool)
        is_region_start[starts] = True
        for subtree in np.flatnonzero(
            (counts > most_documents)
            | (np.add.reduceat(sizes, starts) > REGION_SHINGLES)
        ):
            members = slice(starts[subtree], starts[subtree] + counts[subtree])
            is_region_start[members][
                find_split_points(paths[members], sizes[members], most_documents)
            ] = True
            is_split[subtree] = True
        region = np.r_[np.cumsum(is_region_start) - 1, -1]

        # Search outwards from each document, longest common prefix first, until a neighbour matches or the region ends.
        has_match = np.zeros(len(batch), bool)
        active = np.arange(len(batch))
        radius = 0
        while len(active):
            radius = radius + 1
            has_neighbour = np.zeros(len(active), bool)
            for neighbours in (
                np.maximum(active - radius, -1),
                np.minimum(active + radius, len(batch)),
            ):
                same_region = region[neighbours] == region[active]
                left = active[same_region]
                right = neighbours[same_region]
                is_close = (
                    np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
                    <= max_distance
                )
                is_close &= 100 * np.minimum(
                    sizes[left], sizes[right]
                ) >= percent * np.maximum(sizes[left], sizes[right])
                has_match[left[is_close]] = True
                has_neighbour |= same_region
            active = active[has_neighbour & ~has_match[active]]

        # The region id is a hash of its candidates, so a region found in several trees is compared only once.
        doc_hashes = (
            extend_hashes(
                extend_hashes(doc_ids.view(np.uint64), GOLDEN_RATIO_64), GOLDEN_RATIO_64
            )
            * has_match
        )
        region_ids = np.add.reduceat(doc_hashes, np.flatnonzero(is_region_start)).view(
            np.int64
        )[region[:-1]]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "root": batch["root"],
                "subtree_size": np.repeat(counts, counts),
                "off_centre": centroid_distances,
                "region": pa.array(region_ids, mask=~has_match),
                "is_cut": np.repeat(is_split, counts),
            }
        ).filter(has_match | np.repeat(is_split, counts))


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the pairwise intersection sizes of concatenated sets as a product of incidence matrices."""
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = np.repeat(np.arange((doc_freqs > 1).sum()), doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for first_column in range(0, (doc_freqs > 1).sum(), _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _link_regions(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each region's shingle sets pairwise and link each component to the smallest one reachable within it."""
    for batch in rebatch_by_key(batches, "region"):
        _, starts = np.unique(batch["region"].to_numpy(), return_index=True)
        edges = set()
        for start, end in pairwise([*starts, len(batch)]):
            shingle_sets = batch["shingles"][start:end]
            components = batch["component_id"][start:end].to_numpy()
            sizes = np.diff(shingle_sets.offsets.to_numpy()).astype(np.int64)
            overlap = _intersection_sizes(shingle_sets.flatten().to_numpy(), sizes)
            adjacency = (
                100 * overlap >= percent * (sizes + sizes[:, None] - overlap)
            ) | (components == components[:, None])
            labels = components
            while (
                (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
                < labels
            ).any():
                labels = new_labels
            edges.update(
                zip(
                    components[labels < components].tolist(),
                    labels[labels < components].tolist(),
                    strict=True,
                )
            )
        if edges:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*edges, strict=True)],
                names=["node", "parent"],
            )


def _find_shingle_owners(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles, bucketed by hash range, with the owning document id or null if shared."""
    for batch in filter(len, batches):
        shingles, first_indices, counts = np.unique(
            batch["shingles"].flatten(), return_index=True, return_counts=True
        )
        owner_ids = (
            batch["doc_id"]
            .take(pc.list_parent_indices(batch["shingles"]).take(first_indices))
            .to_numpy()
        )
        bucket_ids, starts = np.unique(
            (shingles >> 32) * parts >> 32, return_index=True
        )
        offsets = np.r_[starts, len(shingles)].astype(np.int32)
        yield pa.record_batch(
            {
                "part": bucket_ids,
                "shingles": pa.ListArray.from_arrays(offsets, shingles),
                "holders": pa.ListArray.from_arrays(
                    offsets, pa.array(owner_ids, mask=counts > 1)
                ),
            }
        )


def _count_exclusive_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the shingles exclusive to each document in the sorted buckets from :func:`_find_shingle_owners`."""
    for batch in rebatch_by_key(batches, "part"):
        _, first_indices, counts = np.unique(
            batch["shingles"].flatten(), return_index=True, return_counts=True
        )
        doc_ids, n_exclusive = np.unique(
            batch["holders"].flatten().take(first_indices[counts == 1]).drop_null(),
            return_counts=True,
        )
        yield pa.record_batch({"doc_id": doc_ids, "private": n_exclusive})


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to one edge per node, to the smallest node in its component.

    Each iteration applies pointer jumping: a node keeps only its smallest parent and moves on to that parent's parent,
    while its other parents are linked to the smallest one. The edge count never grows, and chains halve in length.
    """
    edges = materialize(edges)
    while True:
        endpoints = edges.select(
            posexplode(array("parent", "node")).alias("is_child", "id")
        )
        degrees = endpoints.groupBy("id").agg(
            F.max("is_child").alias("is_child"), count("*").alias("links")
        )
        if degrees.filter((col("is_child") == 1) & (col("links") > 1)).count() == 0:
            return edges
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        other_parents = skew_aware_join(edges, min_parents, ["node"], "inner").filter(
            col("parent") != col("least")
        )
        shortcuts = skew_aware_join(
            min_parents.toDF("node", "parent"),
            min_parents.toDF("parent", "grandparent"),
            ["parent"],
        )
        shortcuts = shortcuts.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        edges = materialize(
            shortcuts.union(other_parents.select("parent", "least")).distinct()
        )


def _link_to_hubs(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Build components by comparing each candidate with the hub, or most central document, of its largest subtree."""
    hubs = candidates.groupBy("root").agg(
        F.min(struct("off_centre", "doc_id"))["doc_id"].alias("hub")
    )
    largest_subtrees = candidates.groupBy("doc_id").agg(
        F.max(struct("subtree_size", "root"))["root"].alias("root")
    )
    pairs = (
        skew_aware_join(largest_subtrees, hubs, ["root"], "inner")
        .filter(col("doc_id") != col("hub"))
        .select("doc_id", "hub")
    )
    # All near duplicates of a text share a hub, so the join key is skewed and must be spread across tasks.
    pairs = mark_hot_keys(materialize(pairs), "hub").join(shingle_sets, "doc_id")
    overlap = F.size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    return connected_components(
        skew_aware_join(
            pairs, shingle_sets.toDF("hub", "hub_shingles"), ["hub"], "inner"
        )
        .filter((100 + percent) * overlap >= percent * total_size)
        .select(
            greatest("doc_id", "hub").alias("node"),
            least("doc_id", "hub").alias("parent"),
        )
    )


def _link_within_regions(
    components: DataFrame, members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Merge components using all edges among ``members`` (``region``, ``doc_id``, ``component_id``) of each region."""
    region_window = Window.partitionBy("region")
    new_edges = (
        members.withColumn(
            "mixed",
            F.min("component_id").over(region_window)
            < F.max("component_id").over(region_window),
        )
        .filter(col("mixed"))
        .join(shingle_sets, "doc_id")
        .select("region", "component_id", "shingles")
        .repartition("region")
        .sortWithinPartitions("region")
        .transform(
            map_batches, partial(_link_regions, percent), "node long, parent long"
        )
    )
    return connected_components(components.union(new_edges.distinct()))


def _link_across_regions(
    components: DataFrame,
    split_rows: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    region_documents: int,
) -> DataFrame:
    """Merge components using the edges that cross region boundaries in split subtrees."""
    # A large cluster is split in every tree. Keying each subtree by its hub's component merges them into one group.
    split_rows = split_rows.join(components.toDF("doc_id", "parent"), "doc_id", "left")
    split_rows = split_rows.withColumn("component_id", coalesce("parent", "doc_id"))
    hub_components = (
        split_rows.groupBy("root")
        .agg(
            F.min(struct("off_centre", "component_id"))["component_id"].alias("crowd"),
            (F.min("component_id") < F.max("component_id")).alias("mixed"),
        )
        .filter(col("mixed"))
    )
    candidates = materialize(
        skew_aware_join(split_rows, hub_components, ["root"], "inner")
        .select("crowd", "doc_id", "n_shingles", "component_id")
        .distinct()
    )
    total_shingles = candidates.agg(F.sum("n_shingles")).first()[0]
    if not total_shingles:
        return components

    # A shingle exclusive to one candidate only enlarges the union. Texts that merely share a template have too many
    # of these to reach the threshold.
    shingle_sets = materialize(shingle_sets.join(candidates, "doc_id", "left_semi"))
    n_buckets = math.ceil(total_shingles / REGION_SHINGLES)
    exclusive_counts = (
        map_batches(
            shingle_sets,
            partial(_find_shingle_owners, n_buckets),
            "part long, shingles array<long>, holders array<long>",
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .transform(map_batches, _count_exclusive_shingles, "doc_id long, private long")
        .groupBy("doc_id")
        .agg(F.sum("private").alias("private"))
    )
    can_match = 100 * coalesce("private", lit(0)) <= (100 - percent) * col("n_shingles")
    candidates = materialize(
        candidates.join(exclusive_counts, "doc_id", "left").filter(can_match)
    )

    groups = candidates.select(
        col("crowd").alias("group"), col("crowd").alias("inner"), *_MEMBER_COLUMNS
    )
    layouts = materialize(_plan_blocks(groups, region_documents))
    multi_block_layouts = layouts.filter(col("outer_blocks") > 1)
    if unfiltered_row_count := multi_block_layouts.agg(F.sum("rows")).first()[0]:
        documents = (
            groups.join(multi_block_layouts, "group", "left_semi")
            .select(*_MEMBER_COLUMNS)
            .distinct()
        )
        prefix_groups = materialize(
            build_prefix_filter_groups(documents, shingle_sets, percent)
        )
        prefix_layouts = materialize(_plan_blocks(prefix_groups, region_documents))
        # Both plans find every edge, so use the cheaper one. Prefix filtering does not always help: texts that differ
        # in only a few words share even their rarest shingles.
        if (prefix_layouts.agg(F.sum("rows")).first()[0] or 0) < unfiltered_row_count:
            groups = groups.union(prefix_groups)
            layouts = layouts.filter(col("outer_blocks") == 1).union(prefix_layouts)
    return _link_within_regions(
        components, _block_regions(groups, layouts), shingle_sets, percent
    )


def build_prefix_filter_groups(
    documents: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Assign documents to overlapping groups so that every similar pair shares a ``group``.

    With shingles ordered by ascending document frequency, the first one a similar pair shares is preceded by at most
    ``100 - percent`` percent of either document's shingles. Each shingle in that prefix defines a group. Shingles that
    occur in exactly the same documents, such as those of one phrase, share a group. A member is kept only if its
    remaining shingles could reach the threshold against the group's smallest set. ``inner`` is the group's largest
    component.
    """
    postings = shingle_sets.join(documents, "doc_id", "left_semi").select(
        "doc_id", explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("group")
    )
    n_rarer = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("holders", "group")
    ) - col("count")
    members = materialize(
        skew_aware_join(postings, doc_freqs, ["shingle"], "inner")
        .groupBy("doc_id", "holders", "group")
        .count()
        .withColumn("rarer", n_rarer)
        .join(documents, "doc_id")
        .filter(
            (100 * col("rarer") <= (100 - percent) * col("n_shingles"))
            & (col("holders") > 1)
        )
    )
    group_stats = (
        members.groupBy("group", "component_id")
        .agg(count("*").alias("members"), F.min("n_shingles").alias("least"))
        .groupBy("group")
        .agg(
            F.max(struct("members", "component_id"))["component_id"].alias("inner"),
            F.min("least").alias("least"),
        )
    )
    size = col("n_shingles")
    return (
        skew_aware_join(
            mark_hot_keys(members, "group"), group_stats, ["group"], "inner"
        )
        .filter(
            (100 + percent) * (size - col("rarer")) >= percent * (size + col("least"))
        )
        .select("group", "inner", *_MEMBER_COLUMNS)
    )


def _plan_blocks(groups: DataFrame, region_documents: int) -> DataFrame:
    """Count the inner and outer blocks, each half a region, of groups with members outside their ``inner`` component.

    Each outer block forms a region with every block of its group, and ``rows`` is the total size of those regions.
    Inner blocks are never paired with each other.
    """
    is_outer = col("component_id") != col("inner")
    outer_blocks = col("outer_blocks")
    block_fraction = 2 * greatest(
        lit(1 / region_documents), least(col("n_shingles") / REGION_SHINGLES, lit(0.5))
    )
    layouts = groups.groupBy("group").agg(
        ceil(F.sum(when(is_outer, block_fraction))).alias("outer_blocks"),
        ceil(F.sum(when(is_outer, 0).otherwise(block_fraction))).alias("inner_blocks"),
        count("*").alias("members"),
        count_if(is_outer).alias("outsiders"),
    )
    row_count = col("members") * outer_blocks + col("outsiders") * col("inner_blocks")
    return layouts.filter(outer_blocks > 0).withColumn("rows", row_count)


def _block_regions(groups: DataFrame, layouts: DataFrame) -> DataFrame:
    """Explode the members of groups that have a layout into one row per ``region`` their block belongs to."""
    is_outer = col("component_id") != col("inner")
    outer_blocks = col("outer_blocks")
    inner_blocks = col("inner_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_outer, pmod(doc_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(doc_hash, inner_blocks)
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(is_outer, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
    )
    return (
        skew_aware_join(groups, layouts, ["group"], "inner")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "region",
            xxhash64("group", least(block, "partner"), greatest(block, "partner")),
        )
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text."""
    documents = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = broadcast_if_small(
        documents.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    max_text_row = max_by(struct("*"), coalesce("text", lit(""))).alias("row")
    deduplicated = (
        documents.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return documents.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    region_documents: int = REGION_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    Two documents are linked if their sets of word shingles, with A-Z lower-cased, have a Jaccard similarity of at
    least ``similarity_percent``; the forest is tuned for 80 and up. A null or blank text has an empty set and no edges.
    Rows with a null id are dropped, duplicate ids keep the lexicographically greatest text, and other columns are
    ignored. Very long texts are shingled in full, at eight bytes per shingle. Empty input gives an empty result.
    """
    texts = _deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    signatures = materialize(
        map_batches(
            texts,
            partial(_minhash_partition, shingle_words),
            "doc_id long, n_shingles long, set_hash binary, sketch binary, roots array<long>, paths array<long>",
        )
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    representatives = materialize(
        non_empty.groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    )

    # Unlike hash partitioning, range partitioning spreads a large subtree across tasks and keeps neighbours together.
    forest = (
        signatures.join(
            representatives.select(col("node").alias("doc_id")), "doc_id", "left_semi"
        )
        .select(
            "doc_id",
            "n_shingles",
            "sketch",
            inline(arrays_zip("roots", "paths")).alias("root", "path"),
        )
        .repartitionByRange("root", "path", "doc_id")
        .sortWithinPartitions("root", "path", "doc_id")
    )
    candidates = materialize(
        map_batches(
            forest,
            partial(_scan_forest, similarity_percent, region_documents),
            "doc_id long, n_shingles long, root long, subtree_size long, off_centre int, region long, is_cut boolean",
        )
    )
    shingle_sets = materialize(
        prune_if_broadcastable(texts, candidates.select("doc_id"))
        .join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .transform(
            map_batches,
            partial(_shingle_partition, shingle_words),
            "doc_id long, shingles array<long>",
        )
    )

    components = _link_to_hubs(candidates, shingle_sets, similarity_percent)
    members = (
        candidates.filter(col("region").isNotNull())
        .join(components.toDF("doc_id", "parent"), "doc_id", "left")
        .select("region", "doc_id", coalesce("parent", "doc_id").alias("component_id"))
        .distinct()
    )
    components = _link_within_regions(
        components, members, shingle_sets, similarity_percent
    )
    split_rows = candidates.filter(col("is_cut"))
    components = _link_across_regions(
        components, split_rows, shingle_sets, similarity_percent, region_documents
    )

    set_components = representatives.join(components, "node", "left").select(
        "set_hash", coalesce("parent", "node").alias("least")
    )
    component_id = coalesce("least", "doc_id")
    set_hashes = mark_hot_keys(
        signatures.select("doc_id", "n_shingles", "set_hash"), "set_hash"
    )
    return skew_aware_join(set_hashes, set_components, ["set_hash"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each :func:`cluster_near_duplicates` cluster."""
    duplicate_ids = broadcast_if_small(
        cluster_near_duplicates(documents).filter(~col("kept")).select("doc_id")
    )
    deduplicated = _deduplicate_by_id(documents).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.to(documents.schema.toNullable())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster using two-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2
    )


def main(documents_path: str, output_path: str) -> None:
    """Write one document per cluster to a new Parquet table."""
    documents = build_session().read.parquet(documents_path)
    drop_near_duplicates(documents).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
