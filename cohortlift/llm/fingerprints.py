"""Fixed-size document fingerprints using weighted MinHash (consistent weighted sampling; Ioffe, 2010).

Each text is treated as a bag of words weighted by term frequency. A sample selects one word and a quantised level below
its weight, using gamma variates that depend only on the word and the sample index. The probability that two texts match
on a sample equals their generalised Jaccard similarity: the sum of the per-word minimum weights divided by the sum of
the per-word maximum weights. Unlike unweighted MinHash, this distinguishes a text from that text repeated ten times.

A fingerprint depends only on its own text, so fingerprinting needs no shuffle and results are comparable across runs.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, octet_length, sequence, substring, when

from cohortlift.llm.batches import (
    extend_hashes,
    map_batches,
    split_words,
    slice_batches,
)
from cohortlift.llm.expressions import bind_once
from cohortlift.session import build_session

# The standard error of a similarity estimate is at most 0.5 / sqrt(NUM_SAMPLES).
NUM_SAMPLES = 128
# Distinct samples collide with probability 1 / 65,535. The value 0 is reserved for texts without words.
SAMPLE_BYTES = 2
_DRAWS_PER_SAMPLE = 5
# Number of words processed at a time, chosen so that all intermediate arrays fit in the CPU cache.
_WORD_BATCH_SIZE = 16_384
# Scales the product of two signed 32-bit integers so that its magnitude stays just below 1.
_PRODUCT_SCALE = 2.0**-62 * (1 - 2.0**-23)


def _get_hash_multipliers(sample: int) -> np.ndarray:
    """Return two multipliers per draw of a sample: an odd one for a hash's low 32 bits, an even one for the high 32."""
    seeds = np.array(
        [
            [xxhash.xxh64_intdigest(bytes([draw]), sample)]
            for draw in range(_DRAWS_PER_SAMPLE)
        ],
        np.uint64,
    )
    return np.array([seeds | 1, seeds >> 33 << 1]).astype(np.int32)


def _draw_weighted_hashes(
    hash_halves: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's weighted hash and quantised level for one sample. The minimum hash in a text is selected.

    A weighted hash is an exponential variate whose rate is the word's weight. Each word is passed as the two 32-bit
    halves of its hash. The low half is odd, so every draw is odd and therefore non-zero.
    """
    draws = hash_halves[0] * multipliers[0]
    draws += hash_halves[1] * multipliers[1]
    draws = draws.astype(np.float32)
    # The negative log of the product of two uniform variates follows a Gamma(2, 1) distribution.
    step_size, scale = -np.log(np.abs(draws[:2] * draws[2:4]) * _PRODUCT_SCALE)
    offset = draws[4] * 2.0**-32 + 0.5
    level = np.floor(log_weights / step_size + offset)
    return scale * np.exp(step_size * (offset - level - 1)), level


def compute_weighted_minhash(texts: pa.Array, samples: int = NUM_SAMPLES) -> np.ndarray:
    """Return one signature of 16-bit samples per text. Texts without words get an all-zero signature."""
    words = split_words(texts)
    signatures = np.zeros((len(texts), samples), ">u2")
    if len(words.codes) == 0:
        return signatures
    # Index words in hash order so that ties are broken the same way in every batch.
    hashes, ranks = np.unique(
        words._replace(codes=slice(None)).hashes(), return_inverse=True
    )
    row_word_keys, weights = np.unique(
        words.rows() * len(hashes) + ranks[words.codes], return_counts=True
    )
    rows, starts = np.unique(row_word_keys // len(hashes), return_index=True)
    # A weighted hash depends only on the word and its weight, so deduplicate (weight, word) pairs across texts.
    terms, term_indices = np.unique(
        weights * len(hashes) + row_word_keys % len(hashes), return_inverse=True
    )
    hashes, log_weights = hashes[terms % len(hashes)], np.log(
        terms // len(hashes)
    ).astype(np.float32)
    hash_halves = np.array([hashes | 1, hashes >> 32]).astype(np.int32)

    # Pack the weighted hash into the high 32 bits and the term index into the low 32, so a minimum yields the argmin.
    packed_terms = np.arange(len(terms), dtype="<i8")
    weighted_hashes = packed_terms.view("<f4")[1::2]
    for sample, multipliers in enumerate(map(_get_hash_multipliers, range(samples))):
        for start in range(0, len(terms), _WORD_BATCH_SIZE):
            block = slice(start, start + _WORD_BATCH_SIZE)
            weighted_hashes[block], _ = _draw_weighted_hashes(
                hash_halves[:, block], log_weights[block], multipliers
            )
        min_terms = (
            np.minimum.reduceat(packed_terms.take(term_indices, mode="clip"), starts)
            & 0xFFFFFFFF
        )
        _, levels = _draw_weighted_hashes(
            hash_halves[:, min_terms], log_weights[min_terms], multipliers
        )
        signatures[rows, sample] = (
            extend_hashes(hashes[min_terms] + sample, levels.astype(np.uint64)) % 0xFFFF
            + 1
        )
    return signatures


def _fingerprint_partition(
    text: str, samples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, text):
        signatures = compute_weighted_minhash(batch[text], samples)
        yield batch.append_column(
            "fingerprint", pa.array(map(bytes, signatures), pa.binary())
        )


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Add a binary column ``name`` containing the fingerprint of the ``text`` column, at two bytes per sample.

    Words are split on ASCII whitespace, with A-Z lower-cased. Null, empty and blank texts share an all-zero fingerprint
    that matches no other. Long texts are not truncated, so memory use is proportional to text length. All rows are
    preserved, including duplicates, as are all columns except an existing ``name``. Empty input gives empty output.
    """
    if samples < 1:
        raise ValueError(f"a fingerprint needs at least one sample, not {samples}")
    documents = documents.drop(name)
    # Spark cannot pass a column with a dot in its name to Python, so alias every column by position.
    aliases = {
        column: f"column_{index}" for index, column in enumerate(documents.columns)
    }
    aliased_df = documents.toDF(*aliases.values())
    map_fn = partial(_fingerprint_partition, aliases[text], samples)
    return map_batches(
        aliased_df, map_fn, f"{aliased_df.schema.toDDL()}, fingerprint binary"
    ).toDF(*aliases, name)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null unless both have the same length."""
    size = octet_length(left)

    def count_matches(pair: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return substring(pair[0], pos, SAMPLE_BYTES) == substring(
                pair[1], pos, SAMPLE_BYTES
            )

        return F.size(
            F.filter(
                sequence(lit(1), octet_length(pair[0]), lit(SAMPLE_BYTES)), matches_at
            )
        )

    return when(
        size == octet_length(right),
        bind_once(array(left, right), count_matches) * SAMPLE_BYTES / size,
    )


def main(documents_path: str, output_path: str) -> None:
    """Write the ``doc_id`` and ``fingerprint`` of every document to a new Parquet table."""
    documents = build_session().read.parquet(documents_path).select("doc_id", "text")
    with_fingerprints(documents).drop("text").write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
