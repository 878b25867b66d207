"""Vectorised operations on a task's Arrow batches: tokenization, hashing and rebatching."""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

SLICE_BYTES = 4 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# 2^64 divided by the golden ratio: an odd multiplier that spreads every input bit over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_AS_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a small memory footprint, for long-lived executors.

    Unless the session already sets a limit, batches are capped just below ``SLICE_BYTES``, since the JVM and the Python
    worker each hold several copies of a batch. Workers are reused, so each task releases its memory to the OS when done.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 3 // 4)
    return rows.mapInArrow(partial(_run_and_release_memory, function), schema)


def _run_and_release_memory(
    function: BatchFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    # glibc retains freed pages until malloc_trim is called. Other allocators do not provide this function.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts. Text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    return _drop_empty_words(
        TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into alphanumeric words, normalising case, punctuation and Unicode form."""
    data, bounds = get_text_buffer(texts)
    cleaned_data = pa.py_buffer(_PUNCTUATION_AS_SPACE[data])
    words = split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), cleaned_data)
    )

    # Unicode normalisation is slow, so apply it once per distinct word, and only to non-ASCII words.
    is_non_ascii = pc.invert(pc.string_is_ascii(words.vocabulary))
    normalized = pc.utf8_lower(
        pc.utf8_normalize(words.vocabulary.filter(is_non_ascii), "NFKC")
    )
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    tokens = pc.ascii_split_whitespace(
        pc.replace_with_mask(words.vocabulary, is_non_ascii, normalized)
    )
    encoded = tokens.flatten().dictionary_encode()
    token_offsets = tokens.offsets.to_numpy()
    counts = np.diff(token_offsets)[words.codes]
    codes = encoded.indices.to_numpy()[
        concat_ranges(token_offsets[words.codes], counts)
    ]
    return _drop_empty_words(
        TokenizedTexts(
            encoded.dictionary, codes, np.r_[0, np.cumsum(counts)][words.bounds]
        )
    )


def _drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    empty_idx = np.flatnonzero(words.codes == words.vocabulary.index("").as_py())
    return TokenizedTexts(
        words.vocabulary,
        np.delete(words.codes, empty_idx),
        words.bounds - np.searchsorted(empty_idx, words.bounds),
    )


def get_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each one. A null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def extend_hashes(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the following element to get the hash of the extended sequence."""
    mixed = prefixes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += following
    return mixed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in ``column``, to bound memory use. Texts are never split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch.

    Pass ``max_rows`` if the number of rows per key is unbounded: a larger group is then split across batches.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        key_changed = last_group_start > 0 or (
            buffered and buffered[-1][key][-1].as_py() != keys[0]
        )
        if key_changed or (max_rows and sum(map(len, buffered)) >= max_rows):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
