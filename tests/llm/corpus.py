"""Builders for small corpora. All texts are synthetic test data."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉÈ İ Straße\u00a0x\u2028y\u0085z",
    "星 😀\x00😀\x1c 星",
    "a\r\nA\n\na\n",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id count row row_id row_hash text_hash join_slot group words lines n_words kept component_id n_shingles item_id "
    "distance spans start end length piece offset sequence_id slice host path rule verdict page token tokens items "
    "payload digest original grade toxic score a.b"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate pseudo-words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def words_of(text: str | None, lower: bool = True) -> list[str]:
    """Tokenize the text on ASCII whitespace only. If ``lower`` is set, lowercase only A-Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
