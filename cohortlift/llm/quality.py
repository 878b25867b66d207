"""Document quality filtering with adaptive thresholds per language and source.

Text statistics are computed once per document and aggregated into quantile sketches per language and source. Outlier
thresholds are derived from the sketches and joined back to evaluate each document. Each threshold lies several times
the spread from the median, so a fully clean source loses no documents, which a percentile cutoff cannot guarantee.

The sketch is DDSketch (Masson, Rim and Lee, 2019): counts in logarithmic buckets. Sketches merge by summing counts,
so they can be persisted and combined across loads, and thresholds are unaffected by partitioning or task retries.
All computation runs in the JVM.
"""

import math
import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortlift.llm.expressions import bind_once
from cohortlift.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    mark_hot_keys,
)
from cohortlift.session import build_session, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Buckets grow by 2%, so quantiles have at most 1% relative error. Values below SMALLEST_VALUE share the lowest bucket.
BUCKET_RATIO, SMALLEST_VALUE = 1.02, 1e-4
# Ratios have higher variance in texts shorter than this, so their thresholds widen with the standard error.
STABLE_WORD_COUNT = 100


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts. High outliers fail; if ``two_sided``, so do low outliers."""

    numerator: str
    denominator: str
    # Minimum spread. Prevents a zero-width range when most documents have the same value, such as no symbols.
    least_spread: float
    # Occurrences tolerated beyond the threshold, since clean text may contain an address, a key or a repeated heading.
    strays: int
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.05, strays=40, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", 0.001, strays=4),
    "capitals": Signal("n_capitals", "word_chars", 0.001, strays=20),
    "non_letters": Signal("n_non_letters", "word_chars", 0.002, strays=60),
    "stutter": Signal("n_stutters", "n_words", 0.002, strays=2),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.01, strays=2),
}


def compute_text_stats(documents_df: DataFrame) -> DataFrame:
    """Return each row's text statistics with its ``doc_id``, ``lang``, ``source``, ``text_hash`` and ``row_hash``."""
    text = coalesce("text", lit(""))
    word_stats = bind_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))).alias(
                "n_stutters"
            ),
        ),
    )
    line_stats = bind_once(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        lambda lines: struct(
            size(lines).alias("n_lines"),
            (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        ),
    )
    # Strip lowercase ASCII letters and whitespace (most of the text) once, so the three counts scan only the remainder.
    char_stats = bind_once(
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""),
        lambda remainder: struct(
            regexp_count(remainder, lit("[#*$%&|<>]")).alias("n_symbols"),
            regexp_count(remainder, lit(r"\p{Lu}")).alias("n_capitals"),
            regexp_count(remainder, lit(r"[^\p{L}\p{M}]")).alias("n_non_letters"),
        ),
    )
    return documents_df.select(
        "doc_id",
        "lang",
        "source",
        xxhash64("doc_id", "text", "lang", "source").alias("row_hash"),
        xxhash64("text").alias("text_hash"),
        word_stats.alias("words"),
        line_stats.alias("lines"),
        char_stats.alias("characters"),
    ).select(
        "doc_id",
        "lang",
        "source",
        "row_hash",
        "text_hash",
        "words.*",
        "lines.*",
        "characters.*",
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    # Fast path: most texts have no repeats, which distinct hashes prove without building and sorting the n-grams.
    ngram_hashes = bind_once(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        ),
    )
    all_distinct = size(array_distinct(ngram_hashes)) == size(words) - REPEAT_WINDOW + 1

    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("at"),
        ),
    )
    repeated_ngrams = bind_once(
        sort_array(ngrams),
        lambda ordered: F.filter(
            ordered,
            lambda ngram, i: (ngram.text == get(ordered, i - 1).text)
            | (ngram.text == get(ordered, i + 1).text),
        ),
    )
    coverage_increments = bind_once(
        sort_array(repeated_ngrams["at"]),
        lambda offsets: transform(
            offsets,
            lambda start, i: least(start - get(offsets, i - 1), lit(REPEAT_WINDOW)),
        ),
    )
    covered_count = aggregate(coverage_increments, lit(0), lambda acc, x: acc + x)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(all_distinct, 0)
        .otherwise(covered_count)
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words").cast("long")
        > MAX_REPEAT_PERCENT * col("n_words").cast("long")
    )


def build_signal_sketches(stats_df: DataFrame) -> DataFrame:
    """Build quantile sketches as rows of ``lang``, ``source``, ``signal``, ``bucket`` and ``n``, mergeable by union.

    Texts that fail the base rules are unrepresentative and are excluded. Identical texts are deduplicated within each
    language and source; otherwise, many copies of one low-quality document could shift the baseline.
    """
    ratios = [
        try_divide(signal.numerator, signal.denominator).alias(name)
        for name, signal in SIGNALS.items()
    ]
    bucket = ceil(log(greatest("value", lit(SMALLEST_VALUE))) / math.log(BUCKET_RATIO))
    return (
        stats_df.filter(~_fails_base_rules())
        .select("lang", "source", "text_hash", *ratios)
        .distinct()
        .unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def _compute_quartiles(sketches_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the sketches by ``keys`` and return each signal's count, median and spread."""
    merged_df = sketches_df.groupBy(*keys, "signal", "bucket").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy(*keys, "signal")
    cdf_df = merged_df.withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = 2 * F.pow(lit(BUCKET_RATIO), "bucket") / (BUCKET_RATIO + 1)
    q1, median, q3 = (
        F.min(when(col("rank") >= quantile, bucket_value))
        for quantile in (0.25, 0.5, 0.75)
    )
    # Low-quality text skews one side of the distribution, so estimate the spread of clean text from the narrower side.
    spread = least(q3 - median, median - q1)
    return cdf_df.groupBy(*keys, "signal").agg(
        F.sum("n").alias("n"), median.alias("median"), spread.alias("spread")
    )


def compute_adaptive_thresholds(
    sketches_df: DataFrame, num_spreads: float = 8.0, prior_weight: int = 50
) -> DataFrame:
    """Return each signal's baseline (``<signal>_usual``) and tolerance (``<signal>_leeway``) per language and source.

    A source's median and spread are shrunk towards those of its language, which count as ``prior_weight`` documents.
    Large sources therefore rely on their own statistics and small ones on their language's, with no hard size cutoff.
    """
    source_df = _compute_quartiles(sketches_df, ["lang", "source"]).alias("own")
    lang_df = _compute_quartiles(sketches_df, ["lang"]).alias("wide")
    join_condition = col("own.lang").eqNullSafe(col("wide.lang")) & (
        col("own.signal") == col("wide.signal")
    )
    weight = col("own.n") / (col("own.n") + prior_weight)
    baseline = weight * col("own.median") + (1 - weight) * col("wide.median")
    spread = weight * col("own.spread") + (1 - weight) * col("wide.spread")
    threshold_cols = []
    for name, signal in SIGNALS.items():
        tolerance = num_spreads * greatest(spread, lit(signal.least_spread))
        threshold_cols.append(
            F.max(when(col("own.signal") == name, baseline)).alias(f"{name}_usual")
        )
        threshold_cols.append(
            F.max(when(col("own.signal") == name, tolerance)).alias(f"{name}_leeway")
        )
    return (
        source_df.join(lang_df, join_condition)
        .groupBy("own.lang", "own.source")
        .agg(*threshold_cols)
    )


def evaluate_quality(
    documents_df: DataFrame, num_spreads: float = 8.0, prior_weight: int = 50
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept``, ``failed_signals`` and ``row_hash`` for each input row.

    A text fails the base rules if it has fewer than 20 words, or over 30% of its words are in repeated 8-grams. Any
    other text is kept unless a signal is outside its thresholds by more than ``Signal.strays`` occurrences. Thresholds
    are inclusive. A null text is treated as empty and fails; long texts are not truncated. A null language or source
    forms its own group, and null IDs are preserved. Duplicate rows get the same result and count once towards the
    thresholds. Other columns are ignored, and empty input produces empty output.
    """
    stats_df = materialize(compute_text_stats(documents_df))
    join_key = to_json(struct("lang", "source"))
    thresholds_df = compute_adaptive_thresholds(
        materialize(build_signal_sketches(stats_df)), num_spreads, prior_weight
    )
    thresholds_df = broadcast_if_small(
        thresholds_df.withColumn("group", join_key).drop("lang", "source")
    )
    joined_df = skew_aware_join(
        mark_hot_keys(stats_df.withColumn("group", join_key), "group"),
        thresholds_df,
        ["group"],
    )

    short_text_factor = sqrt(
        greatest(try_divide(lit(STABLE_WORD_COUNT), "n_words"), lit(1.0))
    )
    violations = []
    for name, signal in SIGNALS.items():
        deviation = try_divide(signal.numerator, signal.denominator) - col(
            f"{name}_usual"
        )
        tolerance = col(f"{name}_leeway") * short_text_factor + try_divide(
            lit(signal.strays), signal.denominator
        )
        violations.append(
            when(
                (F.abs(deviation) if signal.two_sided else deviation) > tolerance, name
            )
        )
    failed_signals = concat_ws(",", *violations)
    return joined_df.select(
        "doc_id",
        *(col(col_name).cast("long") for col_name in COUNT_COLUMNS),
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & (failed_signals == "")).alias("kept"),
        failed_signals.alias("failed_signals"),
        "row_hash",
    )


def drop_low_quality(documents_df: DataFrame) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`, with all columns. Rows sharing an ID are evaluated separately."""
    quality_df = evaluate_quality(documents_df)
    rejected_df = broadcast_if_small(
        quality_df.filter(~col("kept")).select(col("doc_id").alias("id"), "row_hash")
    )
    row_hash = xxhash64(
        *(documents_df[name] for name in ("doc_id", "text", "lang", "source"))
    )
    join_condition = documents_df["doc_id"].eqNullSafe(rejected_df["id"]) & (
        row_hash == rejected_df["row_hash"]
    )
    return documents_df.join(rejected_df, join_condition, "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality counts and pass/fail result for every document."""
    return evaluate_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(
        "row_hash"
    )


def main(documents_path: str, output_path: str) -> None:
    """Write the documents that pass the quality filter to a new Parquet table."""
    documents_df = build_session().read.parquet(documents_path)
    drop_low_quality(documents_df).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
