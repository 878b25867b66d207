"""Test quality counts against a pure-Python reference, and adaptive thresholds on sources with known distributions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from cohortlift.llm.quality import (
    COUNT_COLUMNS,
    SIGNALS,
    compute_adaptive_thresholds,
    document_quality,
    drop_low_quality,
    evaluate_quality,
    compute_text_stats,
    build_signal_sketches,
)
from cohortlift.session import materialize
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def counts_by_hand(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_text_with_markup(seed):
    return " ".join(
        f"<{word}>" if index % 3 == 0 else word
        for index, word in enumerate(generate_text(seed, 150).split())
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    phrase = generate_text(1, 15)
    fragments = ["a ", "a ", "a ", "A ", "b\n", "#é* ", "\n", " \n", "\r\n", "😀\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(300)),
    ]
    # Boundary cases: exactly 20 words and exactly 30% repeated words both pass.
    texts += [
        generate_text(2, 19),
        generate_text(2, 20),
        *(f"{phrase} {generate_text(3, gap)} {phrase}" for gap in (69, 70)),
    ]
    texts += [
        "w " * 8,
        "w " * 9,
        f"{phrase} {generate_text(4, 100_000)} {phrase}",
        "same line\n" * 30_000,
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = values(quality_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert [row[1:-1] for row in actual] == list(map(counts_by_hand, texts))
    assert not any(failed and kept for *_, failed, kept in actual)


def test_thresholds_are_computed_per_language_and_source(spark):
    plain = [
        (doc_id, generate_text(doc_id, 150), "en", "books") for doc_id in range(300)
    ]
    markup = [
        (doc_id, generate_text_with_markup(doc_id), "en", "wiki")
        for doc_id in range(300, 900)
    ]
    unlabelled = [(None, generate_text(seed, 150), None, None) for seed in range(30)]
    # Markup is typical of only one source. Low-quality rows share ids with clean rows, and one clean row is duplicated.
    low_quality = [
        (0, generate_text_with_markup(0), "en", "books"),
        (1, generate_text(1, 150).upper(), "en", "books"),
        (None, generate_text_with_markup(1), None, None),
    ]
    low_quality.append(
        (
            3,
            " ".join(word for word in generate_text(3, 30).split() for _ in range(5)),
            "en",
            "books",
        )
    )
    clean = [*unlabelled, plain[0], *plain, *markup]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*clean, *low_quality, (2, None, "en", "books")])
    )
    filtered_df = drop_low_quality(documents)
    assert filtered_df.dtypes == documents.dtypes
    assert Counter(values(filtered_df, *DOCUMENTS_SCHEMA.names)) == Counter(clean)


def test_thresholds_scale_with_source_spread(spark):
    def generate_text_with_uppercase(seed, n_uppercase):
        words = generate_text(seed, 200).split()
        return " ".join([*map(str.upper, words[:n_uppercase]), *words[n_uppercase:]])

    # Both sources average 10% uppercase words, but 20% is an outlier only in the low-variance source.
    low_variance = [
        (doc_id, generate_text_with_uppercase(doc_id, 20), "en", "books")
        for doc_id in range(300)
    ]
    high_variance = [
        (doc_id, generate_text_with_uppercase(doc_id, doc_id % 41), "en", "forum")
        for doc_id in range(300, 600)
    ]
    # Mild synthetic outliers: excess uppercase, a few symbols, and a short text of mostly duplicate lines.
    outliers = [
        generate_text_with_uppercase(0, 40),
        generate_text_with_uppercase(1, 20) + "#" * 20,
        f"{generate_text(2, 14)}\n" + "menu\nhome\n" * 4,
    ]
    rows = [
        *low_variance,
        *high_variance,
        *((doc_id, text, "en", "books") for doc_id, text in enumerate(outliers, 600)),
    ]
    dropped_df = evaluate_quality(table(spark, DOCUMENTS_SCHEMA, rows)).where(
        ~col("kept")
    )
    expected = [(600, "capitals"), (601, "symbols"), (602, "duplicate_lines")]
    assert values(dropped_df, "doc_id", "failed_signals") == expected


def test_merged_partial_sketches_match_full_sketch(spark):
    rows = [
        (doc_id, "ab " * 30 + "c" * doc_id, "en", "web") for doc_id in range(1, 302)
    ]
    stats_df = materialize(
        compute_text_stats(table(spark, DOCUMENTS_SCHEMA, rows)).withColumn(
            "n_repeat_words", lit(0)
        )
    )
    in_first_split = col("doc_id") < 100
    merged = compute_adaptive_thresholds(
        build_signal_sketches(stats_df.where(in_first_split)).union(
            build_signal_sketches(stats_df.where(~in_first_split))
        )
    ).toArrow()
    assert_tables_equal(
        merged, compute_adaptive_thresholds(build_signal_sketches(stats_df))
    )
    exact_median = np.median([(60 + doc_id) / 31 for doc_id in range(1, 302)])
    assert merged["word_length_usual"][0].as_py() == pytest.approx(
        exact_median, rel=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_thresholds_agree_with_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    quality_df = (
        document_quality(spark, f"{data_root}/sf0.1")
        .where(~col("base_failed"))
        .join(labels, "doc_id")
    )
    pass_rate = dict(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.98
    assert pass_rate[0] < 0.4


def test_duplicated_spam_does_not_skew_thresholds(spark):
    spam = " ".join(f"#{word.upper()}" for word in generate_text(999, 150).split())
    rows = [
        (doc_id, generate_text(doc_id, 150) if doc_id < 300 else spam, "en", "web")
        for doc_id in range(700)
    ]
    assert values(
        drop_low_quality(table(spark, DOCUMENTS_SCHEMA, rows)), "doc_id"
    ) == list(range(300))


def test_filter_matches_sort_based_reference_thresholds(spark):
    def generate_noisy_text(seed):
        rng = random.Random(seed)
        noise_rate = rng.random() ** 4 / 2
        corrupt = rng.choice([str.upper, "#{}".format, "{0} {0}".format, "{}42".format])
        return " ".join(
            corrupt(w) if rng.random() < noise_rate else w
            for w in generate_text(seed, 15 + seed % 200).split()
        )

    def compute_median_and_spread(rows, signal):
        """Return the median and spread of a signal, with each value rounded to its bucket midpoint."""
        ratios = sorted(
            max(row[signal.numerator] / row[signal.denominator], 1e-4) for row in rows
        )
        quartiles = (
            ratios[math.ceil(len(ratios) * quantile) - 1]
            for quantile in (0.25, 0.5, 0.75)
        )
        lower, median, upper = (
            2 * 1.02 ** math.ceil(math.log(ratio, 1.02)) / 2.02 for ratio in quartiles
        )
        return np.array([median, min(upper - median, median - lower)])

    def is_within_threshold(row, signal):
        language_rows = [other for other in valid_rows if other.lang == row.lang]
        source_rows = [other for other in language_rows if other.source == row.source]
        median, spread = np.average(
            [
                compute_median_and_spread(source_rows, signal),
                compute_median_and_spread(language_rows, signal),
            ],
            0,
            [len(source_rows), 50],
        )
        deviation = row[signal.numerator] / row[signal.denominator] - median
        tolerance = (
            8 * max(spread, signal.least_spread) * math.sqrt(max(100 / row.n_words, 1))
        )
        return (
            abs(deviation) if signal.two_sided else deviation
        ) <= tolerance + signal.strays / row[signal.denominator]

    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, generate_noisy_text(n), ["en", None][n % 2], "aab"[n % 3])
            for n in range(300)
        ],
    )
    valid_rows = [
        row
        for row in compute_text_stats(documents).collect()
        if not counts_by_hand(generate_noisy_text(row.doc_id))[-1]
    ]
    expected = sorted(
        row.doc_id
        for row in valid_rows
        if all(is_within_threshold(row, signal) for signal in SIGNALS.values())
    )
    assert values(evaluate_quality(documents).where(col("kept")), "doc_id") == expected
    assert 100 < len(expected) < len(valid_rows) - 20
