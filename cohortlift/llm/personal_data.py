"""Detect and redact personally identifiable information (PII) and credentials.

Four strict base detectors (email, IPv4, payment card, international phone) always apply. In addition, high-recall
detectors generate candidate spans, which may overlap. Gradient-boosted trees score each candidate on its format and
context, isotonic regression on held-out candidates calibrates the scores to probabilities, and a candidate is accepted
if its score reaches the threshold that corresponds to the target probability.

The fitted trees are compiled to column expressions, and each text's spans are stored in arrays on its row. Detection
and redaction therefore run in a single pass in the JVM, without a shuffle.
"""

import operator
import sys
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    exists,
    explode_outer,
    forall,
    format_string,
    get,
    greatest,
    left,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from cohortlift.llm.expressions import bind_once, prefix_scan
from cohortlift.llm.sampling import bottom_k_sample
from cohortlift.session import build_session, materialize

CONTEXT_CHARS = 32


class SpanDetector(NamedTuple):
    """A regex detector for one PII kind. Its spans are the leftmost, non-overlapping matches that pass ``check``."""

    kind: str
    pattern: str
    # Prefilter regex: present in every text that matches ``pattern``, and much cheaper to search for.
    trigger: str
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and prevent stack
# overflows on very long runs of letters or digits.
BASE_DETECTORS = (
    SpanDetector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    SpanDetector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ip),
    SpanDetector("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card),
    SpanDetector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", _is_phone),
)
CANDIDATE_DETECTORS = (
    SpanDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"at[\])]",
    ),
    SpanDetector(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?::{1,2}\p{XDigit}{1,4}){2,7}(?![\w:])", ":"
    ),
    SpanDetector(
        "phone", r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){5,12}(?!\w)", "[0-9]"
    ),
    SpanDetector("id", r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])", "[0-9]"),
    SpanDetector(
        "account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "[0-9]",
    ),
    SpanDetector("secret", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}", r"[\w+/-]{20}"),
    SpanDetector("secret", r"""(?<=[=:]\x20?["']?)(?!//)[^\s"'=:,;]{6,}+""", "[=:]"),
    # A password in a URL, and a token after "is" that contains a digit or symbol.
    SpanDetector("secret", r"(?<=:)[^\s:/@]++(?=@\w)", "://"),
    SpanDetector(
        "secret",
        r"""(?<=\x20is\x20["']?)(?=\p{L}*+[0-9_#$%&*+-])[^\s"',;.]{6,}+""",
        " is ",
    ),
)
PII_KINDS = ["email", "ip", "card", "phone", "id", "account", "secret"]

# Keywords that precede a value, in English, German, French and Spanish: three sensitive groups, then a benign one.
CONTEXT_PATTERNS = (
    "password|passphrase|passwd|pwd|passwort|mot de passe|contraseña|secret|token|key|bearer",
    "phone|tel|tél|call|mobile|fax|contact|mail",
    "ssn|social security|passport|account|iban|konto|compte|cuenta|address|host",
    "order|invoice|isbn|version|commit|sha|md5|checksum|date|time|total|ticket|part|note|title|class",
)
# API key prefixes used by well-known services.
_API_KEY_PREFIX_PATTERN = (
    "^(?:AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk_live_|sk-|xox[abp]-|eyJ)"
)
# Value formats: date, number with thousands separators, phone number, national ID number, list of numbers.
_FORMAT_PATTERNS = (
    r"^(?:(?:19|20)\d\d[./-]\d\d(?:[./-]?\d\d)|\d\d[./-]\d\d[./-](?:19|20)\d\d)(?!\d)",
    r"^\d{1,3}(?:[ .]\d{3})++$",
    r"^(?:\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d++[ /][\d ]++)$",
    r"^\d{3}[ -]\d\d[ -]\d{4}$",
    r"^[1-9][\d :]*+$",
)


def _extract_spans(text: Column, detector: SpanDetector) -> Column:
    """Return the detector's spans in the text, each with its ``value`` and the context ``before`` and ``after`` it."""

    def locate_matches(parts: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - F.length(parts.values[i])).alias("start"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                parts.values[i].alias("value"),
                right(parts.gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(parts.gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
        offset_deltas = transform(
            parts.values, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_span)

    def matches_to_spans(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, detector.pattern))
        return bind_once(
            struct(values.alias("values"), gaps.alias("gaps")), locate_matches
        )

    matches = when(
        text.rlike(detector.trigger), regexp_extract_all(text, lit(detector.pattern), 0)
    )
    spans = bind_once(coalesce(matches, array()), matches_to_spans)
    return (
        F.filter(spans, lambda span: detector.check(span.value))
        if detector.check
        else spans
    )


def _build_features(span: Column) -> Column:
    """Build the feature array for a candidate span: format features, then context features."""
    value = span.value
    length = F.length(span.value)
    before = lower(span.before)
    features = [
        array_position(lit(PII_KINDS), span.kind),
        length,
        F.length(_extract_digits(value)),
        size(array_distinct(split(value, ""))),
        *(
            regexp_count(value, lit(regex)) / length
            for regex in ("[0-9]", "[A-Z]", r"\p{XDigit}", r"[^\p{L}0-9]")
        ),
        regexp_count(value, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"))
        / length,
        *(value.rlike(regex) for regex in (_API_KEY_PREFIX_PATTERN, *_FORMAT_PATTERNS)),
        *(
            before.rlike(rf"(?<!\p{{L}})(?:{keywords})(?:\W++\p{{L}}{{1,6}})?\W*+$")
            for keywords in CONTEXT_PATTERNS
        ),
        before.rlike(r"""[=:][\x20"']*$"""),
        span.after.rlike(r"^[.,:/-]?[\p{L}0-9]"),
        before.rlike(r"://[^\s/]*:$") & span.after.startswith("@"),
    ]
    return array(*(feature.cast("double") for feature in features))


class Split(NamedTuple):
    """An internal decision tree node. Each child is another node or a leaf value."""

    feature: int
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


class SpanModel(NamedTuple):
    """Gradient-boosted trees and the minimum score (sum of leaf values) at which a candidate is redacted."""

    trees: tuple[Split | float, ...]
    threshold: float

    def score(self, features: Column) -> Column:
        def predict(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return lit(node)
            return when(
                features[node.feature] <= node.threshold, predict(node.at_most)
            ).otherwise(predict(node.above))

        return reduce(operator.add, map(predict, self.trees), lit(0.0))


def _read_tree(node: JavaObject, weight: float) -> Split | float:
    if node.numDescendants() == 0:
        return weight * node.prediction()
    children = _read_tree(node.leftChild(), weight), _read_tree(
        node.rightChild(), weight
    )
    return Split(node.split().featureIndex(), node.split().threshold(), *children)


def fit_span_model(
    labelled_df: DataFrame,
    min_probability: float = 0.8,
    num_trees: int = 12,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Train a model on rows of ``text`` and ground-truth ``spans`` (structs of ``start``, ``end`` and ``kind``).

    A candidate is labelled positive if it exactly matches a ground-truth span. At most ``max_candidates`` are sampled
    by hash: three quarters train the trees and the rest calibrate the threshold. Null texts and null span arrays are
    treated as empty. If no score reaches ``min_probability``, or the training or calibration set is empty, the model
    rejects every candidate and only base spans are detected.
    """
    text = coalesce("text", lit(""))
    candidate = col("proposal")
    candidates = concat(
        *(_extract_spans(text, detector) for detector in CANDIDATE_DETECTORS)
    )
    is_positive = exists(
        "spans",
        lambda span: (span.start == candidate.start)
        & (span.end == candidate.end)
        & (span.kind == candidate.kind),
    )
    examples_df = materialize(
        labelled_df.select(
            xxhash64(text).alias("text_hash"),
            "spans",
            explode_outer(candidates).alias("proposal"),
        )
        .filter(candidate.isNotNull())
        .select(
            xxhash64("text_hash", candidate).alias("draw"),
            (pmod("text_hash", lit(4)) == 0).alias("held_out"),
            _build_features(candidate).alias("values"),
            coalesce(is_positive, lit(False)).cast("double").alias("label"),
        )
    )
    examples_df = materialize(bottom_k_sample(examples_df, col("draw"), max_candidates))
    train_df = examples_df.filter(~col("held_out"))
    holdout_df = examples_df.filter(col("held_out"))
    if train_df.isEmpty() or holdout_df.isEmpty():
        return SpanModel((), float("inf"))

    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    gbt_model = classifier.fit(
        train_df.withColumn("features", array_to_vector("values"))
    )
    roots = (tree._java_obj.rootNode() for tree in gbt_model.trees)
    model = SpanModel(
        tuple(map(_read_tree, roots, gbt_model.treeWeights)), float("inf")
    )

    calibration = IsotonicRegression().fit(
        holdout_df.withColumn("features", model.score(col("values")))
    )
    curve = list(zip(calibration.boundaries, calibration.predictions, strict=True))
    for (low, low_probability), (high, high_probability) in zip(
        [curve[0], *curve], curve, strict=False
    ):
        if high_probability >= min_probability:
            fraction = (
                (min_probability - low_probability)
                / (high_probability - low_probability)
                if high > low
                else 0
            )
            return model._replace(threshold=float(low + fraction * (high - low)))
    return model


# Templates for synthetic training data, as (kind or None for a hard negative, prefixes, formats). Placeholders:
# 9 is a digit, # a hexadecimal digit, ~ a lowercase letter, ^ an uppercase letter or digit, * any letter or digit.
SYNTHETIC_FORMATS = (
    (
        "secret",
        ["password=", "Passwort: ", "pwd = '", "contraseña: ", 'secret: "'],
        ["*" * 9, "~" * 7 + "99", "#" * 18],
    ),
    (
        "secret",
        ['token = "', "api_key=", "Bearer ", "secret key ", "password: "],
        ["#" * 40, "#" * 32, "*" * 24],
    ),
    (
        "secret",
        ["", "", "key ", "id="],
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk_live_" + "*" * 24],
    ),
    ("secret", ["bearer ", "token: "], ["~" * 28, "~~~9~~99~9~~~9~~99~~9~~~"]),
    (
        "secret",
        ["password is ", "passphrase is '"],
        ["~~~~~~99", "^~~~9~~~_9~", "~~~~-~~~~~-~~~~"],
    ),
    (
        "secret",
        ["~~~~~://~~~~:", "~~~~~~~~://~~~:", "~~~~~://:"],
        ["~" * 8, "*" * 12, "~~9~9"],
    ),
    (
        "phone",
        ["", "call ", "Tel. ", "phone: "],
        ["(999) 999-9999", "999-999-9999", "099 99999999", "09 99 99 99 99"],
    ),
    (
        "phone",
        ["call me ", "mobile ", "Fax: "],
        ["9999999999", "9999 999999", "999-9999", "999 999 9999"],
    ),
    ("id", ["", "SSN ", "social security number "], ["999-99-9999", "999 99 9999"]),
    (
        "account",
        ["", "IBAN ", "Konto: "],
        ["DE99 9999 9999 9999 9999 99", "GB99^^^^" + "9" * 14, "FR" + "9" * 25],
    ),
    (
        "email",
        ["", "contact ", "mail: "],
        ["~~~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~~~.org"],
    ),
    (
        "ip",
        ["", "host ", "address "],
        ["2001:db8:####:###:####:####:##:####", "fe80::####:####:####:####"],
    ),
    (
        None,
        ["", "commit ", "sha: ", "md5=", "checksum "],
        ["#" * 40, "#" * 32, "#" * 64],
    ),
    (
        None,
        ["", "order ", "invoice no ", "ISBN ", "ticket: "],
        ["9999999", "9999999999", "978-9-999-99999-9"],
    ),
    (
        None,
        ["", "on ", "date: ", "time="],
        ["2029-09-19", "19.09.2029", "2009-2019", "19:39:49", "09/19/2019"],
    ),
    (
        None,
        ["", "total ", "version: ", "x = "],
        ["99 999 999", "999.999.999", "99.9999999", "9.99.9999", "99.999.99.999"],
    ),
    (
        None,
        ["", "Note: ", "~~~~: ", "~~~~~=", 'title = "'],
        ["~" * 7, "A" + "~" * 9, "~" * 22, "E" + "~" * 28],
    ),
    (
        None,
        ["", "class ", "see "],
        [
            "~~~~~~~-~~~~~~-~~~~~~~",
            "~~~~/~~~~~~~/~~~~9/~~~~~",
            "get~~~~~By~~~~~~Or~~~~~~",
        ],
    ),
    (
        None,
        ["", "~~~~ "],
        [
            "999 999 9999",
            "99 99 99 99",
            "9999 9999",
            "999 9999 99999",
            "9:9:9",
            "9:99:9:9",
        ],
    ),
    (None, ["it is ", "~~~~~ is "], ["~~~~-~~~~~", "~~~9999", "99-~~~~"]),
    (
        None,
        ["", "~~~~: "],
        ["INTERNATIONALIZATIONS", "CONTENT_TRANSFER_ENCODING", "-" * 30, "RESERVED"],
    ),
)
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
_ALPHABETS = {
    "9": _DIGITS,
    "#": _DIGITS + "abcdef",
    "~": _SMALL,
    "^": _SMALL.upper() + "234567",
    "*": _SMALL + _SMALL.upper() + _DIGITS,
}


def generate_synthetic_texts(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Generate synthetic labelled texts for :func:`fit_span_model`, for use when no annotated data is available."""
    cases = [
        (kind or "", prefix, value_format)
        for kind, prefixes, formats in SYNTHETIC_FORMATS
        for prefix in prefixes
        for value_format in formats
    ]
    case_index = (col("id") % len(cases)).cast("int")
    kind, prefix, value_format = (
        split(lit("\n".join(column)), "\n")[case_index]
        for column in zip(*cases, strict=True)
    )
    alphabets = create_map(*(lit(part) for pair in _ALPHABETS.items() for part in pair))

    def fill_template(template: Column) -> Column:
        def sample_char(symbol: Column, position: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
            return substring(
                alphabet,
                pmod(F.hash("id", template, position), F.length(alphabet)) + 1,
                1,
            )

        return array_join(transform(split(template, ""), sample_char), "")

    suffix = element_at(
        lit([" ~~~~ ~~", ", ~~~", "\n~~~~~", '" ~~~']), pmod(F.hash("id"), lit(4)) + 1
    )
    suffix = when(prefix.contains("://"), "@~~~~~:9999/~~~").otherwise(suffix)
    parts_df = spark.range(rows).select(
        kind.alias("kind"),
        fill_template(concat(lit("~~~~~ ~~~ "), prefix)).alias("before"),
        fill_template(value_format).alias("value"),
        fill_template(suffix).alias("after"),
    )
    span = struct(
        F.length("before").alias("start"),
        F.length(concat("before", "value")).alias("end"),
        "kind",
    )
    spans = when(col("kind") != "", array(span))
    return parts_df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the text's PII spans, sorted by position.

    Each span is a struct of ``start``, ``end`` (in code points, exclusive), ``kind`` and ``base``. All base spans are
    included. An accepted candidate is dropped if another span contains it; for identical ranges, the base span takes
    precedence, then the highest-scoring candidate. A null text has no spans.
    """
    text = coalesce(text, lit(""))

    def to_sort_key(span: Column, score: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("minus_end"),
            (-score).alias("cost"),
            span.kind.alias("kind"),
        )

    base_spans = concat(
        *(_extract_spans(text, detector) for detector in BASE_DETECTORS)
    )
    base_spans = transform(
        base_spans, lambda span: to_sort_key(span, lit(float("inf")))
    )
    candidates = concat(
        *(_extract_spans(text, detector) for detector in CANDIDATE_DETECTORS)
    )
    candidates = transform(
        candidates,
        lambda span: to_sort_key(span, bind_once(_build_features(span), model.score)),
    )
    accepted_spans = F.filter(candidates, lambda span: -span.cost >= model.threshold)
    sorted_spans = transform(
        sort_array(concat(base_spans, accepted_spans)),
        lambda span: struct(
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            span.kind.alias("kind"),
            (span.cost == float("-inf")).alias("base"),
        ),
    )

    def drop_nested_candidates(spans: Column) -> Column:
        return bind_once(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            ),
        )

    return bind_once(sorted_spans, drop_nested_candidates)


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``<EMAIL>``. Overlapping spans merge into the first."""

    def replace_spans(state: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(state.characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(state.reach, i - 1), lit(0))
            placeholder = format_string("<%s>", upper(span.kind))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        trailing_text = slice_text(element_at(state.reach, -1), size(state.characters))
        return concat_ws("", transform(state.spans, render_segment), trailing_text)

    def redact_if_needed(pii_spans: Column) -> Column:
        # substring scans from the start of the text on every call, whereas a character array has O(1) indexing.
        chars = split(text, "").alias("characters")
        max_ends = prefix_scan(pii_spans["end"], greatest).alias("reach")
        redacted = bind_once(
            struct(pii_spans.alias("spans"), chars, max_ends), replace_spans
        )
        return when(size(pii_spans) > 0, redacted).otherwise(text)

    return bind_once(spans, redact_if_needed)


def find_personal_data(documents_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`detect_pii_spans` for each input row.

    Rows are processed independently, so null IDs and duplicate rows are preserved. Long texts are scanned in full, in
    roughly linear time. Other columns are ignored, and empty input produces empty output.
    """
    return documents_df.select(
        "doc_id", detect_pii_spans(col("text"), model).alias("spans")
    )


def redact_documents(documents_df: DataFrame, model: SpanModel) -> DataFrame:
    """Redact ``text`` and set ``n_chars`` to the new length. Null texts and other columns are unchanged."""
    text = col("text")
    return documents_df.withColumn(
        "text", redact_text(text, detect_pii_spans(text, model))
    ).withColumn("n_chars", F.length(text).cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a SHA-256 of its base spans, and all its spans as a string."""
    model = fit_span_model(generate_synthetic_texts(spark))
    spans_df = find_personal_data(
        spark.read.parquet(f"{data_dir}/documents.parquet"), model
    )

    def serialize_spans(spans: Column) -> Column:
        keyed_spans = transform(
            spans,
            lambda span: struct(
                array_position(lit(PII_KINDS), span.kind), span.alias("span")
            ),
        )
        by_kind = sort_array(keyed_spans)["span"]
        return array_join(
            transform(
                by_kind, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.base & (span.kind == kind)))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *(count_base_spans(detector.kind) for detector in BASE_DETECTORS),
        sha2(serialize_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def main(
    documents_path: str, output_path: str, labelled_path: str | None = None
) -> None:
    """Write redacted documents to a new Parquet table. Train on ``labelled_path`` if given, else on synthetic data."""
    spark = build_session()
    model = fit_span_model(
        spark.read.parquet(labelled_path)
        if labelled_path
        else generate_synthetic_texts(spark)
    )
    redact_documents(spark.read.parquet(documents_path), model).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
