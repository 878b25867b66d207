"""Allow or block pages by URL, using hand-written site rules first and falling back to mined association rules.

Each URL is split into a set of tokens, each prefixed with its URL component. FP-growth (Han, Pei and Yin, 2000) finds
the frequent itemsets among URLs labelled as blocked. An itemset becomes a rule if it meets the minimum confidence and
has higher confidence than all its proper subsets. Rules are matched through an inverted index on each rule's rarest
token, so a URL is only compared with rules it could satisfy.

Spark's ``FPGrowth`` enumerates every frequent itemset, so the baskets are first reduced without losing any rules: tokens
that cannot be part of a longer rule are excluded, and tokens that always co-occur are collapsed into one. If a group of
similar long URLs could still produce too many frequent itemsets, the same rules are mined level-wise instead, using the
allowed URLs to prune each level.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    forall,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cohortlift.operators.joins import (
    broadcast_if_small,
    broadcast_or_salt,
    skew_aware_join,
)
from cohortlift.session import build_session, materialize

# Each key is a host, which also matches its subdomains, followed by a path prefix.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words that mark a host as gambling, adult, pharmacy spam or advertising.
SEED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Maximum number of frequent itemsets that FPGrowth may be asked to enumerate.
ITEMSET_LIMIT = 1_000_000

_URL_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS, group) for group in (1, 2, 3)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path, query


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase word and number tokens, such as ``host:casino``, ``path:en``, ``query:ref``."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = regexp_extract_all(lower(component), lit(r"\p{L}+|\p{N}+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(*map(tokenize_component, ("host:", "path:", "query:"), _parse_url(url)))
    )


def match_site_rule(url: Column, site_rules: Mapping[str, str]) -> Column:
    """Return the longest matching site rule as a struct of ``rule`` and ``verdict``. Ties go to the longer host."""
    host, path, _ = _parse_url(url)
    matches = []
    for rule in sorted(site_rules, key=lambda rule: (-len(rule), -rule.index("/"))):
        domain, slash, prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + prefix
        )
        matches.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(site_rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _join_token_index(holders: DataFrame, index: DataFrame) -> DataFrame:
    """Explode ``tokens`` and join to ``index`` on ``token``. The key is skewed: some tokens are in nearly every URL."""
    return broadcast_or_salt(
        holders.withColumn("token", explode("tokens")), index, ["token"], "inner"
    )


def _match_rules(holders: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of the row's ``tokens``."""
    return _join_token_index(holders, rules).filter(
        forall("items", lambda item: array_contains("tokens", item))
    )


def _label_counts() -> tuple[Column, Column]:
    return count_if("blocked").alias("support"), count_if(~col("blocked")).alias(
        "allowed"
    )


def _confidence() -> Column:
    return col("support") / (col("support") + col("allowed"))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    itemset_limit: int = ITEMSET_LIMIT,
) -> DataFrame:
    """Mine blocking rules from a DataFrame of ``url`` and ``blocked``.

    Returns one row per rule with its ``items``, index ``token``, ``support`` and ``confidence``.

    An itemset is frequent if it matches at least a ``min_support`` fraction of the blocked URLs and no fewer than
    ``min_urls`` of them. Every frequent itemset, of any length, is returned if it reaches ``min_confidence`` and has
    higher confidence than all its proper subsets. Rows with a null URL or label are dropped and the rest deduplicated.
    The result is empty if no URLs are blocked. ``itemset_limit`` only selects the mining algorithm.
    """
    examples = (
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = materialize(examples.withColumn("tokens", tokenize_url(col("url"))))
    n_blocked, n_allowed = examples.agg(*_label_counts()).first()
    min_count = math.ceil(max(min_urls, min_support * n_blocked, 1))
    frequent_tokens = materialize(
        examples.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(*_label_counts(), bit_xor(xxhash64("url", "blocked")).alias("holders"))
        .filter(col("support") >= min_count)
    )
    # A token in no allowed URL already has confidence 1, and a token in all of them cannot raise a rule's confidence.
    equivalent_tokens = materialize(
        frequent_tokens.filter(col("allowed").between(1, n_allowed - 1))
        .groupBy("holders", "support", "allowed")
        .agg(F.min("token").alias("token"), collect_list("token").alias("twins"))
    )
    blocked_tokens = _join_token_index(
        examples.filter(col("blocked")), equivalent_tokens.select("token")
    )
    baskets = materialize(
        blocked_tokens.groupBy("url")
        .agg(collect_list("token").alias("items"))
        .select("items")
    )
    n_baskets, n_subsets = baskets.agg(
        count("*"), F.sum(F.pow(2, size("items")))
    ).first()

    # A pattern's items are ordered rarest first, and ``to_beat`` is the highest confidence among its proper subsets.
    candidates = frequent_tokens.select(
        array("token").alias("items"), "support", "allowed", lit(0.0).alias("to_beat")
    )
    if n_baskets >= min_count and n_subsets / min_count > itemset_limit:
        candidates = _mine_frequent_itemsets(
            examples, frequent_tokens, candidates, min_count
        )
    elif n_baskets >= min_count:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
        )
        confident = _filter_confident_itemsets(
            materialize(itemsets.toDF("items", "support")), examples, min_confidence
        )
        candidates = candidates.unionByName(
            _expand_equivalent_tokens(
                confident.filter(size("items") > 1), equivalent_tokens
            )
        )
    items, confidence = col("items"), _confidence()
    return candidates.filter(
        (confidence >= min_confidence) & (confidence > col("to_beat"))
    ).select(
        sort_array(items).alias("items"),
        items[0].alias("token"),
        "support",
        confidence.alias("confidence"),
    )


def _filter_confident_itemsets(
    itemsets: DataFrame, examples: DataFrame, min_confidence: float
) -> DataFrame:
    """Keep the itemsets that reach ``min_confidence`` and have higher confidence than all their proper subsets."""
    index_token = col("items")[0].alias("token")
    allowed_matches = _match_rules(
        examples.filter(~col("blocked")), itemsets.select("items", index_token)
    )
    confident = materialize(
        itemsets.join(
            allowed_matches.groupBy("items").agg(count("*").alias("allowed")),
            "items",
            "left",
        )
        .fillna(0)
        .filter(_confidence() >= min_confidence)
    )
    subsets = confident.select("items", index_token, _confidence().alias("confidence"))
    redundant = _match_rules(
        confident.select(col("items").alias("tokens"), "support", "allowed"), subsets
    ).filter((size("items") < size("tokens")) & (col("confidence") >= _confidence()))
    non_redundant = confident.join(
        redundant.select(col("tokens").alias("items")), "items", "left_anti"
    )
    return non_redundant.withColumn("to_beat", lit(0.0))


def _expand_equivalent_tokens(
    patterns: DataFrame, equivalent_tokens: DataFrame
) -> DataFrame:
    """Expand each pattern into the Cartesian product of its tokens' equivalents (tokens that always co-occur)."""

    def extend_prefixes(acc: Column, options: Column) -> Column:
        return flatten(
            transform(
                acc,
                lambda prefix: transform(
                    options, lambda token: array_append(prefix, token)
                ),
            )
        )

    exploded = patterns.select("*", posexplode("items").alias("place", "token"))
    return (
        exploded.join(equivalent_tokens.select("token", "twins"), "token")
        .groupBy(*patterns.columns)
        .agg(
            sort_array(collect_list(struct("place", "twins")))["twins"].alias("options")
        )
        .withColumn(
            "items",
            explode(
                aggregate(
                    "options",
                    array(array()).cast("array<array<string>>"),
                    extend_prefixes,
                )
            ),
        )
        .drop("options")
    )


def _mine_frequent_itemsets(
    examples: DataFrame,
    frequent_tokens: DataFrame,
    singletons: DataFrame,
    min_count: int,
) -> DataFrame:
    """Return ``singletons`` and all frequent itemsets that could be rules, mined level-wise from conditional bases."""
    items = col("items")
    support = col("support")
    allowed = col("allowed")
    counts = _label_counts()
    confidence = _confidence()
    sums = F.sum(support).alias("support"), F.sum(allowed).alias("allowed")
    tokens_by_freq_desc = sort_array(
        collect_list(struct((support + allowed).alias("urls"), "token")), asc=False
    )
    # An itemset's conditional pattern base holds the prefix paths of more frequent tokens that co-occur with it, with
    # identical paths merged. The base of the empty itemset is the whole FP-tree.
    pattern_bases = (
        _join_token_index(examples, frequent_tokens)
        .groupBy("url", "blocked")
        .agg(tokens_by_freq_desc["token"].alias("path"))
        .groupBy("path")
        .agg(*counts)
        .withColumn("items", array().cast("array<string>"))
    )
    patterns = all_patterns = singletons
    extended_items = array_append(items, col("token")).alias("items")

    # A pattern that matches no allowed URL already has confidence 1, so only the others are extended.
    while not (frontier := patterns.filter(allowed > 0)).isEmpty():
        branches = (
            frontier.select(
                F.slice(items, 1, size(items) - 1).alias("items"),
                element_at(items, -1).alias("token"),
            )
            .groupBy("items")
            .agg(collect_list("token").alias("branches"))
        )
        pattern_bases = materialize(
            skew_aware_join(
                pattern_bases, broadcast_if_small(branches), ["items"], "inner"
            )
            .withColumn(
                "path",
                F.filter("path", lambda token: array_contains("branches", token)),
            )
            .select(
                items,
                "path",
                support,
                allowed,
                posexplode("path").alias("place", "token"),
            )
            .filter(col("place") > 0)
            .groupBy(extended_items, F.slice("path", 1, col("place")).alias("path"))
            .agg(*sums)
        )
        subsets = frontier.select(
            items.alias("subset"),
            allowed.alias("subset_allowed"),
            greatest(confidence, "to_beat").alias("best"),
        )
        # Each token must exclude an allowed URL that the other tokens match. Otherwise it is redundant (as when two
        # tokens always co-occur): this pattern and all its supersets have at least the same confidence without it.
        patterns = materialize(
            pattern_bases.withColumn("token", explode("path"))
            .groupBy(extended_items)
            .agg(*sums)
            .filter(support >= min_count)
            .withColumn(
                "subset",
                explode(transform(items, lambda token: array_remove(items, token))),
            )
            .join(subsets, "subset")
            .groupBy(items, support, allowed)
            .agg(
                count_if(allowed < col("subset_allowed")).alias("needed_tokens"),
                F.max("best").alias("to_beat"),
            )
            .filter(col("needed_tokens") == size(items))
            .drop("needed_tokens")
        )
        all_patterns = all_patterns.unionByName(patterns)
    return all_patterns


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Mapping[str, str] = SITE_RULES
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    Returns one row per input row with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and
    ``confidence``.

    A matching site rule takes precedence. Otherwise the verdict is ``block`` if any mined rule matches and ``allow`` if
    none does. The reported mined rule is the first by confidence, support and rule text, all descending. A null URL, or
    one without ``://``, has an empty host and path and is allowed. Null IDs are preserved, duplicate rows get the same
    verdict, other columns are ignored, and empty input gives empty output. Long URLs are not truncated.
    """
    urls = pages.select(
        "page_id",
        "url",
        struct("page_id", xxhash64("url").alias("url_hash")).alias("page"),
    )
    best_matches = (
        _match_rules(
            urls.select("page", tokenize_url(col("url")).alias("tokens")), mined_rules
        )
        .groupBy("page")
        .agg(
            F.max(
                struct("confidence", "support", concat_ws(" & ", "items").alias("rule"))
            ).alias("mined")
        )
    )
    host, path, _ = _parse_url(col("url"))
    mined_verdict = when(col("mined").isNotNull(), "block").otherwise("allow")
    return (
        urls.join(best_matches, "page", "left")
        .withColumn("site", match_site_rule(col("url"), site_rules))
        .select(
            "page_id",
            host.alias("host"),
            path.alias("path"),
            "site.rule",
            coalesce("site.verdict", mined_verdict).alias("verdict"),
            col("mined.rule").alias("mined_rule"),
            "mined.confidence",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for every page's URL.

    Crawl data has no URL labels, so they are bootstrapped: a URL is labelled as blocked if a site rule blocks it or its
    host contains a seed word. The mined rules generalise these labels to other tokens associated with blocked URLs.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    url = col("url")
    has_seed_word = arrays_overlap(
        tokenize_url(url), lit([f"host:{word}" for word in SEED_WORDS])
    )
    labelled = pages.select(
        url,
        (
            has_seed_word
            | match_site_rule(url, SITE_RULES)["verdict"].eqNullSafe("block")
        ).alias("blocked"),
    )
    return classify_urls(pages, mine_rules(labelled))


def main(pages_path: str, labelled_path: str, output_dir: str) -> None:
    """Mine rules from a table of ``url`` and ``blocked``, and write new ``rules`` and ``verdicts`` Parquet tables."""
    spark = build_session()
    mine_rules(spark.read.parquet(labelled_path)).write.parquet(f"{output_dir}/rules")
    verdicts = classify_urls(
        spark.read.parquet(pages_path), spark.read.parquet(f"{output_dir}/rules")
    )
    verdicts.write.parquet(f"{output_dir}/verdicts")


if __name__ == "__main__":
    main(*sys.argv[1:])
