"""Declarative success metrics, each defined by a source table, filter rules, and client and date columns."""

import warnings
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from cohortlift.functions.columns import card_client_key, client_key, explode_variants
from cohortlift.sources.tables import Tables
from cohortlift.validation import require_columns, require_date


def _matches_any_combination(
    columns: Sequence[str], combinations: Sequence[Sequence[Any]]
) -> Column:
    def matches(values: Sequence[Any]) -> Column:
        return reduce(
            and_,
            (
                col(column) == value
                for column, value in zip(columns, values, strict=True)
            ),
        )

    return reduce(or_, map(matches, combinations), lit(False))


# Every rule kind is a simple comparison, so it supports predicate pushdown to the Parquet scan.
RULE_BUILDERS: Mapping[str, Callable[[Any, Any], Column]] = {
    "equals": lambda column, value: col(column) == value,
    "in_list": lambda column, values: col(column).isin(list(values)),
    "column_pairs": _matches_any_combination,
    "not_null": lambda column, _: col(column).isNotNull(),
    "greater_than": lambda column, value: col(column) > value,
    "at_least": lambda column, value: col(column) >= value,
    "starts_with": lambda column, prefix: col(column).startswith(prefix),
}


@dataclass(frozen=True)
class Rule:
    """A filter condition on a source row. Null values never match.

    The ``column_pairs`` kind takes several columns and their allowed value combinations.
    """

    kind: str
    column: str | Sequence[str]
    value: Any = None

    @property
    def columns(self) -> Sequence[str]:
        """The columns that the rule reads."""
        return [self.column] if isinstance(self.column, str) else self.column


@dataclass(frozen=True)
class SemiJoinFilter:
    """A filter that keeps source rows whose ``column`` matches the ``key`` of a ``table`` row satisfying ``rules``."""

    column: str
    table: str
    key: str
    rules: Sequence[Rule] = ()


@dataclass(frozen=True)
class Metric:
    """The definition of a success metric.

    Attributes:
        name: The name used to reference the metric in the campaign catalog.
        source: The source table containing the metric's events.
        client_field: The column that identifies the client.
        date_field: The column containing the success date.
        rules: Filter conditions, all of which a row must satisfy.
        client_in_card: Whether ``client_field`` is a card number with the client number embedded in it.
        listed_in: An optional semi-join filter against another table.
        once_a_day: Whether to deduplicate outcomes per client and day, e.g. for retried requests.
        description: The business definition of the metric.
    """

    name: str
    source: str
    client_field: str
    date_field: str
    rules: Sequence[Rule] = ()
    client_in_card: bool = False
    listed_in: SemiJoinFilter | None = None
    once_a_day: bool = False
    description: str = ""

    @property
    def tables(self) -> list[str]:
        """The tables that the metric reads."""
        return [self.source, self.listed_in.table] if self.listed_in else [self.source]

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> Self:
        """Build a metric from a dictionary, such as one loaded from a JSON file."""

        def parse_rules(config: Mapping[str, Any]) -> dict[str, Any]:
            return {
                **config,
                "rules": tuple(Rule(**rule) for rule in config.get("rules", ())),
            }

        semi_join = definition.get("listed_in")
        return cls(
            **{
                **parse_rules(definition),
                "listed_in": (
                    SemiJoinFilter(**parse_rules(semi_join)) if semi_join else None
                ),
            }
        )


def apply_rules(df: DataFrame, rules: Sequence[Rule], stage: str) -> DataFrame:
    """Filter to rows that satisfy every rule. Raise on a missing column; warn on and skip an unknown rule kind."""
    require_columns(df, [column for rule in rules for column in rule.columns], stage)
    condition = lit(True)
    for rule in rules:
        if rule.kind in RULE_BUILDERS:
            condition &= RULE_BUILDERS[rule.kind](rule.column, rule.value)
        else:
            warnings.warn(
                f"{stage}: ignoring a rule of the unknown kind {rule.kind!r}",
                stacklevel=2,
            )
    return df.filter(condition)


def extract_metric_outcomes(
    metric: Metric, tables: Tables, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a metric's outcomes as ``clnt_no``, ``success_dt`` and the ``keep`` columns. Nulls are preserved."""
    outcomes = _filter_qualifying_rows(metric, tables).select(
        _client_key(metric).alias("clnt_no"),
        to_date(metric.date_field).alias("success_dt"),
        *keep,
    )
    return outcomes.distinct() if metric.once_a_day else outcomes


def extract_all_outcomes(
    metrics: Sequence[Metric], tables: Tables, countable: bool = True
) -> DataFrame:
    """Return the outcomes of several metrics as ``metric_name``, ``clnt_no`` and ``success_dt``.

    Metrics that differ only in their date column share one scan. Callers that need outcome dates but not counts can
    pass ``countable=False`` to skip the shuffle that deduplicates retries per client and day.
    """
    tables.open_all(table for metric in metrics for table in metric.tables)
    metrics_by_scan = defaultdict(list)
    for metric in metrics:
        require_date(tables[metric.source], metric.date_field, f"metric {metric.name}")
        metrics_by_scan[
            repr(replace(metric, name="", date_field="", description=""))
        ].append(metric)

    def scan_outcomes(group: list[Metric]) -> DataFrame:
        # Compute the client key inside the generator, or Spark would re-evaluate it for every pushed-down null check.
        exploded_metrics = explode_variants(
            {
                "metric_name": metric.name,
                "clnt_no": _client_key(metric),
                "success_dt": to_date(metric.date_field),
            }
            for metric in group
        )
        outcomes = _filter_qualifying_rows(group[0], tables).select(exploded_metrics)
        return outcomes.distinct() if countable and group[0].once_a_day else outcomes

    return reduce(DataFrame.union, map(scan_outcomes, metrics_by_scan.values()))


def _filter_qualifying_rows(metric: Metric, tables: Tables) -> DataFrame:
    stage = f"metric {metric.name}"
    source_df = require_columns(tables[metric.source], [metric.client_field], stage)
    require_date(source_df, metric.date_field, stage)
    filtered_df = apply_rules(source_df, metric.rules, stage)
    if semi_join := metric.listed_in:
        require_columns(source_df, [semi_join.column], stage)
        lookup_df = apply_rules(
            require_columns(tables[semi_join.table], [semi_join.key], stage),
            semi_join.rules,
            stage,
        )
        filtered_df = filtered_df.join(
            lookup_df.select(col(semi_join.key).alias(semi_join.column)),
            semi_join.column,
            "left_semi",
        )
    return filtered_df


def _client_key(metric: Metric) -> Column:
    key_fn = card_client_key if metric.client_in_card else client_key
    return key_fn(col(metric.client_field))
