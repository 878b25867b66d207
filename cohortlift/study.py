"""The ``Study`` class, which applies the operators to one set of source tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial
from threading import Lock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from cohortlift.metric_library import STANDARD_METRICS
from cohortlift.operators import attribution, curves, design, engagement, fulfillment
from cohortlift.operators.assignments import (
    clean_decisions,
    deduplicate_assignments,
    summarize_decisions,
)
from cohortlift.operators.bloom import BloomFilter
from cohortlift.operators.campaigns import (
    explode_campaign_goals,
    filter_measured_campaigns,
)
from cohortlift.operators.joins import (
    broadcast_if_small,
    is_bucketed,
    mark_hot_keys,
    mark_key_distribution,
)
from cohortlift.operators.metrics import Metric, Rule, extract_all_outcomes
from cohortlift.session import run_concurrently, materialize
from cohortlift.sources.schemas import OUTCOMES_SCHEMA
from cohortlift.sources.tables import Tables, empty_table, is_auto_broadcastable
from cohortlift.validation import require_columns

# Named queries use these fixed years and run date instead of the system clock, so that results are reproducible.
REPORT_YEARS = (2025, 2026)
DEFAULT_RUN_DATE = date(2026, 3, 31)


@dataclass(frozen=True, eq=False)
class Study:
    """A selection of campaigns and years, with the derived tables that most analyses build on.

    All campaigns share one query plan with the campaign in every key, so adding campaigns does not add scans.

    Attributes:
        tables: The source tables.
        campaigns: The campaign codes to include. Defaults to all.
        years: The years whose daily loads are read. Defaults to all.
        metrics: The metrics that campaigns may reference in the catalog.
        stored_outcomes: Precomputed outcomes (``metric_name``, ``clnt_no``, ``success_dt``) to use instead of the
            metrics' sources, such as a curated table or a warehouse result.
        cohorts: The cohorts (``mne``, ``cohort``) to restrict the assignments to. Defaults to all.
        prepared: Precomputed, deduplicated assignments to use instead of the raw decisions.
        scoped: Whether to filter outcomes to the targeted clients before the shuffle. This costs a scan of two columns
            of the decisions, which is not worthwhile when nearly every client is targeted for every metric.
    """

    tables: Tables
    campaigns: Sequence[str] | None = None
    years: Sequence[int] | None = None
    metrics: Sequence[Metric] = STANDARD_METRICS
    stored_outcomes: DataFrame | None = None
    cohorts: DataFrame | None = None
    prepared: DataFrame | None = None
    scoped: bool = True
    _census_lock: Lock = field(default_factory=Lock, init=False, repr=False)

    def __post_init__(self) -> None:
        if isinstance(self.campaigns, str):
            raise TypeError(
                f"campaigns must be a list of codes, such as [{self.campaigns!r}]"
            )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, **scope: Any) -> Self:
        """Create a study from the Parquet tables in ``data_dir``. ``scope`` sets any of the other attributes."""
        return cls(Tables.from_folder(spark, data_dir), **scope)

    @classmethod
    def for_report(cls, spark: SparkSession, data_dir: str, **scope: Any) -> Self:
        """Create the study for a named query, covering ``REPORT_YEARS`` unless ``scope`` overrides the years."""
        return cls(
            Tables.from_folder(spark, data_dir), **{"years": REPORT_YEARS, **scope}
        )

    def arrived(self, after: date | None = None, through: date | None = None) -> Self:
        """Return a copy restricted to source rows whose arrival date is in the range (``after``, ``through``]."""
        return replace(self, tables=self.tables.arrived(after, through))

    def without_outcomes(self) -> Self:
        """Return a copy with no outcomes, for determining which curves exist without scanning the outcome sources."""
        empty_df = empty_table(self.catalog.sparkSession, OUTCOMES_SCHEMA)
        return replace(self, stored_outcomes=empty_df, scoped=False)

    def of_goals(self, *goals: str) -> Self:
        """Return the study restricted to the metrics that measure these goals for the selected campaigns or cohorts.

        When cohorts are selected, each metric also gets a lower date bound at the earliest cohort it measures. Like
        the metric's other rules, this predicate is pushed down to the scan.
        """
        if self.campaigns is None and self.cohorts is None:
            return self
        if self.cohorts is None:
            used_names = {
                name for (name,) in self.goals(*goals).select("metric_name").collect()
            }
            metrics = [metric for metric in self.metrics if metric.name in used_names]
        else:
            cohorts_by_metric = self.cohorts.join(self.goals(*goals), "mne").groupBy(
                "metric_name"
            )
            start_dates = dict(
                cohorts_by_metric.agg(F.min(col("cohort").cast("date"))).collect()
            )
            metrics = [
                replace(
                    metric,
                    rules=(
                        *metric.rules,
                        Rule("at_least", metric.date_field, start_dates[metric.name]),
                    ),
                )
                for metric in self.metrics
                if metric.name in start_dates
            ]
        return replace(self, metrics=metrics) if metrics else self.without_outcomes()

    @property
    def metric_names(self) -> list[str]:
        """The names of the study's metrics."""
        return [metric.name for metric in self.metrics]

    @cached_property
    def sources(self) -> Tables:
        """The source tables, filtered to the study's years."""
        return self.tables.in_years(self.years)

    @cached_property
    def decisions(self) -> DataFrame:
        """Cleaned targeting decisions, not deduplicated. Cheaper than assignments when duplicates do not matter."""
        if self.prepared is not None:
            return self.prepared
        return clean_decisions(self.sources["assignments"], self.campaigns)

    @cached_property
    def assignments(self) -> DataFrame:
        """The deduplicated assignments of both measured and unmeasured campaigns."""
        if self.cohorts is None:
            return (
                deduplicate_assignments(self.decisions)
                if self.prepared is None
                else self.prepared
            )
        start_date = lit(self.cohorts.agg(F.min("cohort")).first()[0]).cast("date")
        recent_df = self.decisions.filter(col("treatmt_strt_dt") >= start_date)
        return deduplicate_assignments(
            recent_df.join(self.cohorts, ["mne", "cohort"], "left_semi")
        )

    @cached_property
    def outline(self) -> DataFrame:
        """A materialized summary per deployment, cohort and arm, with ``is_email`` and the last ``treatmt_end_dt``."""
        return self._census.filter(~col("of_sample")).drop("of_sample", "sampled_key")

    @cached_property
    def joinable(self) -> DataFrame:
        """The assignments with hot client keys marked, so that joins on client can spread them over many tasks."""
        if self.cohorts is not None:
            return mark_hot_keys(self.assignments, "clnt_no")
        return self.with_hot_clients(self.assignments)

    def with_hot_clients(self, df: DataFrame) -> DataFrame:
        """Mark the clients with a large share of the decisions as hot keys in a DataFrame derived from decisions."""
        return mark_key_distribution(
            df,
            "clnt_no",
            self._census.filter(col("of_sample")).select("sampled_key", "count"),
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog rows of the study's campaigns."""
        return self._of_campaigns("campaign_catalog")

    @cached_property
    def labels(self) -> DataFrame:
        """The labels, roles and planned shares of the arms and segments of the study's campaigns."""
        return self._of_campaigns("group_labels")

    @cached_property
    def measured(self) -> DataFrame:
        """The catalog rows of the campaigns that can be measured."""
        return filter_measured_campaigns(self.catalog, self.metrics)

    @cached_property
    def population(self) -> DataFrame:
        """The assignments of the measured campaigns."""
        return self.joinable.join(self.measured.select("mne"), "mne")

    def goals(self, *goals: str) -> DataFrame:
        """Return one row per measured campaign and goal (``metric``), with the ``metric_name`` that measures it."""
        is_known_metric = col("metric_name").isin(self.metric_names)
        return (
            explode_campaign_goals(self.measured, goals)
            .filter(is_known_metric)
            .select("mne", "metric", "metric_name")
        )

    def targets(self, *goals: str) -> DataFrame:
        """Return the population with one row per assignment and requested goal that its campaign defines."""
        return self.joinable.join(self.goals(*goals), "mne")

    def targets_of_all_metrics(self) -> DataFrame:
        """Return the population crossed with every metric, regardless of campaign goals, with ``is_primary`` added."""
        campaign_metrics_df = self.measured.withColumn(
            "metric_name", explode(lit(self.metric_names))
        )
        is_primary = (col("metric_name") == col("primary_metric")).alias("is_primary")
        return self.joinable.join(
            campaign_metrics_df.select("mne", "metric_name", is_primary), "mne"
        )

    def outcomes(self, countable: bool = False) -> DataFrame:
        """Return the outcomes of all metrics. Set ``countable`` if outcome counts matter and not just their dates."""
        if self.stored_outcomes is not None:
            return self.stored_outcomes
        return extract_all_outcomes(self.metrics, self.sources, countable)

    def client_filter(self, *goals: str) -> BloomFilter:
        """Build a Bloom filter of the (metric, client) pairs targeted for the given goals."""
        clients_df = self.decisions if self.cohorts is None else self.assignments
        return BloomFilter.of(
            clients_df.join(self.goals(*goals), "mne").select(*attribution.TIMELINE_KEY)
        )

    def outcomes_for(self, *goals: str, countable: bool = False) -> DataFrame:
        """Return the outcomes relevant to the given goals, possibly with Bloom filter false positives.

        The filter is skipped where it would save nothing: bucketed outcomes are not shuffled, and shuffling a few
        megabytes is faster than building the filter.
        """
        goal_study = self.of_goals(*goals)
        outcomes_df = require_columns(
            goal_study.outcomes(countable), OUTCOMES_SCHEMA, "outcomes"
        )
        if (
            not goal_study.scoped
            or is_bucketed(outcomes_df, "clnt_no")
            or is_auto_broadcastable(outcomes_df)
        ):
            return outcomes_df
        return self.client_filter(*goals).prune(outcomes_df)

    def successes(self, *goals: str, open_ended: bool = False) -> DataFrame:
        """Return the targets of the given goals, each with its first success."""
        return attribution.attribute_first_success(
            *self._targets_and_outcomes(goals, countable=False), open_ended
        )

    def counted_successes(self, *goals: str) -> DataFrame:
        """Like :meth:`successes`, with the number of outcomes in each window as ``success_count``."""
        targets_df, outcomes_df = self._targets_and_outcomes(goals, countable=True)
        return attribution.with_success_totals(
            targets_df, outcomes_df, {"success_count": lit(1)}
        )

    def conversion_curves(self, *goals: str) -> DataFrame:
        """Return the conversion curve for each cell and goal."""
        return curves.conversion_curves(self.successes(*goals))

    @cached_property
    def roles(self) -> DataFrame:
        """The role of each arm: treatment or control."""
        return design.arm_roles(self.outline, self.labels)

    def with_roles(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``grp_role`` to a DataFrame without shuffling it by arm, which is a low-cardinality key."""
        return design.with_roles(df, self._broadcast_roles, how)

    def sided_successes(self, *goals: str, open_ended: bool = False) -> DataFrame:
        """Return the :meth:`successes` that have an arm, with the arm's ``grp_role``."""
        build_successes = partial(self.successes, *goals, open_ended=open_ended)
        return design.with_roles(
            *run_concurrently(build_successes, lambda: self._broadcast_roles)
        )

    def sided_curves(self, *goals: str) -> DataFrame:
        """Return the :meth:`conversion_curves` with each arm's ``grp_role``."""
        return curves.conversion_curves(
            self.sided_successes(*goals), (*curves.CURVE_KEYS, "grp_role")
        )

    @cached_property
    def recipients(self) -> DataFrame:
        """The vendor's recipients that identify a client, with widely shared addresses marked as hot keys."""
        return mark_hot_keys(
            engagement.filter_identified_recipients(self.sources["feedback_master"]),
            engagement.ADDRESS_COLUMN,
        )

    def feedback(
        self,
        event_codes: Mapping[str, int],
        deployments_df: DataFrame | None = None,
        selection: engagement.EventSelection = "last",
    ) -> DataFrame:
        """Return flags and dates for the given events, per client and deployment."""
        recipients_df, events_df = run_concurrently(
            lambda: self.recipients, lambda: self.sources["feedback_events"]
        )
        return engagement.pivot_feedback(
            recipients_df, events_df, event_codes, deployments_df, selection
        )

    @cached_property
    def email_deployments(self) -> DataFrame:
        """The ``treatment_id`` of every deployment with an email target, broadcast if small, for filtering feedback."""
        deployments_df = self.outline.filter(col("is_email")).select(
            col("tactic_id").alias("treatment_id")
        )
        return broadcast_if_small(deployments_df.distinct())

    @cached_property
    def email_engagement(self) -> DataFrame:
        """Sends, opens, clicks and unsubscribes per client and email deployment."""
        return self.feedback(engagement.EMAIL_EVENTS, self.email_deployments)

    def rewards(self, pattern: str | None = None) -> DataFrame:
        """Return the rewards paid by the measured campaigns, by default for deployments in the study's years."""
        year_pattern = (
            "[0-9]{4}" if self.years is None else "|".join(map(str, self.years))
        )
        pattern = pattern or f"({year_pattern}).*"
        return fulfillment.get_campaign_rewards(
            self.sources["fulfillments"], self.measured, pattern
        )

    @property
    def _census(self) -> DataFrame:
        # Parts of a plan are built concurrently; the lock ensures the decision summary is materialized only once.
        with self._census_lock:
            return self._stored_census

    @cached_property
    def _stored_census(self) -> DataFrame:
        return materialize(summarize_decisions(self.decisions))

    @cached_property
    def _broadcast_roles(self) -> DataFrame:
        return broadcast_if_small(self.roles)

    def _targets_and_outcomes(
        self, goals: Sequence[str], countable: bool
    ) -> list[DataFrame]:
        return run_concurrently(
            lambda: self.targets(*goals),
            lambda: self.outcomes_for(*goals, countable=countable),
        )

    def _of_campaigns(self, table_name: str) -> DataFrame:
        df = self.sources[table_name]
        return (
            df
            if self.campaigns is None
            else df.filter(col("mne").isin(list(self.campaigns)))
        )
